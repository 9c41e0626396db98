"""End-to-end tests of the five pipeline stages on injected defects, edge cases and empty input."""

import pytest

import corpus_pipeline
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from topuplens.llm import bpe
from topuplens.workspace import staged


def iter_stage_outputs(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, "no data folder"))
        yield docs


def test_each_stage_transforms_previous_stage_output(spark):
    clean_rows = [(n, generate_text(n, 1500 if n == 1 else 150)) for n in range(30)]
    passage = clean_rows[2][1][:500]
    # Synthetic text, deliberately corrupted.
    low_quality_row = (40, generate_text(40, 150).replace(" ", "$$$ "))
    duplicate_rows = [(41, clean_rows[0][1]), (42, clean_rows[1][1] + " postscript")]
    overlapping_row = (43, f"{generate_text(43, 100)}\t{passage}")
    docs = documents(
        spark, [*clean_rows, low_quality_row, *duplicate_rows, overlapping_row]
    )
    filtered_df, deduped_df, trimmed_df, mixed_df, tokens_df = iter_stage_outputs(
        spark, docs
    )

    assert_rows(
        filtered_df.select("doc_id", "text"),
        [*clean_rows, *duplicate_rows, overlapping_row],
    )
    assert_rows(deduped_df.select("doc_id", "text"), [*clean_rows, overlapping_row])
    trimmed_rows = [*clean_rows, (43, overlapping_row[1].removesuffix(passage))]
    assert_rows(
        trimmed_df.select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, text in trimmed_rows],
    )
    sampled_rows = collect_rows(mixed_df, "doc_id", "text")
    n_words, n_sampled_words = (
        sum(len(text.split()) for _, text in rows)
        for rows in (trimmed_rows, sampled_rows)
    )
    assert set(sampled_rows) <= set(trimmed_rows) and n_sampled_words == pytest.approx(
        1.5 * n_words, rel=0.1
    )
    assert_rows(
        bpe.decode(tokens_df, bpe.read_ranks()),
        [(n, text.encode()) for n, text in sampled_rows],
    )


def test_edge_case_rows_preserve_schema_and_round_trip(spark):
    docs = documents(spark, make_edge_case_rows())
    *stage_dfs, tokens_df = iter_stage_outputs(spark, docs)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert_rows(
        tokens_df.select("doc_id", "decoded_sha256"),
        collect_rows(stage_dfs[-1], "doc_id", "sha2(text, 256)"),
    )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
