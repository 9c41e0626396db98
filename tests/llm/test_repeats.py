"""Test byte- and word-level passage deduplication against brute force, along with their components."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows
from topuplens.llm import relay, reports, shards
from topuplens.llm.blocks import Blocks
from topuplens.llm.suffix_array import COVER, PERIOD, iter_sorted_buckets
from topuplens.llm.suffix_dedup import HOT_ANCHOR_COUNT, remove_repeated_bytes
from topuplens.llm.window_dedup import SLICE_WIDTH, estimate, remove_repeated_windows

FORMAT_SPANS_SQL = (
    "concat_ws(' ', transform(removed_spans, span -> span.start || '-' || span.stop))"
)


def brute_force_dedup(rows, tokenize, length):
    """Yield (doc_id, tokens, retained tokens, removed spans) for each row."""
    sequences = [(doc_id, tokenize((text or "").encode())) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, tokens in sorted(row for row in sequences if row[0] is not None):
        for start in range(len(tokens) - length + 1):
            first_doc_ids.setdefault(tokens[start : start + length], doc_id)
    for doc_id, tokens in sequences:
        is_removed = [False] * len(tokens)
        for start in range(len(tokens) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[tokens[start : start + length]] < doc_id
            ):
                is_removed[start : start + length] = [True] * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(tokens)), is_removed.__getitem__)
            if removed
        ]
        retained = [token for token, removed in zip(tokens, is_removed) if not removed]
        yield doc_id, tokens, retained, [f"{run[0]}-{run[-1] + 1}" for run in runs]


def words_of(text: bytes) -> tuple[bytes, ...]:
    return tuple(text.split())


def noise(alphabet: list[str]) -> list[tuple[int, str]]:
    rng = random.Random(3)
    return [
        (rng.randrange(40), "".join(rng.choices(alphabet, k=rng.randrange(120))))
        for _ in range(60)
    ]


@pytest.mark.parametrize(
    "rows, length, hot_anchor_count, blocks_per_team",
    [
        pytest.param(
            make_edge_case_rows(), 50, HOT_ANCHOR_COUNT, relay.BLOCKS_PER_TEAM, id="odd"
        ),
        pytest.param(make_edge_case_rows(), 50, 3, 2, id="hot anchors and teams"),
        pytest.param(noise(["a", "b", "é"]), 11, 5, relay.BLOCKS_PER_TEAM, id="noise"),
        pytest.param([], 50, 1, 2, id="empty"),
    ],
)
def test_byte_dedup_matches_brute_force(
    spark, monkeypatch, rows, length, hot_anchor_count, blocks_per_team
):
    monkeypatch.setattr(relay, "BLOCKS_PER_TEAM", blocks_per_team)
    result_df = remove_repeated_bytes(documents(spark, rows), length, hot_anchor_count)
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            bytes(retained),
            " ".join(spans),
            "extra",
        )
        for doc_id, text, retained, spans in brute_force_dedup(rows, bytes, length)
    ]
    assert_rows(
        result_df.selectExpr(
            "doc_id", "n_bytes", "n_removed", "kept_bytes", FORMAT_SPANS_SQL, "others"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "rows, length, slice_width, blocks_per_team",
    [
        pytest.param(
            make_edge_case_rows(), 13, SLICE_WIDTH, relay.BLOCKS_PER_TEAM, id="odd"
        ),
        pytest.param(
            make_edge_case_rows(), 13, 2, relay.BLOCKS_PER_TEAM, id="overfull sketch"
        ),
        pytest.param(noise(["a ", "A\n", " é\t"]), 6, 4096, 2, id="noise and teams"),
        pytest.param([], 13, 2, 2, id="empty"),
    ],
)
def test_window_dedup_matches_brute_force(
    spark, monkeypatch, rows, length, slice_width, blocks_per_team
):
    monkeypatch.setattr(relay, "BLOCKS_PER_TEAM", blocks_per_team)
    result_df = remove_repeated_windows(documents(spark, rows), length, slice_width)
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(retained),
            b" ".join(retained).decode(),
            " ".join(spans),
            "extra",
        )
        for doc_id, words, retained, spans in brute_force_dedup(rows, words_of, length)
    ]
    assert_rows(
        result_df.selectExpr(
            "doc_id", "n_words", "n_removed", "text", FORMAT_SPANS_SQL, "others"
        ),
        expected,
    )


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    docs_df = documents(
        spark, [(1, "a shared stringé one"), (2, "a shared stringè two")]
    )
    actual = collect_rows(
        remove_repeated_bytes(docs_df, 10).filter("doc_id = 2"), "kept_bytes", "text"
    )
    assert actual == [(b"\xa8 two", " two")]


def test_reports_match_brute_force_for_every_document(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    rows = list(zip(*table.to_pydict().values()))
    expected_byte_report = [
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            len(spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, text, retained, spans in brute_force_dedup(rows, bytes, 50)
    ]
    assert_rows(reports.repeated_bytes(spark, sample_dir), expected_byte_report)
    expected_window_report = [
        (
            doc_id,
            len(words),
            len(words) - len(retained),
            hashlib.sha256(b" ".join(retained)).hexdigest(),
        )
        for doc_id, words, retained, _ in brute_force_dedup(rows, words_of, 13)
    ]
    assert_rows(reports.repeated_windows(spark, sample_dir), expected_window_report)


def test_difference_cover_generates_all_residues():
    assert {(left - right) % PERIOD for left in COVER for right in COVER} == set(
        range(PERIOD)
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.text("ab", min_size=1, max_size=7), st.integers(1, 60)), max_size=6
    ),
    st.integers(1, 99),
)
def test_concatenated_buckets_equal_suffix_array(runs, suffixes_per_bucket):
    text = "".join(pattern * repeats for pattern, repeats in runs).encode()
    buckets = iter_sorted_buckets(
        np.frombuffer(text, np.uint8), np.arange(len(text)), suffixes_per_bucket
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    hashes = (
        np.random.default_rng(4).choice(2**32, 30_000, replace=False).astype(np.uint32)
    )
    sketches = [
        shards.pack_entries(
            block,
            np.zeros(len(block_hashes), int),
            block_hashes,
            np.ones(len(block_hashes), np.uint8),
        )
        for block, block_hashes in enumerate([hashes, hashes[:1000]])
    ]
    may_repeat, _ = shards.unpack_entries(
        estimate(90_000, pa.concat_tables(sketches))["answer"], bool
    )
    assert may_repeat[:1000].all() and may_repeat[30_000:].all()
    assert may_repeat[1000:30_000].mean() < 0.03


def test_blocks_preserve_document_count_and_have_bounded_size(spark):
    blocks = Blocks.of(
        documents(spark, [(doc_id, "x" * 100) for doc_id in range(200)]),
        block_bytes=1000,
    )
    sizes_df = blocks.visit(
        lambda block, rows: pa.table({"n_rows": [len(rows)]}), "n_rows long"
    )
    assert blocks.n_bytes == 20_000
    assert collect_rows(sizes_df, "sum(n_rows)", "max(n_rows) <= 11") == [(200, True)]
