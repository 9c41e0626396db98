"""Test stupid-backoff scores against a recursive reference implementation."""

import math
import re
from collections import Counter

import pytest

from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from topuplens.llm import backoff, relay
from topuplens.llm.backoff import score_documents


def words_of(text):
    return tuple((text or "").encode().lower().split())


def ngram_counts(texts, order):
    return Counter(
        words[start : start + n]
        for words in map(words_of, texts)
        for n in range(order + 1)
        for start in range(len(words) - max(n, 1) + 1)
    )


def log10_score(text, counts, excluded_counts, order):
    def score(ngram):
        context_count = max(counts[ngram[:-1]] - excluded_counts[ngram[:-1]], 1)
        if counts[ngram] > excluded_counts[ngram]:
            return (counts[ngram] - excluded_counts[ngram]) / context_count
        return 0.4 * (score(ngram[1:]) if len(ngram) > 1 else 1 / context_count)

    words = words_of(text)
    return sum(
        math.log10(score(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


def assert_scores(scores_df, expected):
    actual = sorted(
        collect_rows(scores_df, "string(ifnull(doc_id, 0))", "n_words", "log10_score")
    )
    expected = sorted(
        (str(doc_id or 0), len(words_of(text)), score)
        for doc_id, text, score in expected
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])


@pytest.mark.parametrize("order, blocks_per_team", [(1, 2), (3, relay.BLOCKS_PER_TEAM)])
def test_leave_one_out_scores_match_reference(
    spark, monkeypatch, order, blocks_per_team
):
    monkeypatch.setattr(relay, "BLOCKS_PER_TEAM", blocks_per_team)
    rows = make_edge_case_rows()
    counts = ngram_counts([text for _, text in rows], order)
    expected = [
        (doc_id, text, log10_score(text, counts, ngram_counts([text], order), order))
        for doc_id, text in rows
    ]
    assert_scores(score_documents(documents(spark, rows), order=order), expected)


def test_scores_held_out_rows_against_training_corpus(spark):
    training = make_edge_case_rows()[::2]
    held_out = make_edge_case_rows()[1::2]
    counts = ngram_counts([text for _, text in training], 4)
    expected = [
        (doc_id, text, log10_score(text, counts, Counter(), 4))
        for doc_id, text in held_out
    ]
    assert_scores(
        score_documents(
            documents(spark, held_out), documents(spark, training), order=4
        ),
        expected,
    )


def test_scores_match_hand_computed_example(spark):
    scores_df = score_documents(
        documents(spark, [(1, "A b c x"), (2, None)]),
        documents(spark, [(1, "a b c a b d")]),
    )
    expected_score = 2 / 6 * (2 / 2) * (1 / 2) * (0.4**3 / 6)
    assert sorted(collect_rows(scores_df)) == [
        (
            1,
            4,
            1,
            1,
            pytest.approx(math.log10(expected_score)),
            pytest.approx(expected_score**-0.25),
        ),
        (2, 0, 0, 0, 0.0, None),
    ]


@pytest.mark.parametrize("blocks_per_team", [2, relay.BLOCKS_PER_TEAM])
def test_ngram_counts_include_duplicate_and_null_id_rows(
    spark, monkeypatch, blocks_per_team
):
    monkeypatch.setattr(relay, "BLOCKS_PER_TEAM", blocks_per_team)
    rows = [(1, "a b"), (1, "a b"), (None, "B x x"), (2, None), (3, ""), (4, " \n")]
    scores_df = score_documents(documents(spark, rows), order=2)
    assert_rows(
        scores_df.selectExpr(
            "doc_id", "n_words", "n_unknown", "n_full_order", "pow(10, log10_score)"
        ),
        [
            *[(1, 2, 0, 1, 1 / 5 * (1 / 1))] * 2,
            (None, 3, 2, 0, 2 / 4 * (0.4**2 / 4) ** 2),
            *((doc_id, 0, 0, 0, 1.0) for doc_id in (2, 3, 4)),
        ],
    )


def test_count_and_lookup_use_one_shuffle_per_ngram_order(spark, monkeypatch, capsys):
    shuffle_keys = []

    def record_shuffle_keys(df):
        df.explain()
        shuffle_keys.append(
            re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)
        )
        return df

    monkeypatch.setattr(backoff, "staged_without_shuffles", record_shuffle_keys)
    score_documents(documents(spark, [(1, "a b c"), (2, "a b d")]), order=3)
    assert shuffle_keys == [["shard"]] * 3


def test_single_document_has_only_unknown_words(spark):
    assert collect_rows(
        score_documents(documents(spark, [(1, generate_text(1, 30))]), order=2),
        "n_unknown",
    ) == [(30,)]


def test_empty_input_returns_no_scores(spark):
    assert_rows(score_documents(documents(spark, []), order=2), [])
