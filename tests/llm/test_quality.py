"""Test quality counts against brute force, the label model against known accuracies, and verdicts against labels."""

import random
from collections import Counter

import pytest

from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from topuplens.llm import reports
from topuplens.llm.quality import LabelModel, judge_quality, keep_good_documents


def expected_base_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(8)
    half_repeated = " ".join(
        [*map(str, range(15)), *map(str, range(100, 130)), *map(str, range(15))]
    )
    rows = [
        *make_edge_case_rows(),
        *(
            (n, "".join(rng.choices(["a", "<😀>", " ", "\n", "\r\n", " b "], k=n)))
            for n in range(90)
        ),
        *(
            (1, text)
            for text in (
                generate_text(1, 49),
                generate_text(1, 50),
                half_repeated,
                half_repeated.replace("100 ", ""),
            )
        ),
    ]
    count_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    verdicts_df = judge_quality(documents(spark, rows))
    assert_rows(
        verdicts_df.select("doc_id", *count_cols),
        [(n, *expected_base_counts(text or "")) for n, text in rows],
    )
    assert verdicts_df.filter(
        "kept AND base_failed OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_simulated_rule_accuracies():
    rng = random.Random(9)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.9)

    def simulate_votes():
        true_label = 1 if rng.random() < 0.7 else -1
        return tuple(
            0 if rng.random() < 0.3 else true_label if rng.random() < a else -true_label
            for a in accuracies
        )

    model = LabelModel.fit(
        Counter(simulate_votes() for _ in range(40_000)), len(accuracies)
    )
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    # Synthetic text, deliberately corrupted in three ways.
    corrupted_texts = [
        generate_text(1, 200).replace(" ", sep) for sep in ("### ", " | ")
    ] + [generate_text(2, 200).upper().replace(" ", "!! ")]
    unpunctuated = generate_text(3, 200).replace(".", "")
    good_rows = [(n, generate_text(n, 200)) for n in range(30)] + [
        (30, unpunctuated),
        (None, generate_text(1, 90)),
        (None, generate_text(1, 90)),
    ]
    docs = documents(
        spark,
        [
            *good_rows,
            *enumerate(corrupted_texts),
            (None, corrupted_texts[0]),
            (5, None),
        ],
    )
    filtered_df = keep_good_documents(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), good_rows)
    assert collect_rows(
        judge_quality(docs).filter("doc_id = 30"), "array_min(votes)"
    ) == [(-1,)]


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", "quality AS label"
    )
    verdicts_df = (
        reports.quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        collect_rows(
            verdicts_df.selectExpr("label", "int(kept) AS kept")
            .groupBy("label")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.3


def test_empty_input_returns_no_documents(spark):
    assert_rows(keep_good_documents(documents(spark, [])), [])
