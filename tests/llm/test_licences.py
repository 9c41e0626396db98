"""Test licence matching against a naive phrase search and on real-world notice wording."""

import random
import re

import pytest

from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from topuplens.llm import reports
from topuplens.llm.licence_notices import NOTICES, Notice
from topuplens.llm.licences import scan_licences

PHRASES = {
    "mit": b"under the mit license",
    "apache-2": b"apache license version 2",
    "cc-by-nc": b"cc by nc",
}


def naive_phrase_search(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_index_finds_all_occurrences_of_short_licence_names(spark, tmp_path):
    rng = random.Random(10)
    fragments = "Under the |MIT_|license.|apache License, |version\n|2|.0 |CC |by-|NC| |é".split(
        "|"
    )
    rows = [
        *make_edge_case_rows(),
        *((n, "".join(rng.choices(fragments, k=2000))) for n in range(60)),
        *(
            (1, text)
            for text in ["cc by"] * 9
            + ["nc cc by"] * 9
            + ["cc by nc " * 5000, "under the mİt license"]
        ),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = reports.licence_labels(spark, str(tmp_path))
    assert_rows(
        report.drop("labels", "score"),
        [(doc_id, *naive_phrase_search(text or "")) for doc_id, text in rows],
    )
    for base_labels, labels, score in collect_rows(
        report, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(
            labels.split(",")
        ) and score == bool(labels)


def test_every_template_matches_its_own_text(spark):
    rows = [
        (n, f"{generate_text(n, 40)} {notice.template} {generate_text(n, 9)}")
        for n, notice in enumerate(NOTICES)
    ]
    matches_df = scan_licences(documents(spark, rows)).selectExpr(
        "doc_id", "inline(matches)"
    )
    starts = [40 + len(notice.template.partition("[")[0].split()) for notice in NOTICES]
    expected = [
        (n, n, notice.label, starts[n], 1.0) for n, notice in enumerate(NOTICES)
    ]
    assert_rows(matches_df.filter("doc_id = notice"), expected)
    assert all(
        label == NOTICES[doc_id].label
        for doc_id, label in collect_rows(matches_df, "doc_id", "label")
    )


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    notice = """under the terms of the GNU General Public License as {} by the Free Software Foundation,
        either version {} of the License"""
    texts = [
        notice.format("published", 3),
        notice.format("first put out", 3),
        notice.format("published", 4),
    ]
    matches_df = scan_licences(documents(spark, list(enumerate(texts)))).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert_rows(
        matches_df.selectExpr("doc_id", "label", "score = 1"),
        [(0, "gpl-3", True), (1, "gpl-3", False)],
    )


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="brackets"):
        scan_licences(documents(spark, []), [Notice("vague", "some rights reserved")])


def test_empty_input_returns_no_matches(spark):
    assert_rows(scan_licences(documents(spark, [])), [])
