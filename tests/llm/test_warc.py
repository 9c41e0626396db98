"""Test WARC archive round trips, index lookups and compatibility with a standard Zstandard reader."""

import base64
import hashlib
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException

from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import make_edge_case_rows, with_conflicting_columns
from topuplens.llm.warc import WarcArchive
from topuplens.llm.warc_records import format_record, parse_records

# Synthetic pages. One URL and one payload contain WARC syntax to test header and record injection.
PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in make_edge_case_rows()
    ),
    (
        1,
        "http://example.com/ü\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (2, None, "two words"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


def expected_records(min_bytes):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, text in PAGES
            if (text or "") == (html or "") and other_id is not None
        ]
        canonical_id = (
            max(matching_ids) if matching_ids and len(payload) >= min_bytes else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        yield page_id, len(payload), digest, *record_fields


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = WarcArchive(spark, str(tmp_path_factory.mktemp("web") / "an archive"))
    archive.write(make_pages_df(spark, PAGES), frame_bytes=4000, bundle_bytes=20_000)
    return archive


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_every_page_is_stored_as_response_or_revisit(spark, output, min_bytes):
    archive = WarcArchive(spark, output)
    archive.write(make_pages_df(spark, PAGES), min_revisit_bytes=min_bytes)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_rows(archive.records().select(*columns), list(expected_records(min_bytes)))


def test_pages_restores_deduplicated_payloads(archive):
    assert_rows(
        archive.pages().select("page_id", "html"),
        [(page_id, html or "") for page_id, _, html in PAGES],
    )


def test_fetches_individual_records_by_index(archive):
    index_entries_df = archive.index().filter("page_id IN (1, 30, 105, 124)")
    assert collect_rows(
        archive.index(),
        "max(frame) > 0",
        "max(offset) > 0",
        "count(DISTINCT bundle) > 2",
    ) == [(True,) * 3]
    assert_rows(
        archive.fetch(index_entries_df),
        collect_rows(archive.records().filter("page_id IN (1, 30, 105, 124)")),
    )
    assert collect_rows(
        archive.fetch(index_entries_df).filter("page_id = 1"), "url"
    ) == [("http://example.com/%C3%BC%0D%0AWARC-Type:%20revisit",)]


def test_bundles_are_standard_zstd_and_orphan_files_are_ignored(archive):
    bundle_dir = Path(archive.path.removeprefix("file:"), "bundles")
    bundles = [bundle.read_bytes() for bundle in bundle_dir.iterdir()]
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(b"".join(bundles), read_across_frames=True)
        .read()
    )
    assert decompressed.startswith(b"WARC/1.1\r\n") and len(
        list(parse_records(decompressed))
    ) == len(PAGES)
    (bundle_dir / "of-a-failed-task.warc.zst").write_bytes(bundles[0])
    assert archive.records().count() == len(PAGES)


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(AnalysisException):
        archive.write(make_pages_df(spark, PAGES))


def test_corrupt_payload_fails_digest_check():
    _, record = format_record("2024-01-01T00:00:00Z", 1, None, b"some payload", None)
    with pytest.raises(ValueError, match="digest"):
        list(parse_records(record.replace(b"some", b"same")))


def test_empty_input_produces_empty_archive(spark, output):
    archive = WarcArchive(spark, output)
    archive.write(make_pages_df(spark, []))
    assert_rows(archive.records(), [])
    assert_rows(archive.pages(), [])
