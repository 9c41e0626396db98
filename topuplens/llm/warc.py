"""WARC archives stored as seekable Zstandard bundles, with an index for random access to records.

An archive is a directory containing `bundles/*.warc.zst` and a Parquet table `index`. Tasks access
the bundles through Arrow file systems, so the directory can be on a shared mount, HDFS, S3 or GCS.
Each task attempt writes to unique file names, and only bundles listed in the committed index belong
to the archive, so executor loss and speculative execution cannot create duplicate records.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from topuplens import filesystem
from topuplens.llm.arrays import iter_chunks
from topuplens.llm.frames import null_to_empty
from topuplens.llm.seekable import SeekableReader, SeekableWriter
from topuplens.llm.warc_records import format_record, parse_records
from topuplens.operators.joins import broadcast_if_small
from topuplens.workspace import staged

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 128 << 20

INDEX_SCHEMA = pa.schema(
    {"record_id": pa.string(), "page_id": pa.int64(), "bundle": pa.string()}
    | dict.fromkeys(("frame", "offset", "length"), pa.int64())
)
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)


class WarcArchive:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> None:
        """Write one record per row of `page_id`, `url` and `html`. The archive must not already exist.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
        page_id becomes a response record and the rest become revisit records. Rows tied for the largest
        page_id are all responses and share a record ID. A null page_id sorts lowest.

        A null html becomes an empty payload, and a null or empty url becomes `about:blank`. Spaces,
        control characters and non-ASCII characters in a url are percent-encoded. Other columns are
        ignored. Empty input produces an empty archive. Frame and bundle sizes are measured before
        compression, and a record is never split across them, regardless of its size.
        """
        normalized_df = pages.select(
            F.col("page_id").cast("long").alias("page_id"),
            F.col("url").cast("string").alias("url"),
            null_to_empty("html").cast("binary").alias("payload"),
        )
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        write_partition = partial(
            _write_bundles, self.path, date, frame_bytes, bundle_bytes
        )
        index_df = _with_revisit_references(
            normalized_df, min_revisit_bytes
        ).mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
        index_df.write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        """Read the index: each record's bundle and frame, and its offset and length in the decompressed frame."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.path}/index"
        )

    def records(self) -> DataFrame:
        """Read all records from the bundles. Revisit records have a size and digest, but a null `payload`."""
        bundles_df = self._spread(self.index().select("bundle").distinct())
        return bundles_df.mapInArrow(
            partial(_read_bundles, self.path), from_arrow_schema(RECORDS_SCHEMA)
        )

    def fetch(self, record_ids_df: DataFrame) -> DataFrame:
        """Fetch records by `record_id`, reading only the frames that contain them."""
        locations_df = self.index().join(
            record_ids_df.select("record_id"), "record_id", "left_semi"
        )
        frames_df = locations_df.groupBy("bundle", "frame").agg(
            F.collect_list(F.array("offset", "length")).alias("places")
        )
        return self._spread(frames_df).mapInArrow(
            partial(_read_indexed_records, self.path), from_arrow_schema(RECORDS_SCHEMA)
        )

    def pages(self) -> DataFrame:
        """Return `page_id`, `url` and `html` for every record, resolving revisits to their response payloads."""
        records_df = self.records()
        join_keys = ["refers_to", "payload_digest"]
        revisits_df = staged(
            records_df.where("record_type = 'revisit'").select(
                "page_id", "url", *join_keys
            )
        )
        referenced_df = self.index().join(
            revisits_df.selectExpr("refers_to AS page_id").distinct(), "page_id"
        )
        payloads_df = self.fetch(referenced_df).selectExpr(
            "page_id AS refers_to", "payload_digest", "payload"
        )
        resolved_df = revisits_df.join(
            broadcast_if_small(staged(payloads_df.dropDuplicates(join_keys))), join_keys
        )
        pages_df = records_df.where("record_type = 'response'").unionByName(
            resolved_df, allowMissingColumns=True
        )
        return pages_df.selectExpr("page_id", "url", "string(payload) AS html")

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition by bundle explicitly, since AQE cannot tell that these few small rows trigger heavy I/O."""
        return df.repartition(4 * self.spark.sparkContext.defaultParallelism, "bundle")


def _with_revisit_references(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add `refers_to`. Groups by digest rather than payload, and joins back only the duplicate digests."""
    hashed_df = df.withColumn("content", F.sha2("payload", 256))
    duplicates_df = (
        hashed_df.where(F.length("payload") >= min_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
        .select("content", "original")
    )
    return hashed_df.join(
        broadcast_if_small(staged(duplicates_df)), "content", "left"
    ).selectExpr(*df.columns, "if(page_id <=> original, NULL, original) AS refers_to")


def _resolve_bundle_dir(archive: str) -> tuple[fs.FileSystem, str]:
    if archive.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", f"{archive}/bundles")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", f"{archive}/bundles"))


def _write_bundles(
    archive: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    arrow_fs, bundle_dir = _resolve_bundle_dir(archive)
    arrow_fs.create_dir(bundle_dir)
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in iter_chunks(batches, "payload")
    )
    for first_page in pages:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        index_rows = []
        n_bytes = 0
        with arrow_fs.open_output_stream(
            f"{bundle_dir}/{bundle_name}", compression=None
        ) as sink:
            writer = SeekableWriter(sink, frame_bytes)
            for page in chain([first_page], pages):
                record_id, record = format_record(date, **page)
                index_rows.append(
                    (
                        record_id,
                        page["page_id"],
                        bundle_name,
                        *writer.add(record),
                        len(record),
                    )
                )
                n_bytes += len(record)
                if n_bytes >= bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(map(list, zip(*index_rows))), INDEX_SCHEMA)


def _read_bundles(
    archive: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, bundle_dir = _resolve_bundle_dir(archive)
    for bundle_name in chain.from_iterable(
        batch["bundle"].to_pylist() for batch in batches
    ):
        with arrow_fs.open_input_file(f"{bundle_dir}/{bundle_name}") as source:
            reader = SeekableReader(source)
            for frame in map(reader.frame, range(reader.n_frames)):
                yield pa.RecordBatch.from_pylist(
                    list(parse_records(frame)), RECORDS_SCHEMA
                )


def _read_indexed_records(
    archive: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, bundle_dir = _resolve_bundle_dir(archive)
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with arrow_fs.open_input_file(f"{bundle_dir}/{request['bundle']}") as source:
            frame = SeekableReader(source).frame(request["frame"])
        record_data = b"".join(
            frame[offset : offset + length] for offset, length in request["places"]
        )
        yield pa.RecordBatch.from_pylist(
            list(parse_records(record_data)), RECORDS_SCHEMA
        )
