"""Corpus storage in compressed blocks of whole documents, for multi-pass operators.

A block's n-grams or substrings can be looked up across the corpus (see `shards`), and the block
then reprocessed with the results. Blocks are persisted to the shared folder, so a task retried
after an executor failure reads an identical block.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from topuplens.llm.arrays import CHUNK_BYTES, flatten_texts, iter_chunks
from topuplens.llm.frames import select_id_and_text
from topuplens.workspace import resolve_output_folder

ZSTD_LEVEL = 2
# Rows are large and already compressed; small row groups keep a reader's batch small.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

# Takes a block ID, the block's rows (doc_id, text, others) and one bytes object per lookup result table.
BlockVisitor = Callable[..., pa.Table]


@dataclass(frozen=True)
class Blocks:
    rows: DataFrame
    count: int
    n_bytes: int
    others: StructField

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = CHUNK_BYTES) -> "Blocks":
        """Persist the documents as blocks. All columns except `text` are preserved in the `others` struct."""
        spark = docs.sparkSession
        documents = select_id_and_text(
            docs, F.expr("struct(* EXCEPT (text)) AS others")
        )
        blocks = documents.mapInArrow(
            partial(_compress, block_bytes), "n_bytes long, content binary"
        ).withColumn("block", F.monotonically_increasing_id())
        path = resolve_output_folder(spark, "blocks")
        blocks.write.options(**PARQUET_OPTIONS).parquet(path)
        stored_blocks = spark.read.schema(blocks.schema).parquet(path)
        count, n_bytes = stored_blocks.selectExpr(
            "count(*)", "ifnull(sum(n_bytes), 0)"
        ).first()
        return cls(
            stored_blocks.select("block", "content"),
            count,
            n_bytes,
            documents.schema["others"],
        )

    def n_shards(self, text_bytes_per_shard: int) -> int:
        """Return a shard count that scales with the corpus to keep shard size bounded."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(math.ceil(self.n_bytes / text_bytes_per_shard), 2 * parallelism)

    def visit(self, visitor: BlockVisitor, schema: StructType | str) -> DataFrame:
        def visit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(batch["block"], batch["content"]):
                    yield from visitor(
                        block_id.as_py(), _decompress(content)
                    ).to_batches()

        return self.rows.mapInArrow(visit_partition, schema)

    def revisit(
        self,
        lookups: Sequence[DataFrame],
        visitor: BlockVisitor,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `visitor` to each block and its lookup results, restored to request order."""
        table_ids = range(len(lookups))
        # Spark passes timestamps in the session time zone but requires returned timestamps to be in UTC.
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

        def visit_block(blocks: pa.Table, results: pa.Table) -> pa.Table:
            results = results.sort_by("shard")
            payloads = [
                flatten_texts(results.filter(pc.field("table") == i)["answer"])[0]
                for i in table_ids
            ]
            return visitor(
                blocks["block"][0].as_py(), _decompress(blocks["content"][0]), *payloads
            ).cast(arrow_schema)

        results = reduce(
            DataFrame.union,
            [lookups[i].withColumn("table", F.lit(i)) for i in table_ids],
        )
        return (
            self.rows.groupBy("block")
            .cogroup(results.groupBy("block"))
            .applyInArrow(visit_block, schema)
        )


def owner_ids(documents: pa.RecordBatch) -> np.ndarray:
    """Return the doc_ids, replacing nulls with the maximum int64 so they sort last."""
    return documents["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _compress(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", ZSTD_LEVEL), use_threads=False
    )
    for chunk in iter_chunks(batches, chunk_bytes=block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        n_bytes = pc.sum(pc.binary_length(chunk["text"])).as_py()
        yield pa.record_batch(
            {"n_bytes": [n_bytes], "content": [sink.getvalue().to_pybytes()]}
        )


def _decompress(content: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_py(), options=options).read_next_batch()
