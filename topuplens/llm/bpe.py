"""Byte-level BPE encoding and decoding in SQL, using one in-memory DuckDB database per partition.

Each partition encodes a distinct word once and caches its token IDs. No shuffle is needed, and a
retried task simply starts with a new database.
"""

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topuplens.llm import arrays
from topuplens.llm.frames import select_id_and_text
from topuplens.llm.word_split import SPLIT_PATTERN, split_texts

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKEN_ID_DTYPE = np.dtype("<u4")

MAX_VOCABULARY_BYTES = 32 << 20
MAX_CACHED_WORDS = 400_000
# The query runs one iteration per merge, so its cost is quadratic in word length.
MAX_SQL_WORD_LENGTH = 256

# Each row is one token of a word: its byte range, its ID and the next token's ID. Each iteration
# finds every word's leftmost lowest-rank pair, drops the pair's left row and extends the right row
# to cover both. A word is final when it has no mergeable pairs.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS stop, token, following, false AS is_final FROM letters
    UNION ALL (
        WITH choices AS (
            SELECT word, min(merged::BIGINT << 32 | (start << 16) | stop) AS choice
            FROM tokens JOIN merges USING (token, following)
            WHERE NOT is_final
            GROUP BY word
        ), best AS (
            SELECT word, (choice >> 32)::INTEGER AS merged,
                (choice >> 16 & 65535)::INTEGER AS left_start, (choice & 65535)::INTEGER AS right_start
            FROM choices
        )
        SELECT word, if(start = right_start, left_start, start), stop,
            if(start = right_start, merged, token), if(stop = left_start, merged, following), merged IS NULL
        FROM tokens LEFT JOIN best USING (word)
        WHERE NOT is_final AND start IS DISTINCT FROM left_start
    )
)
SELECT word, token FROM tokens WHERE is_final ORDER BY word, start
"""

DECODE_TOKENS_SQL = """
SELECT document, count(*) AS n_known, unhex(string_agg(spelling, '' ORDER BY place)) AS decoded
FROM ids JOIN vocabulary USING (token)
GROUP BY document
"""


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read one base64 token and its rank per line. Defaults to the multilingual file in TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to be broadcast")
    lines = map(bytes.split, filter(bytes.strip, file.read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{file} lacks a token for some single byte")
    return ranks


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens` and `ids` (little-endian unsigned 32-bit integers).

    Each match of `pattern` is encoded independently, with no special tokens. With `round_trip`,
    the same task also decodes the IDs into the binary column `decoded`. Null or empty text has no tokens.
    Texts and words are never truncated, and rank ties are broken by merging the leftmost pair first.
    `doc_id` is passed through and may be null or duplicated; other columns are ignored. Empty
    input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (ranks, build_merge_table(ranks))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _create_database(broadcast_model.value[0]) as database:
            encoder = _Encoder(database, *broadcast_model.value, pattern)
            for chunk in arrays.iter_chunks(batches):
                ids = encoder.encode(chunk["text"])
                decoded = {"decoded": _decode(database, ids)} if round_trip else {}
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": ids, **decoded}
                )

    schema = "doc_id long, ids binary" + (", decoded binary" if round_trip else "")
    encoded = select_id_and_text(docs).mapInArrow(encode_partition, schema)
    return encoded.selectExpr(
        "doc_id",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "* EXCEPT (doc_id)",
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and the binary column `decoded`.

    Null `ids` decode to empty bytes. Truncated or out-of-vocabulary IDs decode to null.
    """
    broadcast_ranks = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _create_database(broadcast_ranks.value) as database:
            for chunk in arrays.iter_chunks(batches, "ids"):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": _decode(database, chunk["ids"]),
                    }
                )

    normalized_ids = f"if(length(ids) % {TOKEN_ID_DTYPE.itemsize} > 0, X'FFFFFFFF', ifnull(ids, X'')) AS ids"
    df = encoded.selectExpr("bigint(doc_id) AS doc_id", normalized_ids)
    return df.mapInArrow(decode_partition, "doc_id long, decoded binary")


def build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Return all token pairs whose concatenation is also a token. The merged token's ID is the merge rank."""
    merges = [
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    return pa.table(
        list(np.array(merges, np.int32).reshape(-1, 3).T),
        ["token", "following", "merged"],
    )


def _create_database(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    database = duckdb.connect(config={"threads": "1", "temp_directory": ""})
    vocabulary = {
        "token": pa.array(ranks.values(), pa.uint32()),
        "spelling": [token.hex() for token in ranks],
    }
    _store(database, "vocabulary", pa.table(vocabulary))
    return database


def _store(database: duckdb.DuckDBPyConnection, name: str, table: pa.Table) -> None:
    """Materialize `table` in DuckDB so the planner knows its size, which registering alone does not provide."""
    database.register("arriving", table)
    database.execute(f"CREATE OR REPLACE TABLE {name} AS FROM arriving")


def _decode(database: duckdb.DuckDBPyConnection, ids: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_texts(ids)
    tokens = np.frombuffer(data, TOKEN_ID_DTYPE)
    token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
    doc_indices = np.repeat(np.arange(len(ids), dtype=np.int32), token_counts)
    positions = np.arange(len(tokens), dtype=np.int32)
    _store(
        database,
        "ids",
        pa.table({"document": doc_indices, "place": positions, "token": tokens}),
    )
    decoded = [None if n_tokens else b"" for n_tokens in token_counts]
    for doc_index, n_known, text in database.execute(DECODE_TOKENS_SQL).fetchall():
        decoded[doc_index] = text if n_known == token_counts[doc_index] else None
    return pa.array(decoded, pa.binary())


class _Encoder:
    def __init__(
        self,
        database: duckdb.DuckDBPyConnection,
        ranks: dict[bytes, int],
        merges: pa.Table,
        pattern: str,
    ):
        self.database = database
        self.ranks = ranks
        self.pattern = pattern
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.remembered: dict[str, bytes] = {}
        _store(database, "merges", merges)

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self.remembered) > MAX_CACHED_WORDS:
            self.remembered.clear()
        documents = split_texts(texts, self.pattern)
        self._learn(set(chain.from_iterable(documents)).difference(self.remembered))
        return pa.array(
            [b"".join(map(self.remembered.get, words)) for words in documents],
            pa.binary(),
        )

    def _learn(self, words: set[str]) -> None:
        sql_words = {}
        for word in words:
            utf8 = word.encode()
            if utf8 in self.ranks:
                self.remembered[word] = self.ranks[utf8].to_bytes(
                    TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif 0 < len(utf8) <= MAX_SQL_WORD_LENGTH:
                sql_words[word] = utf8
            else:
                self.remembered[word] = np.array(
                    merge_pairs_with_heap(utf8, self.ranks), TOKEN_ID_DTYPE
                ).tobytes()
        if sql_words:
            self.remembered.update(
                zip(sql_words, self._contract(pa.array(sql_words.values())))
            )

    def _contract(self, words: pa.Array) -> list[bytes]:
        data, offsets = arrays.flatten_texts(words)
        tokens = self.byte_tokens[np.frombuffer(data, np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        starts = (np.arange(len(data)) - offsets[word_indices]).astype(np.int32)
        initial_tokens = pa.table(
            {
                "word": word_indices,
                "start": starts,
                "token": tokens,
                "following": next_tokens,
            }
        )
        _store(self.database, "letters", initial_tokens)
        merged = self.database.sql(MERGE_PAIRS_SQL).to_arrow_table()
        word_offsets = arrays.sizes_to_offsets(np.bincount(merged["word"].to_numpy()))
        return (
            arrays.split_at_offsets(
                merged["token"].to_numpy().astype(TOKEN_ID_DTYPE), word_offsets
            )
            .to_numpy(False)
            .tolist()
        )


def merge_pairs_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same merges as `MERGE_PAIRS_SQL` in O(n log n), for words too long for the query."""
    # Indexed by token start offset: the token's end offset (0 once merged away) and the previous token's start.
    stops = array("i", range(1, len(word) + 1))
    prev_starts = array("i", range(-1, len(word)))

    def get_pair_key(start: int) -> int | None:
        """Pack (rank, start) into an integer sort key for the pair at `start`, or return None if unmergeable."""
        if start < 0 or not 0 < stops[start] < len(word):
            return None
        rank = ranks.get(word[start : stops[stops[start]]])
        return None if rank is None else rank * len(word) + start

    heap = sorted(key for key in map(get_pair_key, range(len(word))) if key is not None)
    while heap:
        min_key = heapq.heappop(heap)
        if get_pair_key(start := min_key % len(word)) == min_key:
            right_start = stops[start]
            stops[start], stops[right_start] = stops[right_start], 0
            prev_starts[stops[start]] = start
            for key in {get_pair_key(prev_starts[start]), get_pair_key(start)} - {None}:
                heapq.heappush(heap, key)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]
