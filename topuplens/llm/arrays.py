"""Task-side array helpers for texts concatenated into a single buffer."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
# 2**64 divided by the golden ratio, the usual odd multiplier for mixing hashes.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of at most `chunk_bytes`, excluding each chunk's first row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [*find_run_starts(end_offsets // chunk_bytes), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def flatten_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated text bytes and their offsets: the start of each text, then the total length."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array whose element i holds the bytes of `data[offsets[i]:offsets[i + 1]]`."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def sliding_view(data: bytes | np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view whose element i starts at byte i."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start of every window of `length` elements that fits within a single text."""
    return ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


def find_text_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def least_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value per group, indexed by zero-based group ID."""
    minimums = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums


def sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(groups.max(initial=-1) + 1, np.int64)
    np.add.at(sums, groups, values)
    return sums


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix so that the high bits depend on every input bit."""
    return (hashes ^ (hashes >> np.uint64(32))) * GOLDEN_RATIO_64
