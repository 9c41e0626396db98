"""Helpers for merging flagged windows into spans and removing those spans from texts."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topuplens.llm.arrays import sizes_to_offsets, find_text_indices

SPANS_TYPE = "array<struct<start: long, stop: long>>"


class RemovalSpans(NamedTuple):
    """Maximal spans to remove from concatenated texts. Text t has the spans `bounds[t]:bounds[t + 1]`."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    def n_removed(self) -> np.ndarray:
        return np.diff(sizes_to_offsets(self.stops - self.starts)[self.bounds])

    def spans(self) -> pa.Array:
        """Return each text's spans, with offsets relative to the start of that text."""
        text_starts = np.repeat(self.text_bounds[:-1], np.diff(self.bounds))
        spans = pa.StructArray.from_arrays(
            [self.starts - text_starts, self.stops - text_starts], ["start", "stop"]
        )
        return pa.ListArray.from_arrays(self.bounds, spans)

    def kept(self) -> Iterator[list[tuple[int, int]]]:
        """Yield the (start, stop) offsets of the retained segments of each text."""
        starts = self.starts.tolist()
        stops = self.stops.tolist()
        for (lo, hi), (text_start, text_stop) in zip(
            pairwise(self.bounds), pairwise(self.text_bounds.tolist())
        ):
            yield list(zip([text_start, *stops[lo:hi]], [*starts[lo:hi], text_stop]))


def merge_windows_to_spans(
    windows: np.ndarray, length: int, text_offsets: np.ndarray, doc_ids: pa.Array
) -> RemovalSpans:
    """Merge overlapping or adjacent windows. Texts with a null doc_id are skipped, as no ID is less than null."""
    windows = np.sort(windows)
    windows = windows[
        doc_ids.is_valid().to_numpy(False)[find_text_indices(text_offsets, windows)]
    ]
    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = (np.diff(windows) > length) | (
        np.diff(find_text_indices(text_offsets, windows)) > 0
    )
    starts = windows[is_boundary[:-1]]
    stops = windows[is_boundary[1:]] + length
    return RemovalSpans(
        starts, stops, np.searchsorted(starts, text_offsets), text_offsets
    )
