"""Vectorized word tokenization and hashing for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from topuplens.llm.arrays import split_at_offsets, flatten_texts, mix_hashes

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"


def make_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a `bytes.translate` table that maps separators to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase.encode() if lower_case else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


CASE_PRESERVING_TABLE = make_translation_table(WHITESPACE, lower_case=False)
LOWERCASE_TABLE = make_translation_table(WHITESPACE, lower_case=True)


class Words(NamedTuple):
    """Tokenized texts, stored as a flat byte buffer with offsets.

    Word i is `data[starts[i] : starts[i + 1] - 1]` and is followed by a single space.
    Text t contains the words from `bounds[t]` up to, but excluding, `bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow array, each with its trailing space."""
        return split_at_offsets(np.frombuffer(self.data, np.uint8), self.starts)

    def hashes(self) -> np.ndarray:
        encoded = self.spelled().dictionary_encode()
        dictionary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return dictionary_hashes[encoded.indices.to_numpy()]

    def phrases(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> list[bytes]:
        """Return the space-separated n-grams with the given starting word indices and lengths."""
        data = self.data
        stops = self.starts[start_indices + lengths] - 1
        return [
            data[start:stop]
            for start, stop in zip(self.starts[start_indices].tolist(), stops.tolist())
        ]


def split_words(
    texts: pa.Array, translation_table: bytes = CASE_PRESERVING_TABLE
) -> Words:
    """Split texts into words on ASCII separators, which never occur inside a multibyte UTF-8 character."""
    joined, text_bounds = flatten_texts(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    translated = np.frombuffer(joined.translate(translation_table), np.uint8)
    in_word = translated != SPACE
    ends_word = ~in_word & np.roll(in_word, 1)
    data = translated[in_word | ends_word]
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    return Words(
        data.tobytes(), starts, np.searchsorted(np.flatnonzero(ends_word), text_bounds)
    )


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for each complete sliding window of `length` words."""
    hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes = mix_hashes(hashes + word_hashes[offset : offset + len(hashes)])
    return hashes
