"""Licence notice detection using a positional inverted index of the notices' rarest words.

The first pass computes the document frequency of each template word. The highest-IDF words of each
key phrase are used as index terms. The second pass looks up those terms in each document and
intersects their posting lists by relative position. Key phrases are verified, and the rest of the
template scored, only at the resulting candidate positions. No text is shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from topuplens.llm import arrays
from topuplens.llm.frames import select_id_and_text
from topuplens.llm.licence_notices import NOTICES, Notice
from topuplens.llm.words import make_translation_table, split_words

LETTERS_AND_DIGITS = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)
RARE_WORDS_PER_PHRASE = 2
# Maximum distance in words from the expected position, to tolerate insertions and deletions.
MAX_POSITION_DRIFT = 6
UNKNOWN_WORD_ID = -1

MATCH_TYPE = pa.struct(
    {
        "notice": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "score": pa.float64(),
    }
)
RESULT_SCHEMA = "doc_id long, n_words long, matches array<struct<notice: int, label: string, start: long, score: double>>"


class _Template(NamedTuple):
    label: str
    words: np.ndarray
    key_phrases: list[range]


def scan_licences(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, min_score: float = 0.7
) -> DataFrame:
    """Scan for licence notices and return `doc_id`, `n_words` and all `matches` for each row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Each match has
    the `notice` index, its `label`, the word offset of its first key phrase (`start`) and a `score`:
    the IDF-weighted fraction of template words found near their expected positions. All occurrences
    are reported, including overlapping ones.

    Null or empty text has no words and no matches. Duplicate rows each count towards the IDF.
    `doc_id` is passed through and may be null or duplicated; other columns are ignored. Empty input
    returns an empty result, and long texts are not truncated.
    """
    vocabulary, templates = _compile_templates(notices)
    texts_df = select_id_and_text(docs)
    idf = _inverse_document_frequencies(texts_df, vocabulary)
    return texts_df.mapInArrow(
        partial(_scan, vocabulary, idf, templates, min_score), RESULT_SCHEMA
    )


def _compile_templates(notices: Sequence[Notice]) -> tuple[pa.Array, list[_Template]]:
    word_to_id: dict[bytes, int] = {}
    templates = []
    for label, template in notices:
        segments = split_words(
            pa.array(re.split(r"[\[\]]", template)), LETTERS_AND_DIGITS
        )
        word_ids = [
            word_to_id.setdefault(word, len(word_to_id))
            for word in segments.spelled().to_pylist()
        ]
        key_phrases = list(map(range, segments.bounds[1::2], segments.bounds[2::2]))
        if not key_phrases or not all(key_phrases):
            raise ValueError(f"a template of {label} needs words in brackets")
        templates.append(_Template(label, np.array(word_ids), key_phrases))
    return pa.array(list(word_to_id), pa.binary()), templates


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, LETTERS_AND_DIGITS)
    return (
        pc.index_in(words.spelled(), vocabulary).fill_null(UNKNOWN_WORD_ID).to_numpy(),
        words.bounds,
    )


def _inverse_document_frequencies(
    texts_df: DataFrame, vocabulary: pa.Array
) -> np.ndarray:
    """Compute the IDF of each template word. The collected result does not grow with the corpus."""
    vocab_size = len(vocabulary)

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        counts = np.zeros(vocab_size + 1, np.int64)
        for chunk in arrays.iter_chunks(batches):
            word_ids, bounds = _encode_words(chunk["text"], vocabulary)
            positions = np.flatnonzero(word_ids != UNKNOWN_WORD_ID)
            doc_word_keys = np.unique(
                arrays.find_text_indices(bounds, positions) * vocab_size
                + word_ids[positions]
            )
            counts += np.append(
                np.bincount(doc_word_keys % vocab_size, minlength=vocab_size),
                len(chunk),
            )
        yield pa.record_batch(
            {"word": np.arange(vocab_size + 1), "n_documents": counts}
        )

    counts = np.zeros(vocab_size + 1)
    partial_counts_df = texts_df.mapInArrow(
        count_document_frequencies, "word long, n_documents long"
    )
    for word_id, n_documents in (
        partial_counts_df.groupBy("word").sum("n_documents").collect()
    ):
        counts[word_id] = n_documents
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _scan(
    vocabulary: pa.Array,
    idf: np.ndarray,
    templates: list[_Template],
    min_score: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        index = _InvertedIndex(*_encode_words(chunk["text"], vocabulary), idf)
        matches = [[] for _ in range(len(chunk))]
        for notice_index, template in enumerate(templates):
            for doc_index, start, score in index.matches(template):
                if score >= min_score:
                    matches[doc_index].append(
                        (notice_index, template.label, start, score)
                    )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(index.bounds),
                "matches": pa.array(matches, pa.list_(MATCH_TYPE)),
            }
        )


class _InvertedIndex:
    """Positional index over a chunk's concatenated word IDs, with a posting list per template word."""

    def __init__(self, word_ids: np.ndarray, bounds: np.ndarray, idf: np.ndarray):
        self.words = word_ids
        self.bounds = bounds
        self.idf = idf
        positions = np.flatnonzero(word_ids != UNKNOWN_WORD_ID)
        posting_counts = np.bincount(word_ids[positions], minlength=len(idf))
        self.postings = np.split(
            positions[np.argsort(word_ids[positions])], np.cumsum(posting_counts)
        )

    def matches(self, template: _Template) -> Iterator[tuple[int, int, float]]:
        """Return (document index, start, score) wherever all key phrases align with the template."""
        anchor_phrase, *other_phrases = template.key_phrases
        starts = self._phrase_starts(template.words[anchor_phrase])
        if not len(starts):
            return iter(())
        for phrase in other_phrases:
            positions, in_bounds = self._around(
                starts, phrase.start - anchor_phrase.start
            )
            is_match = (
                np.isin(positions, self._phrase_starts(template.words[phrase]))
                & in_bounds
            )
            starts = starts[is_match.any(axis=1)]
        missing_weight = np.zeros(len(starts))
        for offset, word_id in enumerate(template.words, -anchor_phrase.start):
            positions, in_bounds = self._around(starts, offset)
            missing_weight += self.idf[word_id] * ~(
                (self.words.take(positions, mode="clip") == word_id) & in_bounds
            ).any(axis=1)
        doc_indices = arrays.find_text_indices(self.bounds, starts)
        return zip(
            doc_indices,
            starts - self.bounds[doc_indices],
            1 - missing_weight / self.idf[template.words].sum(),
        )

    def _phrase_starts(self, phrase: np.ndarray) -> np.ndarray:
        rare_word_offsets = np.argsort(-self.idf[phrase])[:RARE_WORDS_PER_PHRASE]
        starts = np.sort(
            reduce(
                np.intersect1d,
                (
                    self.postings[phrase[offset]] - offset
                    for offset in rare_word_offsets
                ),
            )
        )
        starts = starts[starts >= 0]
        starts = starts[
            starts + len(phrase)
            <= self.bounds[arrays.find_text_indices(self.bounds, starts) + 1]
        ]
        return starts[
            (self.words[starts[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
        ]

    def _around(self, starts: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions near each start + `offset`, and a mask of those in the same document."""
        doc_indices = arrays.find_text_indices(self.bounds, starts)[:, None]
        positions = (
            starts[:, None]
            + offset
            + np.arange(-MAX_POSITION_DRIFT, MAX_POSITION_DRIFT + 1)
        )
        return positions, (self.bounds[doc_indices] <= positions) & (
            positions < self.bounds[doc_indices + 1]
        )
