"""Test that BPE token ids match tiktoken and decode back to the original bytes."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.comparison import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows
from topuplens.llm import bpe, reports
from topuplens.llm.word_split import split_texts

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def expected_rows(rows, ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for doc_id, text in rows:
        ids = encoding.encode_ordinary(text or "")
        yield doc_id, len(ids), np.array(ids, "<u4").tobytes(), (text or "").encode()


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(1)
    rows = [
        *make_edge_case_rows(),
        (1, "".join(rng.choices("acgt", k=100_000))),
        (2, " ".join("x" * length for length in range(250, 262))),
        (
            3,
            " ".join(
                f"a{chr(code_point)}1{chr(code_point)} {chr(code_point)}"
                for code_point in range(0x500)
            ),
        ),
    ]
    assert_rows(
        bpe.encode(documents(spark, rows), ranks, round_trip=True),
        list(expected_rows(rows, ranks)),
    )


def test_recent_unicode_letters_and_digits_match_tiktoken(spark, ranks):
    recent_chars = "\u0558\u088f\ua7ce\U00011de0\U000323b0\U0003d000"
    rows = [
        (n, f"word{char}'s 12{char}'ll {char}. \uffff{char}")
        for n, char in enumerate(recent_chars)
    ]
    assert_rows(
        bpe.encode(documents(spark, rows), ranks, round_trip=True),
        list(expected_rows(rows, ranks)),
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=SINGLE_BYTES, special_tokens={}
    )
    (matches,) = split_texts(pa.array([all_chars]), kind)
    assert not set(matches) ^ set(
        bytes(byte_encoding.encode_ordinary(all_chars)).decode()
    )


def test_merges_leftmost_lowest_rank_pair_first_with_shuffled_ranks(spark):
    rng = random.Random(2)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)}
    )
    rng.shuffle(tokens)
    ranks = SINGLE_BYTES | {token: rank for rank, token in enumerate(tokens, 256)}
    rows = [(length, "".join(rng.choices("aab", k=length))) for length in range(300)]
    assert_rows(
        bpe.encode(documents(spark, rows), ranks, round_trip=True),
        list(expected_rows(rows, ranks)),
    )


def test_invalid_token_ids_decode_to_null(spark):
    rows = [
        (1, b"h\0\0\0i\0\0\0"),
        (2, None),
        (3, b""),
        (4, b"h\0\0"),
        (None, b"h\0\0\0\0\1\0\0"),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1), SINGLE_BYTES
    )
    assert_rows(decoded_df, [(1, b"hi"), (2, b""), (3, b""), (4, None), (None, None)])


def test_empty_input_returns_no_tokens(spark):
    assert_rows(bpe.encode(documents(spark, []), SINGLE_BYTES), [])


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        bpe.read_ranks(str(tmp_path / "ranks"))


def test_round_trip_report_has_expected_digests_for_every_document(
    spark, ranks, sample_dir
):
    rows = zip(
        *pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (
            doc_id,
            n_tokens,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, n_tokens, ids, text in expected_rows(rows, ranks)
    ]
    assert_rows(reports.bpe_round_trip(spark, sample_dir), expected)
