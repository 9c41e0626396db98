"""Test loading the province lookup table from a text file and mapping codes to names."""

from tests.builders import frame
from tests.comparison import assert_rows
from topuplens.operators.provinces import with_province
from topuplens.sources.dictionary import read_numbered_lines


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    path = tmp_path / "long.tsv"
    path.write_text("".join(f"line {number}\n" for number in range(1, 501)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    assert_rows(
        read_numbered_lines(session, str(path)),
        [(n, f"line {n}") for n in range(1, 501)],
    )


def test_province_name_falls_back_to_code_when_unmatched(spark):
    codes_df = frame(spark, [("1",), ("2",), (" 1",), (None,)], "p_code string")
    provinces_df = frame(
        spark, [("1", "North"), ("2", "")], "p_code string, p_name string"
    )
    assert_rows(
        with_province(codes_df, provinces_df),
        [("1", "North"), ("2", ""), (" 1", " 1"), (None, None)],
    )
