"""Counts that describe a text, from built-in functions within its row and in n log n steps."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.functions.expressions import with_struct_fields
from topuplens.llm.frames import WORD_PATTERN, let

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for with as was on be have
    der die das und den von zu mit ist des im auf nicht ein
    le la les de et un une du que est pour dans qui
    el los las y en del por con para se
""".split()

# The space before a word other than letters, hyphens and apostrophes between ordinary punctuation.
IRREGULAR_WORD_PATTERN = (
    r"""\s(?![("«“„¿¡]?\p{L}[\p{L}\p{M}'’-]*+[)"»”“]?[.,;:!?]?[)"»”“]?(?!\S))\S"""
)


def with_signals(rows: DataFrame) -> DataFrame:
    """Replace the column `text`, which must not be null, by its counts."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > 3, _words_in_repeated_trigrams(words)
        ).otherwise(0),
        "n_ended_lines": F.size(
            F.filter(
                lines, lambda line: F.right(F.rtrim(line), F.lit(3)).rlike("[.!?。]")
            )
        ),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_outbursts": F.regexp_count(text, F.lit("[!?]{2,}")),
        "n_bare_marks": F.regexp_count(text, F.lit(r" \p{Punct}++(?!\S)")),
        "n_odd_words": F.regexp_count(
            F.concat(F.lit(" "), text), F.lit(IRREGULAR_WORD_PATTERN)
        ),
        "n_distinct_stop_words": F.size(F.array_intersect(words, F.lit(STOP_WORDS))),
    }
    counts = {name: count.cast("long") for name, count in signals.items()}
    return (
        with_struct_fields(rows, parts)
        .withColumns(counts)
        .drop("text", "words", "lines")
    )


def _words_in_repeated_trigrams(words: Column) -> Column:
    """Windows of three words are first sorted as numbers, hash and start; only suspects are spelled out."""

    def triple(start: Column) -> list[Column]:
        return [words[start + step] for step in range(3)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*triple(start)), 32) + start

    def spelled(code: Column) -> Column:
        start = code.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *triple(start)).alias("words"), start.alias("start")
        )

    def n_covered(starts: Column) -> Column:
        until_next = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(3))
        )
        return F.aggregate(until_next, F.lit(0), lambda total, n_words: total + n_words)

    codes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), hashed)
    suspects = _find_duplicates_by_key(codes, lambda code: F.shiftright(code, 32))
    repeated = _find_duplicates_by_key(
        F.transform(suspects, spelled), lambda window: window["words"]
    )
    return let(F.sort_array(repeated["start"]), n_covered)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values whose key another has too. Sorting must bring equal keys together."""

    def with_twins(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda own, i: key(own).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return let(F.sort_array(values), with_twins)
