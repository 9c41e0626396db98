"""Document fingerprints from which the changed paragraphs can be read back.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest goes into three cells, which hold a count, the XOR of their digests
and the XOR of checksums. Subtracting two tables cancels what the texts share. A cell that is left
with one digest gives it away, and taking that digest out frees others: this is peeling.

All functions are column expressions of built-in functions, so nothing is shuffled. A table is the
sorted array of its non-empty cells, which keeps the work at n log n in the number of paragraphs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.functions.expressions import with_struct_fields
from topuplens.llm.frames import WORD_PATTERN, let

CELLS_PER_DIGEST = 3
# Three subtables of 12 cells reveal up to some 20 differing paragraphs.
WIDTH = 12
GROWTH, MOST_RETRIES = 4, 12
# Peeling that needs more rounds is near failure, and is retried like one.
MAX_PEEL_ITERATIONS = 24


def compare_versions(
    rows: DataFrame, original: str, versions: Sequence[str]
) -> DataFrame:
    """Fingerprint some text columns, and find out how each of the `versions` differs from the `original`.

    Adds `<column>_fingerprint` for all of them, and `<version>_change`, a struct of:

    - `removed`, `added`: the `paragraph_digests` that only the original, or only the version, has
    - `width`: that of the subtables that could be peeled. Where the fingerprints' own are too small,
      both tables are built again with four times the cells until they are not.
    - `likeness`: the Jaccard similarity of the two sets of paragraphs, from 0 to 1

    A repeated paragraph counts once. A null text is an empty one, and two of those are alike. Rows are
    independent and keep their columns, except any with the names of the added ones. A very long text
    is sketched whole, into as few cells as any other. An empty table gives an empty result.
    """
    texts = [original, *versions]
    sketches = F.col("sketches")
    added = {
        f"{name}_fingerprint": _serialize_sketch(sketches[place])
        for place, name in enumerate(texts)
    }
    added |= {
        f"{name}_change": F.col("changes")[place] for place, name in enumerate(versions)
    }
    sketched = rows.drop(*added).select(
        F.struct("*").alias("row"),
        F.transform(F.array(*texts), _build_sketch).alias("sketches"),
    )
    changes = F.transform(
        F.slice(sketches, 2, len(versions)),
        lambda new: _compare_sketches(sketches[0], new),
    )
    return with_struct_fields(sketched, F.struct(changes.alias("changes"))).select(
        "row.*", *(column.alias(name) for name, column in added.items())
    )


def fingerprint(text: Column) -> Column:
    """A string of bounded length, the same for all texts with the same set of paragraphs."""
    return _serialize_sketch(_build_sketch(text))


def paragraph_digests(text: Column) -> Column:
    """The distinct XXH64 digests of the lines that have a word. A null text has none."""
    paragraphs = F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint_difference(old: Column, new: Column) -> Column:
    """From two stored fingerprints alone, the digests `removed` and `added`; null if they are too many."""
    return _peel(_subtract(_parse_sketch(old), _parse_sketch(new)), F.lit(WIDTH))


def _build_sketch(text: Column) -> Column:
    return let(
        paragraph_digests(text),
        lambda digests: F.struct(
            digests.alias("digests"), _table(digests, F.lit(WIDTH)).alias("table")
        ),
    )


def _serialize_sketch(sketched: Column) -> Column:
    cells = F.transform(
        sketched["table"],
        lambda cell: F.concat_ws(
            ":", *(F.hex(cell[name]) for name in ("place", "count", "digest", "check"))
        ),
    )
    return F.concat_ws(",", F.lit(f"{CELLS_PER_DIGEST}x{WIDTH}"), cells)


def _compare_sketches(old: Column, new: Column) -> Column:
    def attempt(old_table: Column, new_table: Column, width: Column) -> Column:
        return F.struct(
            _peel(_subtract(old_table, new_table), width).alias("found"),
            width.alias("width"),
        )

    def retry(last: Column, width: Column) -> Column:
        larger = attempt(
            _table(old["digests"], width), _table(new["digests"], width), width
        )
        # Each peeled digest empties a cell, so a table with fewer cells than differences is not worth building.
        may_fit = (
            F.abs(F.size(old["digests"]) - F.size(new["digests"]))
            <= CELLS_PER_DIGEST * width
        )
        return F.when(last["found"].isNull() & may_fit, larger).otherwise(last)

    def summary(last: Column) -> Column:
        removed = last["found"]["removed"]
        added = last["found"]["added"]
        n_old = F.size(old["digests"])
        n_either = n_old + F.size(added)
        likeness = F.when(n_either == 0, 1.0).otherwise(
            (n_old - F.size(removed)) / n_either
        )
        return F.struct(
            removed.alias("removed"),
            added.alias("added"),
            last["width"].alias("width"),
            likeness.alias("likeness"),
        )

    widths = F.lit([WIDTH * GROWTH**retries for retries in range(1, MOST_RETRIES + 1)])
    return F.aggregate(
        widths, attempt(old["table"], new["table"], F.lit(WIDTH)), retry, summary
    )


def _cell(place: Column, count: Column, digest: Column, check: Column) -> Column:
    return F.struct(
        place.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        check.alias("check"),
    )


def _build_cell_entries(digests: Column, width: Column, count: int) -> Column:
    """What adding the digests `count` times does to a table: one entry for each in each subtable."""

    def entry(digest: Column, subtable: int) -> Column:
        place = F.pmod(F.xxhash64(digest, F.lit(subtable)), width) + subtable * width
        return _cell(place, F.lit(count).cast("long"), digest, F.xxhash64(digest))

    return F.flatten(
        F.transform(
            digests,
            lambda digest: F.array(
                *(entry(digest, n) for n in range(CELLS_PER_DIGEST))
            ),
        )
    )


def _sum_cell_entries(entries: Column) -> Column:
    """Add up the entries of each place, and leave out the cells that come to nothing."""

    def add(total: Column, entry: Column) -> Column:
        xors = (total[name].bitwiseXOR(entry[name]) for name in ("digest", "check"))
        return _cell(total["place"], total["count"] + entry["count"], *xors)

    def cells(ordered: Column) -> Column:
        ends = F.filter(
            F.transform(ordered, lambda _, i: i + 1),
            lambda end: ~F.get(ordered, end)["place"].eqNullSafe(
                ordered[end - 1]["place"]
            ),
        )

        def run_total(end_before: Column, end: Column) -> Column:
            start = F.coalesce(end_before, F.lit(0))
            return F.aggregate(
                F.slice(ordered, start + 1, end - start - 1), ordered[end - 1], add
            )

        return let(
            ends,
            lambda ends: F.transform(
                ends, lambda end, i: run_total(F.get(ends, i - 1), end)
            ),
        )

    return F.filter(
        let(F.sort_array(entries), cells),
        lambda cell: (cell["count"] != 0) | (cell["check"] != 0),
    )


def _table(digests: Column, width: Column) -> Column:
    return _sum_cell_entries(_build_cell_entries(digests, width, 1))


def _subtract(old: Column, new: Column) -> Column:
    negated = F.transform(
        new,
        lambda cell: _cell(
            cell["place"], -cell["count"], cell["digest"], cell["check"]
        ),
    )
    return _sum_cell_entries(F.concat(old, negated))


def _parse_sketch(stored: Column) -> Column:
    def number(digits: Column) -> Column:
        high, low = (
            F.conv(F.substring(F.lpad(digits, 16, "0"), at, 8), 16, 10).cast("long")
            for at in (1, 9)
        )
        return F.shiftleft(high, 32).bitwiseOR(low)

    cells = F.filter(F.split(stored, ","), lambda _, i: i > 0)
    return F.transform(
        cells,
        lambda cell: _cell(*(number(F.split(cell, ":")[field]) for field in range(4))),
    )


def _peel(difference: Column, width: Column) -> Column:
    """The digests counted 1 (`removed`) and -1 (`added`) in a table, or null if cells remain."""

    def state(cells: Column, removed: Column, added: Column, is_over: Column) -> Column:
        return F.struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            is_over.alias("is_over"),
        )

    def alone(cells: Column, count: int) -> Column:
        pure = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["check"] == F.xxhash64(cell["digest"])),
        )
        return F.array_distinct(pure["digest"])

    def one_round(last: Column, _: Column) -> Column:
        def take_out(freed: Column) -> Column:
            removed, added = freed[0], freed[1]
            cells = _sum_cell_entries(
                F.concat(
                    last["cells"],
                    _build_cell_entries(removed, width, -1),
                    _build_cell_entries(added, width, 1),
                )
            )
            is_over = F.size(removed) + F.size(added) == 0
            peeled = state(
                cells,
                F.concat(last["removed"], removed),
                F.concat(last["added"], added),
                is_over,
            )
            return F.when(is_over, last.withField("is_over", is_over)).otherwise(peeled)

        freed = F.array(alone(last["cells"], 1), alone(last["cells"], -1))
        return F.when(last["is_over"], last).otherwise(let(freed, take_out))

    def outcome(last: Column) -> Column:
        found = (F.sort_array(last[side]).alias(side) for side in ("removed", "added"))
        return F.when(F.size(last["cells"]) == 0, F.struct(*found))

    none = F.array().cast("array<long>")
    rounds = F.sequence(F.lit(1), F.lit(MAX_PEEL_ITERATIONS))
    return F.aggregate(
        rounds, state(difference, none, none, F.lit(False)), one_round, outcome
    )
