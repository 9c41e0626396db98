"""Weighted sampling of corpus sources, with a cap on the number of epochs per source.

The mixing plan has one row per source. A document's repeat count needs only its source's plan row,
so texts are not shuffled unless there are too many sources to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topuplens.llm.frames import WORD_PATTERN, null_to_empty
from topuplens.operators.joins import broadcast_if_small
from topuplens.workspace import truncate_lineage, staged

# Bucket each source's documents into 2**12 strata by sampling hash, so only one stratum needs sorting.
STRATUM_BITS = 12
# Number of documents, starting at the first overflow, considered for filling the gap to the target.
MAX_FILL_CANDIDATES = 64

# Greedily select the `choices` that fit, then add the smallest skipped one if that gets closer to the target.
FILL_GAP_SQL = """aggregate(choices,
    named_struct('gap', gap, 'draws', cast(array() AS array<long>),
        'spare', cast(NULL AS struct<size long, draw long>)),
    (fill, next) -> if(next.size <= fill.gap,
        named_struct('gap', fill.gap - next.size, 'draws', array_append(fill.draws, next.draw), 'spare', fill.spare),
        named_struct('gap', fill.gap, 'draws', fill.draws,
            'spare', least(fill.spare, named_struct('size', next.size, 'draw', next.draw)))),
    fill -> if(fill.spare.size < 2 * fill.gap, array_append(fill.draws, fill.spare.draw), fill.draws))"""


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` for each row, staged for reuse during planning.

    `size` is the word count of the full text, or 0 if it is null or empty. Duplicate rows each count
    and other columns are ignored. Empty input returns an empty result and therefore an empty plan.
    """
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    return staged(docs.select("doc_id", "source", word_count.alias("size")))


def assign_round_robin_weights(
    sizes_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return `source` and `weight`, cycling through `weights` with sources in code point order, null last."""
    source_order = F.col("source").asc_nulls_last()
    partitioned_df = (
        sizes_df.select("source").distinct().repartitionByRange(source_order)
    )
    sources_df = truncate_lineage(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )
    # The global window only processes one row per partition.
    offsets_df = (
        sources_df.groupBy("range")
        .count()
        .selectExpr("range", "sum(count) OVER (ORDER BY range) - count AS before")
    )
    source_index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("range").orderBy(source_order))
        - 1
    )
    weight = F.lit([float(weight) for weight in weights])[
        (source_index % len(weights)).cast("int")
    ]
    return sources_df.join(F.broadcast(offsets_df), "range").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return `source_size`, the `target` word count and sampling parameters for each source in `sizes_df`.

    A budget of `budget_share` times the total word count is allocated by weight. Each target is capped
    at `max_epochs` times its source size, and the excess is redistributed until no target exceeds its
    cap. If every source is capped, the rest of the budget is unused. Null is treated as a regular
    source. Sources without a positive weight get nothing, and multiple weights per source are summed.

    Each document is included once per full epoch of its source. The fractional epoch is filled with
    whole documents in seeded random order, skipping those that no longer fit near the end. A source
    therefore misses its target by at most half a document, and usually by half of a short one.
    Rows sharing a doc_id, including null, share a position in that order and are sampled as one document.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    combined_df = sizes_df.selectExpr("source", "size", "0D AS weight").union(
        weights_df.selectExpr("source", "NULL", "greatest(double(weight), 0)")
    )
    sources_df = truncate_lineage(
        combined_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .filter("source_size IS NOT NULL")
    )
    targets_df = (
        sources_df.withColumn(
            "target", _water_filling_target(sources_df, budget_share, max_epochs)
        )
        .withColumn(
            "epochs", F.expr("ifnull(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("remainder", F.expr("target - epochs * source_size"))
    )
    draws_df = sizes_df.withColumn("draw", _sampling_hash(F.lit(seed)))
    plan_df = truncate_lineage(
        _join_by_source(
            targets_df, truncate_lineage(_find_first_overflows(draws_df, targets_df))
        )
    )
    filled_plan_df = _join_by_source(
        plan_df, truncate_lineage(_select_gap_fillers(draws_df, plan_df))
    )
    return truncate_lineage(
        filled_plan_df.withColumn("seed", F.lit(seed)).drop("remainder", "gap")
    )


def with_repeats(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Add or replace the `source_size`, `target` and `repeats` columns. Requires `doc_id` and `source`."""
    new_columns = ["plan.source_size", "plan.target", _repeat_count().alias("repeats")]
    return _join_plan(df.drop("source_size", "target", "repeats"), plan_df).select(
        "rows.*", *new_columns
    )


def apply_mix(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Emit each row unchanged, as many times as the plan specifies. Empty input returns an empty result."""
    copies = F.array_repeat(F.struct("rows.*"), _repeat_count().cast("int"))
    return (
        _join_plan(docs, plan_df)
        .select(F.explode(copies).alias("copy"))
        .select("copy.*")
    )


def _water_filling_target(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> Column:
    """Compute targets by water-filling: raise the words per unit of weight until no more sources are capped."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * words_per_weight < cap)
        stats = sources_df.agg(
            F.count_if(is_uncapped).alias("n_open"),
            F.sum(F.when(is_uncapped, weight)).alias("open_weight"),
            F.sum(F.when((weight > 0) & ~is_uncapped, cap).otherwise(0)).alias(
                "clamped"
            ),
            F.sum("source_size").alias("words"),
        ).first()
        if stats.n_open in (0, prev_n_uncapped):
            return F.least(weight * words_per_weight, cap)
        words_per_weight = max(
            words_per_weight,
            (budget_share * stats.words - stats.clamped) / stats.open_weight,
        )
        prev_n_uncapped = stats.n_open


def _find_first_overflows(draws_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find each source's first draw that overflows the remainder (`misfit`) and the `gap` left before it."""
    draws_df = draws_df.withColumn("stratum", F.shiftright("draw", 64 - STRATUM_BITS))
    strata_df = (
        draws_df.groupBy("source", "stratum")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "before",
            F.expr("sum(size) OVER (PARTITION BY source ORDER BY stratum) - size"),
        )
    )
    cutoff_strata_df = truncate_lineage(
        _join_by_source(strata_df, targets_df.select("source", "remainder"))
        .filter("0 < remainder AND before <= remainder AND remainder < before + size")
        .selectExpr("source", "stratum AS divided", "remainder - before AS wanted")
    )
    return (
        _join_by_source(draws_df, cutoff_strata_df)
        .filter("stratum = divided")
        .groupBy("source", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "gap",
            F.expr(
                "wanted - (sum(size) OVER (PARTITION BY source ORDER BY draw) - size)"
            ),
        )
        .filter("0 <= gap AND gap < size")
        .selectExpr("source", "draw AS misfit", "gap")
    )


def _select_gap_fillers(draws_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Select draws at or after `misfit` to fill each source's gap. Each task shuffles only its first few."""
    return (
        _join_by_source(draws_df, plan_df.select("source", "misfit", "gap"))
        .filter("draw >= misfit")
        .withColumn(
            "place", F.dense_rank().over(Window.partitionBy("source").orderBy("draw"))
        )
        .filter(f"place <= {MAX_FILL_CANDIDATES}")
        .groupBy("source", "gap", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("source", "gap")
        .agg(F.expr("sort_array(collect_list(struct(draw, size))) AS choices"))
        .selectExpr("source", f"{FILL_GAP_SQL} AS fillers")
    )


def _sampling_hash(seed: Column) -> Column:
    return F.xxhash64(seed, F.col("doc_id").cast("long"))


def _repeat_count() -> Column:
    draw = _sampling_hash(F.col("plan.seed"))
    extra_repeat = F.when(
        (draw < F.col("plan.misfit")) | F.array_contains("plan.fillers", draw), 1
    ).otherwise(0)
    return F.coalesce(F.col("plan.epochs"), F.lit(0)) + extra_repeat


def _join_plan(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    join_condition = F.expr("rows.source <=> plan.source")
    return df.alias("rows").join(
        broadcast_if_small(plan_df).alias("plan"), join_condition, "left"
    )


def _join_by_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    new_columns = [f"plan.{name}" for name in lookup_df.columns if name != "source"]
    return _join_plan(df, lookup_df).select("rows.*", *new_columns)
