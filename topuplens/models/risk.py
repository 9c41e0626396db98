"""Recharge failure risk: the overall failure rate multiplied by province, fee and hour factors.

A feature level's factor is the ratio of its observed failures to those predicted by the preceding
factors, so correlated features are not double-counted. The model is fitted on counts per combination
of levels, which makes it deterministic and its cost independent of the number of orders.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.functions.expressions import named_exprs
from topuplens.functions.times import hour_of_day
from topuplens.operators.breakdowns import FEE_CLASS
from topuplens.operators.joins import broadcast_if_small
from topuplens.operators.orders import filter_valid_request_times
from topuplens.sources.inputs import read_orders
from topuplens.sources.tables import POSITION_KEY
from topuplens.workspace import truncate_lineage, staged

TRAINING_END = datetime(2024, 3, 4, tzinfo=UTC)
FEATURE_COLUMNS = ("p_code", "fee_class", "hour_no")
# Pseudocount added to both observed and expected failures to keep factors for rare levels near 1.
PRIOR_FAILURES = 5


def with_features(orders: DataFrame) -> DataFrame:
    """Add the `hour_no` and `fee_class` features and the `is_failure` label."""
    return orders.withColumn("hour_no", hour_of_day("request_ts")).selectExpr(
        "*", f"{FEE_CLASS} AS fee_class", "s_order = 0 AS is_failure"
    )


@dataclass(frozen=True)
class RiskModel:
    overall_rate: float
    # Maps each feature to a lookup table of `level` and `factor`.
    factors: dict[str, DataFrame]

    @classmethod
    def fit(cls, orders: DataFrame) -> "RiskModel":
        counts = truncate_lineage(
            orders.groupBy(*FEATURE_COLUMNS).agg(
                *named_exprs(orders="count(*)", failures="count_if(is_failure)")
            )
        )
        model = cls(
            counts.selectExpr("ifnull(sum(failures) / sum(orders), 0)").first()[0], {}
        )
        factor_expr = f"""(sum(failures) + {PRIOR_FAILURES})
            / (double(sum(cast(orders * risk AS decimal(28, 9)))) + {PRIOR_FAILURES})"""
        for feature in FEATURE_COLUMNS:
            level_factors = (
                model.score(counts)
                .groupBy(*named_exprs(level=feature))
                .agg(*named_exprs(factor=factor_expr))
            )
            model.factors[feature] = broadcast_if_small(truncate_lineage(level_factors))
        return model

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the `risk` column. Null is treated as its own level, and unseen levels get a factor of 1."""
        scored = orders.withColumn("risk", F.lit(self.overall_rate))
        for feature, level_factors in self.factors.items():
            scored = scored.join(
                level_factors, F.expr(f"{feature} <=> level"), "left"
            ).selectExpr(*orders.columns, "least(1, risk * ifnull(factor, 1)) AS risk")
        return scored


def score_holdout_orders(orders: DataFrame, training_end: datetime) -> DataFrame:
    """Fit the model on orders placed before `training_end` and score the remaining orders."""
    is_training = F.col("request_ts") < F.lit(training_end)
    orders = staged(
        with_features(orders).select(
            *POSITION_KEY,
            *FEATURE_COLUMNS,
            "is_failure",
            is_training.alias("is_training"),
        )
    )
    model = RiskModel.fit(orders.filter("is_training"))
    return model.score(orders.filter("NOT is_training")).select(
        *POSITION_KEY, "is_failure", "risk"
    )


def order_failure_risk(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Model recharge failure probability from province, hour and amount, and score holdout orders."""
    return score_holdout_orders(
        filter_valid_request_times(read_orders(spark, data_dir)), training_end
    )
