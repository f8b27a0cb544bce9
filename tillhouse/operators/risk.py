"""Predict the probability that a sale is refunded or cancelled, using logistic regression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    desc,
    exp,
    lit,
    nullif,
    pmod,
    transform,
)

from tillhouse.operators.sales import COMPLETED, REFUNDED_OR_CANCELLED
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.scratch import materialize

# Features available at the time of sale. Numeric values are bucketed, with a separate bucket for null.
FEATURES = {
    "channel": "channel",
    "payment": "payment_method",
    "discount": "ceil(double(discount_pct) * 10)",
    "basket": "int(sign(quantity) * log2(abs(double(quantity)) + 1))",
    "value": "int(sign(net_amount) * log2(abs(double(net_amount)) + 1))",
    "night": "hour(event_ts) NOT BETWEEN 6 AND 21",
}

# Number of most frequent levels that get a dedicated weight. The rest are hashed into as many shared weights.
OWN_WEIGHTS = 512


@dataclass(frozen=True)
class RiskModel:
    """Logistic model whose log-odds are the ``intercept`` plus a weight per feature level, such as ``channel=web``.

    The leading ``weights`` belong to the ``common`` levels. Any others are hash buckets shared by the remaining levels.
    """

    intercept: float
    common: Sequence[str]
    weights: Sequence[float]

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add a ``risk`` column between 0 and 1. Levels without a weight are ignored, and ``status`` is not used."""
        weights = lit(list(self.weights)).cast("array<double>")
        indices = _feature_indices(
            _feature_levels(FEATURES), self.common, len(self.weights)
        )
        log_odds = aggregate(
            indices, lit(self.intercept), lambda acc, index: acc + weights[index]
        )
        return transactions.withColumn("risk", 1 / (1 + exp(-log_odds)))


def train_risk_model(transactions: DataFrame, prior_strength: float = 5.0) -> RiskModel:
    """Train on completed, refunded and cancelled transactions. Other statuses are unlabeled and excluded.

    Sales with identical features are aggregated into one weighted row, so fitting cost does not grow with the number
    of sales. Every level gets a weight, and ``prior_strength`` shrinks the weights of rare levels towards zero.
    """
    training_df = (
        transactions.where(col("status").isin(COMPLETED, *REFUNDED_OR_CANCELLED))
        .groupBy(*[F.expr(f"{expr} AS _{name}") for name, expr in FEATURES.items()])
        .agg(
            F.expr("count(*) AS sales"),
            F.expr(f"avg(int(status != '{COMPLETED}')) AS label"),
        )
        .select(
            _feature_levels({name: f"_{name}" for name in FEATURES}).alias("levels"),
            "sales",
            "label",
        )
    )
    # One featureless pseudo-observation per class keeps the model defined when a class, or all data, is missing.
    prior = create_inline_df(
        transactions.sparkSession,
        [([], 2, 0.5)],
        "levels array<string>, sales bigint, label double",
    )
    training_df = materialize(training_df.unionByName(prior))
    num_sales, base_rate = training_df.selectExpr(
        "sum(sales)", "sum(sales * label) / sum(sales)"
    ).first()
    support = (
        training_df.selectExpr("explode(levels) AS level", "sales")
        .groupBy("level")
        .agg(F.sum("sales").alias("sales"))
    )
    top_levels = [
        row.level
        for row in support.orderBy(desc("sales"), "level").take(OWN_WEIGHTS + 1)
    ]
    if not top_levels:
        return RiskModel(0.0, [], [])

    common_levels = top_levels[:OWN_WEIGHTS]
    num_weights = 2 * OWN_WEIGHTS if len(top_levels) > OWN_WEIGHTS else len(top_levels)
    counts = F.expr(
        f"transform(sequence(0, {num_weights - 1}), at -> double(array_size(filter(slots, slot -> slot = at))))"
    )
    indexed_df = training_df.withColumn(
        "slots", _feature_indices(col("levels"), common_levels, num_weights)
    )
    # Spark scales the penalty by the information in the data. Divide that out to keep the prior data-independent.
    penalty = prior_strength / (num_sales * base_rate * (1 - base_rate))
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="sales", regParam=penalty, tol=1e-2
    )
    fitted = regression.fit(
        materialize(indexed_df).withColumn("features", array_to_vector(counts))
    )
    return RiskModel(
        fitted.intercept, common_levels, fitted.coefficients.toArray().tolist()
    )


def score_risk_since(transactions: DataFrame, start_date: date) -> DataFrame:
    """Score transactions on or after ``start_date`` with a model trained only on earlier ones."""
    cutoff = lit(start_date).cast("timestamp_ntz")
    model = train_risk_model(transactions.where(col("event_ts") < cutoff))
    return model.score(transactions.where(col("event_ts") >= cutoff))


def _feature_levels(features: Mapping[str, str]) -> Column:
    return array(
        *[
            F.expr(f"concat_ws('=', '{name}', string({expr}))")
            for name, expr in features.items()
        ]
    )


def _feature_indices(
    levels: Column, common_levels: Sequence[str], num_weights: int
) -> Column:
    """Map feature levels to weight indices, dropping levels that have no weight."""
    vocabulary = lit(list(common_levels)).cast("array<string>")
    num_buckets = num_weights - len(common_levels)

    def get_index(level: Column) -> Column:
        hashed_index = (
            len(common_levels) + pmod(F.hash(level), lit(num_buckets))
            if num_buckets
            else lit(None)
        )
        return coalesce(
            nullif(array_position(vocabulary, level), lit(0)) - 1, hashed_index
        ).cast("int")

    return array_compact(transform(levels, get_index))
