"""Detect robots from request behaviour rather than from the user agent.

Self-declared robots provide the labels for a logistic regression on behavioural features. An undeclared client with a
high score is probably a robot spoofing a browser user agent.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.clock import seconds_between
from trailgauge.learning import ROUNDING_DIGITS
from trailgauge.operators.web.sessions import ASSET_PATTERN

EXAMPLE_COLUMNS = ("ip", "day", "requests", "declared_robot")


def _feature_aggregates() -> dict[str, Column]:
    """Return the feature aggregations, none of which use the IP address or user agent.

    All have fixed-size buffers, so hot keys such as a proxy's daily traffic are pre-aggregated before the shuffle.
    """

    def share(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    return {
        "log_requests": F.log(F.count("*")),
        "log_mean_pause": F.log1p(
            seconds_between(F.min("ts"), F.max("ts")) / F.count("*")
        ),
        "active_hours": F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(ts))"))),
        "path_variety": F.approx_count_distinct("path", 0.1) / F.count("*"),
        "asset_share": share(F.col("path").rlike(ASSET_PATTERN)),
        "robots_txt_share": share(F.col("path") == "/robots.txt"),
        "no_referrer_share": share(F.col("referrer_host") == ""),
        "head_share": share(F.col("method") == "HEAD"),
        "post_share": share(F.col("method") == "POST"),
        "not_modified_share": share(F.col("status") == 304),
        "error_share": share(F.col("status") >= 400),
        # Round up to integers so the sum does not depend on aggregation order.
        "mean_log_bytes": F.avg(F.ceil(F.log1p(F.coalesce("bytes", F.lit(0))))),
    }


def extract_features(requests: DataFrame, min_requests: int = 3) -> DataFrame:
    """Return ``EXAMPLE_COLUMNS`` and features for each IP and day with at least ``min_requests`` requests."""
    return (
        requests.groupBy("ip", "day")
        .agg(
            F.count("*").alias("requests"),
            (2 * F.count_if("is_robot") > F.count("*")).alias("declared_robot"),
            *[feature.alias(name) for name, feature in _feature_aggregates().items()],
        )
        .filter(F.col("requests") >= min_requests)
    )


def _has_both_labels(examples: DataFrame) -> bool:
    return examples.select("declared_robot").distinct().count() == 2


def train(examples: DataFrame) -> dict[str, float]:
    """Return the fitted ``intercept`` and feature weights. If either class is missing, the model always scores 0.5."""
    if not _has_both_labels(examples):
        return {"intercept": 0.0}
    feature_cols = [name for name in examples.columns if name not in EXAMPLE_COLUMNS]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    regression = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=25, tol=1e-4
    )
    fitted = regression.fit(
        assembled.withColumn("label", F.col("declared_robot").cast("double"))
    )
    parameters = zip(
        ["intercept", *feature_cols], [fitted.intercept, *fitted.coefficients]
    )
    return {name: round(float(value), ROUNDING_DIGITS) for name, value in parameters}


def score(model: dict[str, float], examples: DataFrame) -> DataFrame:
    """Return ``EXAMPLE_COLUMNS`` and a ``robot_score`` between 0 and 1."""
    terms = [
        weight * (F.lit(1.0) if name == "intercept" else F.col(name))
        for name, weight in sorted(model.items())
    ]
    return examples.select(
        *EXAMPLE_COLUMNS, (1 / (1 + F.exp(-sum(terms)))).alias("robot_score")
    )


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC against ``declared_robot``, with counts of examples, declared robots and suspected robots."""
    counts = scored.agg(
        F.count("*").alias("cases"),
        F.count_if("declared_robot").alias("declared_robots"),
        F.count_if(~F.col("declared_robot") & (F.col("robot_score") > 0.5)).alias(
            "suspected_robots"
        ),
    ).first()
    auc = None
    if 0 < counts.declared_robots < counts.cases:
        labelled = scored.withColumn("label", F.col("declared_robot").cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="robot_score").evaluate(
            labelled
        )
    return {**counts.asDict(), "area_under_roc": auc}
