"""A next-location predictor that blends per-subscriber and population-wide movement patterns.

For each context, from the most specific (subscriber, location and time) to the global one, the model stores each next
location's share of the moves. A location's score is a weighted sum of its shares. The weights are fitted by regression
on the last week of the training moves, using shares computed from the preceding weeks.

The threshold algorithm (Fagin, Lotem and Naor 2003) finds the exact best location without scoring them all: it scores
the top candidates of each context and searches deeper only where a lower-ranked one could still win. A candidate's
share in another context is looked up only if that context has more candidates and the share could change the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.functions.clock import is_weekend, shift_date
from trailgauge.functions.columns import sum_or_zero
from trailgauge.learning import ROUNDING_DIGITS
from trailgauge.operators import markov
from trailgauge.operators.movement.model import transition_counts
from trailgauge.operators.movement.prediction import (
    top_predictions,
    is_holdout,
    is_training,
)
from trailgauge.operators.relational import lookup, top_k
from trailgauge.storage.scratch import materialize

CONTEXTS = {
    "own_route": ("imsi", "loc", "hour", "weekend"),
    "own_weekly_habit": ("imsi", "hour", "weekend"),
    "own_daily_habit": ("imsi", "hour"),
    "own_places": ("imsi",),
    "place_at_hour": ("loc", "hour"),
    "place": ("loc",),
    "anyone": (),
}
CASE = ("imsi", "ts", "loc")
# All columns used by any context. Visits are deduplicated on these before the search.
FEATURE_COLUMNS = ("imsi", "loc", "hour", "weekend")
# Initial number of candidates scored per context, and its growth factor per iteration. Neither affects the results.
INITIAL_DEPTH = 3
DEPTH_FACTOR = 8
# Number of top candidates per context used as regression examples for each validation move.
EXAMPLES_PER_CONTEXT = 3
VALIDATION_DAYS = 7


@dataclass(frozen=True)
class NextLocationModel:
    shares: DataFrame
    weights: dict[str, float]


def _with_time_features(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"hour": F.hour("ts"), "weekend": is_weekend("ts")})


@cache
def _explode_context_keys() -> Column:
    """Explode to one row per context, with its index (``context``) and a hash of its feature values (``situation``)."""
    keys = [F.xxhash64(F.lit(name), *columns) for name, columns in CONTEXTS.items()]
    return F.posexplode(F.array(*keys)).alias("context", "situation")


def _value_for_context(number: int, value_col: str) -> Column:
    return F.max(F.when(F.col("context") == number, F.col(value_col)))


def _materialize_with_ids(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` with a surrogate key that can be shuffled instead of the full row."""
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()))


def _rank_within_context(measure: str) -> Column:
    """Rank candidates per ``situation``. Each window has at most one row per location, regardless of move volume."""
    return F.row_number().over(
        Window.partitionBy("situation").orderBy(F.desc(measure), "candidate")
    )


def _compute_shares(
    moves: DataFrame, is_earlier: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate's ``share`` and ``rank`` per ``situation``, for all moves and for earlier moves only."""

    def share_and_rank(count_col: str) -> Column:
        # Add 1 to the denominator to discount situations with few observations.
        share = F.col(count_col) / (
            F.sum(count_col).over(Window.partitionBy("situation")) + 1
        )
        return F.struct(
            share.alias("share"), _rank_within_context(count_col).alias("rank")
        ).alias(count_col)

    weights = {
        "overall": F.col("weight"),
        "earlier": F.when(is_earlier, F.col("weight")),
    }
    observations = moves.withColumns(weights).select(
        _explode_context_keys(), F.col("next_loc").alias("candidate"), *weights
    )
    counts = observations.groupBy("situation", "candidate").agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    ranked = materialize(
        counts.select("situation", "candidate", *map(share_and_rank, weights))
    )
    overall, earlier = (
        ranked.select("situation", "candidate", f"{name}.*") for name in weights
    )
    return overall, earlier.filter("share IS NOT NULL")


def _get_top_candidates(cases: DataFrame, shares: DataFrame, depth: int) -> DataFrame:
    """For each ``case_id``, return the candidates in the top ``depth`` of any context, with their per-context shares.

    If a context is truncated at ``depth``, candidates outside its top ranks have a null share. The ``limits`` array
    holds the upper bounds of those shares and ``situations`` holds their lookup keys. A null ``candidate`` represents
    all remaining locations and carries the upper bounds as its shares.
    """
    is_top_ranked = F.col("rank") <= depth
    ranked = shares.filter(F.col("rank") <= depth + 1).withColumn(
        "candidate", F.when(is_top_ranked, F.col("candidate"))
    )
    matches = lookup(
        cases.select("case_id", _explode_context_keys()),
        ranked.drop("rank"),
        ["situation"],
    )
    is_sentinel = F.col("candidate").isNull()
    case_window = Window.partitionBy("case_id")
    by_case = matches.withColumn(
        "situation", F.when(is_sentinel, F.col("situation"))
    ).repartition("case_id")
    candidates = by_case.groupBy("case_id", "candidate").agg(
        F.array(
            *[_value_for_context(index, "share") for index in range(len(CONTEXTS))]
        ).alias("shares"),
        F.array(
            *[_value_for_context(index, "situation") for index in range(len(CONTEXTS))]
        ).alias("situations"),
    )
    sentinel_values = {
        "limits": F.when(is_sentinel, F.col("shares")),
        "situations": F.when(is_sentinel, F.col("situations")),
    }
    with_bounds = candidates.withColumns(
        {
            name: F.first(value, ignorenulls=True).over(case_window)
            for name, value in sentinel_values.items()
        }
    )
    known_shares = {
        name: F.coalesce(
            F.col("shares")[index], F.when(F.col("limits")[index].isNull(), 0.0)
        )
        for index, name in enumerate(CONTEXTS)
    }
    return with_bounds.withColumns(known_shares).drop("shares")


def _fill_missing_shares(candidates: DataFrame, shares: DataFrame) -> DataFrame:
    """Look up the shares that :func:`_get_top_candidates` left null."""
    rows = _materialize_with_ids(candidates.drop("limits"), "row_id")
    missing_keys = [
        F.when(F.col(name).isNull(), F.col("situations")[index])
        for index, name in enumerate(CONTEXTS)
    ]
    lookup_keys = rows.select(
        "row_id",
        "candidate",
        F.posexplode(F.array(*missing_keys)).alias("context", "situation"),
    )
    matches = lookup(
        lookup_keys.filter("situation IS NOT NULL"), shares, ["situation", "candidate"]
    )
    by_row = (
        matches.select("row_id", "context", "share")
        .repartition("row_id")
        .groupBy("row_id")
    )
    pivoted_shares = by_row.agg(
        *[
            _value_for_context(index, "share").alias(f"_{name}")
            for index, name in enumerate(CONTEXTS)
        ]
    )
    filled_shares = {
        name: F.coalesce(name, f"_{name}", F.lit(0.0)) for name in CONTEXTS
    }
    return (
        rows.join(pivoted_shares, "row_id", "left")
        .withColumns(filled_shares)
        .drop("situations", *pivoted_shares.columns)
    )


def train(moves: DataFrame, split: str) -> NextLocationModel:
    """Train on moves that ended before the ``split`` date, using equal weights if the history is too short."""
    training = _with_time_features(moves.filter(is_training(split)))
    validation_start = shift_date(split, -VALIDATION_DAYS)
    shares, earlier_shares = _compute_shares(training, is_training(validation_start))
    validation = training.filter(is_holdout(validation_start))
    cases = _materialize_with_ids(
        markov.count_transitions(validation, FEATURE_COLUMNS, "next_loc"), "case_id"
    )
    top_candidates = _get_top_candidates(
        cases, earlier_shares, EXAMPLES_PER_CONTEXT
    ).filter("candidate IS NOT NULL")
    label = (F.col("candidate") == F.col("next_loc")).cast("double").alias("label")
    labelled = top_candidates.join(cases, "case_id").select(
        "candidate", "situations", *CONTEXTS, "cnt", label
    )
    candidates = _fill_missing_shares(
        labelled, earlier_shares.filter(F.col("rank") > EXAMPLES_PER_CONTEXT)
    )
    examples = materialize(candidates.select(*CONTEXTS, "cnt", "label"))

    weights = dict.fromkeys(CONTEXTS, 1.0)
    if examples.select("label").distinct().count() == 2:
        regression = LinearRegression(
            solver="normal", fitIntercept=False, regParam=0.001, weightCol="cnt"
        )
        fitted = regression.fit(
            VectorAssembler(inputCols=list(CONTEXTS), outputCol="features").transform(
                examples
            )
        )
        # Keep weights positive: the threshold algorithm requires the score to be monotonic in every share.
        clipped_weights = [
            round(max(float(weight), 10**-ROUNDING_DIGITS), ROUNDING_DIGITS)
            for weight in fitted.coefficients
        ]
        weights = dict(zip(CONTEXTS, clipped_weights))
    return NextLocationModel(shares, weights)


def _predict_at_depth(
    cases: DataFrame, shares: DataFrame, weights: dict[str, float], depth: int
) -> DataFrame:
    """Return ``predicted_loc`` per ``case_id``, or null if a location outside the top ``depth`` could score as high."""

    def weighted_score(values: dict[str, Column]) -> Column:
        return sum(weight * values[name] for name, weight in weights.items())

    lower_bound = weighted_score(
        {name: F.coalesce(name, F.lit(0.0)) for name in CONTEXTS}
    )
    upper_bound = weighted_score(
        {
            name: F.coalesce(name, F.col("limits")[index])
            for index, name in enumerate(CONTEXTS)
        }
    )
    can_win = upper_bound >= F.max(lower_bound).over(Window.partitionBy("case_id"))
    candidates = (
        _get_top_candidates(cases, shares, depth)
        .withColumn("can_win", can_win)
        .filter("can_win")
        .drop("can_win")
    )
    best_candidate = F.min(F.struct(-lower_bound, "candidate"))["candidate"].alias(
        "predicted_loc"
    )
    return (
        _fill_missing_shares(candidates, shares.filter(F.col("rank") > depth))
        .groupBy("case_id")
        .agg(best_candidate)
    )


def predict(model: NextLocationModel, visits: DataFrame) -> DataFrame:
    """Return ``predicted_loc`` for each distinct visit. It is null only if the model was trained on no moves."""
    shares = model.shares
    if "rank" not in shares.columns:
        shares = materialize(shares.withColumn("rank", _rank_within_context("share")))
    cases = _materialize_with_ids(
        _with_time_features(visits).select(*FEATURE_COLUMNS).distinct(), "case_id"
    )
    unresolved = cases
    depth = INITIAL_DEPTH
    resolved = []
    while not (resolved and unresolved.isEmpty()):
        if resolved:
            # Few cases remain, so prune the model to the situations they need before searching deeper.
            unresolved = materialize(unresolved)
            shares = materialize(
                shares.join(
                    unresolved.select(_explode_context_keys()).distinct(),
                    "situation",
                    "left_semi",
                )
            )
        predictions = materialize(
            _predict_at_depth(unresolved, shares, model.weights, depth).join(
                unresolved, "case_id"
            )
        )
        resolved.append(predictions.filter("predicted_loc IS NOT NULL"))
        unresolved = predictions.filter("predicted_loc IS NULL").select(cases.columns)
        depth = depth * DEPTH_FACTOR
    visit_features = _with_time_features(visits.select(*CASE).distinct())
    return visit_features.join(
        reduce(DataFrame.union, resolved), list(FEATURE_COLUMNS), "left"
    ).select(*CASE, "predicted_loc")


def evaluate(
    predictions: DataFrame, moves: DataFrame, split: str
) -> dict[str, float | None]:
    """Return the hit rates of the predictions and of a first-order Markov baseline on moves from ``split`` onwards."""
    baseline_predictions = top_predictions(
        transition_counts(moves.filter(is_training(split)))
    )
    baseline = baseline_predictions.withColumnRenamed("predicted_loc", "baseline_loc")
    holdout = lookup(
        lookup(moves.filter(is_holdout(split)), predictions, CASE),
        baseline,
        ["loc"],
        "left",
    )

    def hit_rate(prediction_col: str) -> Column:
        return sum_or_zero(
            F.when(F.col(prediction_col) == F.col("next_loc"), F.col("weight"))
        ) / F.sum("weight")

    rates = hit_rate("predicted_loc").alias("model_hit_rate"), hit_rate(
        "baseline_loc"
    ).alias("baseline_hit_rate")
    return (
        holdout.agg(sum_or_zero("weight").alias("tested_moves"), *rates)
        .first()
        .asDict()
    )
