"""Prediction, evaluation and imputation for the movement model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.functions.clock import (
    HOUR_SECONDS,
    add_seconds,
    is_weekend,
    timestamp_literal,
)
from trailgauge.functions.columns import max_by_weight, sum_or_zero
from trailgauge.operators import markov
from trailgauge.operators.movement.model import (
    count_visits,
    latest_locations,
    moves_from_visit_counts,
    top_next_locations,
    transition_counts,
    transition_probabilities,
)
from trailgauge.operators.relational import lookup, top_k
from trailgauge.storage.scratch import materialize


def is_training(split_date: str) -> Column:
    """Return whether a move ended before ``split_date``. Moves spanning the split are neither training nor holdout."""
    return F.col("next_ts") < timestamp_literal(split_date)


def is_holdout(split_date: str) -> Column:
    return F.col("ts") >= timestamp_literal(split_date)


def _subscriber_move_counts(moves: DataFrame) -> DataFrame:
    return moves.groupBy("imsi", "loc", "next_loc").agg(F.sum("weight").alias("weight"))


def top_predictions(counts: DataFrame) -> DataFrame:
    """Return the most likely next location per origin, as ``predicted_loc`` and ``probability``."""
    return top_next_locations(counts, k=1).select(
        "loc", F.col("next_loc").alias("predicted_loc"), "probability"
    )


def score_visits(visits: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join :func:`top_predictions` to a batch or stream of visits. Origins unknown to the model get nulls."""
    return lookup(visits.select("imsi", "ts", "loc"), predictions, ["loc"], "left")


def predict_next_location(visits: DataFrame, k: int = 3) -> DataFrame:
    """Predict each subscriber's ``k`` most likely next locations from their latest location.

    The score is the subscriber's own transition probability, smoothed with the global model as a prior worth one move.
    A destination the subscriber has never moved to from this origin can only qualify if it is in the global top ``k``,
    so those and the subscriber's own destinations are the only candidates needed, even at a hub with high fan-out.
    """
    visit_counts = materialize(count_visits(visits))
    subscriber_moves = materialize(
        _subscriber_move_counts(moves_from_visit_counts(visit_counts))
    )
    counts = transition_counts(subscriber_moves)
    latest = latest_locations(visit_counts)
    personal = lookup(subscriber_moves, latest, ["imsi", "loc"])
    popular = lookup(
        latest,
        top_k(counts, ["loc"], [F.desc("cnt"), "next_loc"], k).select(
            "loc", "next_loc"
        ),
        ["loc"],
    )
    candidates = _subscriber_move_counts(
        personal.unionByName(popular.withColumn("weight", F.lit(0)))
    )

    with_counts = lookup(candidates, counts, ["loc", "next_loc"])
    ranked = top_k(
        with_counts,
        ["imsi"],
        [F.desc("weight"), F.desc("cnt"), "next_loc"],
        k,
        "choice",
    )
    subscriber_totals = candidates.groupBy("imsi").agg(
        F.sum("weight").alias("own_total")
    )
    with_totals = lookup(
        ranked.join(subscriber_totals, "imsi"),
        markov.context_totals(counts, ["loc"]),
        ["loc"],
    )
    score = (F.col("weight") + F.col("cnt") / F.col("total")) / (F.col("own_total") + 1)
    return with_totals.select("imsi", "choice", "loc", "next_loc", score.alias("score"))


def backtest(moves: DataFrame, split_date: str) -> DataFrame:
    """Train on moves before ``split_date`` and report daily coverage and top-1 and top-3 hits on the holdout set."""
    with_day = moves.filter(
        is_training(split_date) | is_holdout(split_date)
    ).withColumn("day", F.when(is_holdout(split_date), F.col("ts").cast("date")))
    counts = materialize(markov.count_transitions(with_day, ["day", "loc"], "next_loc"))
    ranked = top_k(
        counts.filter(F.col("day").isNull()), ["loc"], [F.desc("cnt"), "next_loc"], 3
    )
    predictions = ranked.groupBy("loc").agg(
        F.min_by("next_loc", "rank").alias("top1"),
        F.collect_list("next_loc").alias("top3"),
    )
    metrics = {
        "moves": F.lit(True),
        "covered": F.col("top1").isNotNull(),
        "top1_hits": F.col("top1") == F.col("next_loc"),
        "top3_hits": F.array_contains("top3", F.col("next_loc")),
    }
    return (
        lookup(counts.filter(F.col("day").isNotNull()), predictions, ["loc"], "left")
        .groupBy("day")
        .agg(
            *[
                sum_or_zero(F.when(condition, F.col("cnt"))).alias(name)
                for name, condition in metrics.items()
            ]
        )
        .withColumn("hit_rate", F.col("top3_hits") / F.col("moves"))
    )


def subscriber_predictability(moves: DataFrame) -> DataFrame:
    """Compute the mean surprisal of each subscriber's moves in bits, under their own model and the global model."""
    subscriber_moves = _subscriber_move_counts(moves)
    weight = F.col("weight")
    per_origin = (
        lookup(
            subscriber_moves,
            transition_probabilities(transition_counts(subscriber_moves)),
            ["loc", "next_loc"],
        )
        .groupBy("imsi", "loc")
        .agg(
            F.sum(weight).alias("moves"),
            (
                F.sum(weight) * F.log2(F.sum(weight)) - F.sum(weight * F.log2(weight))
            ).alias("own_bits"),
            F.sum(weight * F.log2(F.col("total") / F.col("cnt"))).alias("model_bits"),
        )
    )
    means = [
        (F.sum(bits_col) / F.sum("moves")).alias(bits_col)
        for bits_col in ("own_bits", "model_bits")
    ]
    return per_origin.groupBy("imsi").agg(F.sum("moves").alias("moves"), *means)


def transition_drift(moves: DataFrame, split_date: str) -> DataFrame:
    """Compute the drift in each origin's next-location distribution.

    Drift is the total variation distance between the distributions before ``split_date`` and from that date onwards.
    """
    periods = {"early": ~is_holdout(split_date), "late": is_holdout(split_date)}
    counts = moves.groupBy("loc", "next_loc").agg(
        *[
            sum_or_zero(F.when(condition, F.col("weight"))).alias(name)
            for name, condition in periods.items()
        ]
    )
    origins = (
        counts.groupBy("loc")
        .agg(
            *[F.sum(name).alias(f"{name}_moves") for name in periods],
            *[max_by_weight("next_loc", name).alias(f"{name}_top") for name in periods],
        )
        .filter("early_moves > 0 AND late_moves > 0")
    )
    # Compare proportions over a common denominator, so equal proportions give exactly 0.
    early_moves = F.col("early_moves").cast("double")
    late_moves = F.col("late_moves").cast("double")
    difference = F.sum(F.abs(F.col("early") * late_moves - F.col("late") * early_moves))
    return (
        lookup(counts, origins, ["loc"])
        .groupBy(*origins.columns)
        .agg((difference / (2 * early_moves * late_moves)).alias("drift"))
        .select("loc", "early_moves", "late_moves", "drift", "early_top", "late_top")
    )


def impute_missing_visits(visits: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Impute visits that are probably missing from the feed, using each subscriber's modal locations.

    The modal location is the one reported most often for an hour and day type (weekday or weekend). If it is reported
    on more than ``min_share`` of the subscriber's active days of that type, it is imputed on those with no visit in
    that hour. Days without any visits are not imputed. ``share`` is the support for the imputed location.
    """
    group_keys = ["imsi", "weekend"]
    time_cols = {
        "day": F.col("ts").cast("date"),
        "weekend": is_weekend("ts"),
        "hour": F.hour("ts"),
    }
    distinct_visits = materialize(
        visits.select("imsi", "ts", "loc").distinct()
    ).withColumns(time_cols)
    active_days = (
        distinct_visits.groupBy(*group_keys, "day")
        .agg(F.bit_or(F.expr("shiftleft(1, hour)")).alias("reported_hours"))
        .withColumn("days", F.count("*").over(Window.partitionBy(*group_keys)))
    )
    modal_locations = (
        distinct_visits.groupBy(*group_keys, "hour", "loc")
        .agg(F.count("*").alias("times"))
        .groupBy(*group_keys, "hour")
        .agg(max_by_weight("loc", "times").alias("loc"), F.max("times").alias("times"))
    )
    share = F.col("times") / F.col("days")
    gaps = active_days.join(modal_locations, group_keys).filter(
        (F.bit_get("reported_hours", "hour") == 0) & (share > min_share)
    )
    ts = add_seconds(F.col("day").cast("timestamp_ntz"), F.col("hour") * HOUR_SECONDS)
    return gaps.select("imsi", ts.alias("ts"), "loc", share.alias("share"))
