"""Forecast next week's daily visits per location from weekly seasonality.

The forecast is the network's typical volume for a weekday times the location's share of that weekday. Recent weeks are
weighted more heavily. A low-traffic location's pattern is mostly noise, so it is shrunk towards the network's.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.clock import shift_date
from trailgauge.functions.columns import sum_or_zero
from trailgauge.learning import ROUNDING_DIGITS

WEEK_DAYS = range(7)


def count_daily_visits(visits: DataFrame) -> DataFrame:
    return visits.groupBy("loc", F.col("ts").cast("date").alias("day")).agg(
        F.count("*").alias("visits")
    )


def forecast_week(
    daily_visits: DataFrame,
    start_date: str,
    weekly_decay: float = 0.9,
    prior_visits: float = 25,
) -> DataFrame:
    """Return ``actual``, ``forecast`` and ``week_before`` per location for the seven days from ``start_date``.

    Only locations seen before ``start_date`` are included, and only earlier days are used to fit the forecast.
    The network's pattern acts as a prior with a weight of ``prior_visits`` visits.
    """
    offset = F.datediff("day", F.lit(datetime.date.fromisoformat(start_date)))
    weight = F.when(
        offset < 0, F.pow(weekly_decay, F.floor((-offset - 1) / 7))
    ).otherwise(0.0)
    weighted_daily = daily_visits.withColumns(
        {"offset": offset, "weekday": F.pmod(offset, 7), "weight": weight}
    )
    volumes, weekday_totals = _compute_weekly_seasonality(weighted_daily)

    def sum_by_weekday(value_expr: str, condition: str) -> Column:
        return F.array(
            *[
                F.expr(f"sum(IF(weekday = {weekday} AND {condition}, {value_expr}, 0))")
                for weekday in WEEK_DAYS
            ]
        )

    location_stats = (
        weighted_daily.groupBy("loc")
        .agg(
            F.min("offset").alias("first_offset"),
            F.sum(F.col("weight") * F.col("visits")).alias("mass"),
            sum_by_weekday("weight * visits", "offset < 0").alias("own"),
            sum_by_weekday("visits", "offset BETWEEN -7 AND -1").alias("week_before"),
            sum_by_weekday("visits", "offset BETWEEN 0 AND 6").alias("actual"),
        )
        .filter(F.col("first_offset") < 0)
    )
    network_total = sum(weekday_totals) or 1.0
    daily_forecasts = []
    for weekday in WEEK_DAYS:
        share = F.col("mass") / network_total
        if weekday_totals[weekday]:
            local_weight = F.col("mass") / (F.col("mass") + prior_visits)
            share = (
                local_weight * F.col("own")[weekday] / weekday_totals[weekday]
                + (1 - local_weight) * share
            )
        daily_forecasts.append(
            F.struct(
                F.lit(shift_date(start_date, weekday)).cast("date").alias("day"),
                F.col("actual")[weekday].alias("actual"),
                F.round(share * volumes[weekday], ROUNDING_DIGITS).alias("forecast"),
                F.col("week_before")[weekday].alias("week_before"),
            )
        )
    return location_stats.select("loc", F.inline(F.array(*daily_forecasts)))


def _compute_weekly_seasonality(
    weighted_daily: DataFrame,
) -> tuple[list[float], list[float]]:
    """Return the network's typical daily volume and weighted historical visit total for each weekday.

    Days are also weighted by their own volume, so a few stray records on a day with a missing feed are not mistaken
    for a low-traffic day. Weekdays with no data are imputed with the mean volume of the others.
    """
    daily_totals = (
        weighted_daily.filter(F.col("weight") > 0)
        .groupBy("day", "weekday", "weight")
        .agg(F.sum("visits").alias("visits"))
    )
    weighted_visits = F.col("weight") * F.col("visits")
    weekday_stats = (
        daily_totals.groupBy("weekday")
        .agg(
            F.sum(weighted_visits * F.col("visits")) / F.sum(weighted_visits),
            F.sum(weighted_visits),
        )
        .collect()
    )
    volumes = {weekday: volume for weekday, volume, _ in sorted(weekday_stats)}
    totals = {weekday: total for weekday, _, total in weekday_stats}
    mean_volume = sum(volumes.values()) / len(volumes) if volumes else 0.0
    return [volumes.get(weekday, mean_volume) for weekday in WEEK_DAYS], [
        totals.get(weekday, 0.0) for weekday in WEEK_DAYS
    ]


def evaluate(forecast: DataFrame) -> dict[str, float]:
    """Return the total absolute error of the forecast and of a seasonal naive baseline (the previous week)."""
    prediction_cols = {"forecast_error": "forecast", "baseline_error": "week_before"}
    error_sums = [
        sum_or_zero(F.abs(F.col(column) - F.col("actual"))).alias(name)
        for name, column in prediction_cols.items()
    ]
    return (
        forecast.agg(sum_or_zero("actual").alias("actual_visits"), *error_sums)
        .first()
        .asDict()
    )
