"""Forecast daily pickups per region as the product of recent level, weekday seasonality and a holiday effect.

Seasonality and the holiday effect are pooled across regions, so small regions benefit from the data of large ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.arithmetic import share
from parcelmart.functions.columns import aliased_columns
from parcelmart.functions.times import date_literal
from parcelmart.learning.store import ModelStore
from parcelmart.model.entities import DELIVERIES, ROUTES
from parcelmart.plans.staging import read_latest_records
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import materialized, work_folder

# Default last day of the training history.
DEFAULT_HISTORY_END = date(2025, 6, 2)

HORIZON_DAYS = 28
BASELINE_DAYS = 28

# Half-life of the exponentially decaying weights used to estimate a region's level.
HALF_LIFE_DAYS = 21

# Daily volume is normalized by the non-holiday mean of its tumbling window, which spans whole weeks.
SMOOTHING_WINDOW_DAYS = 28


def compute_daily_volumes(
    deliveries: DataFrame, routes: DataFrame, holidays: DataFrame, history_end: date
) -> DataFrame:
    """Count each region's daily pickups from its first pickup through the forecast horizon, where `age` is negative."""
    end_expr = date_literal(history_end)
    counts = materialized(
        deliveries.where("pickup_time IS NOT NULL")
        .groupBy("route_id", *aliased_columns(day="to_date(pickup_time)"))
        .count()
        .join(routes.where("region IS NOT NULL"), "route_id")
        .groupBy("region", "day")
        .agg(*aliased_columns(pickups="sum(count)"))
    )
    first_days = (
        counts.where(f"day <= {end_expr}")
        .groupBy("region")
        .agg(*aliased_columns(first_day="min(day)"))
    )
    return (
        first_days.selectExpr(
            "region",
            f"explode(sequence(first_day, date_add({end_expr}, {HORIZON_DAYS}))) AS day",
        )
        .join(counts, ["region", "day"], "left")
        .join(
            holidays.selectExpr("holiday_date AS day", "true AS listed").distinct(),
            "day",
            "left",
        )
        .selectExpr(
            "region",
            "day",
            "weekday(day) AS weekday",
            f"datediff({end_expr}, day) AS age",
            "coalesce(pickups, 0) AS pickups",
            "listed IS NOT NULL AS is_holiday",
        )
    )


def forecast(volumes: DataFrame) -> DataFrame:
    """Return actual, predicted and baseline pickups for each region and day in the forecast horizon."""
    history = volumes.where("age >= 0")
    with_seasonality = volumes.selectExpr(
        "*", f"{_seasonal_factor_expr(history)} AS shape"
    )
    weight = f"pow(0.5, age / {HALF_LIFE_DAYS})"
    levels = (
        with_seasonality.where("age >= 0")
        .groupBy("region")
        .agg(
            *aliased_columns(
                level=f"coalesce({share(f'sum({weight} * pickups)', f'sum({weight} * shape)')}, 0)",
                baseline_pickups=f"sum(if(age < {BASELINE_DAYS}, pickups, 0)) / {BASELINE_DAYS}",
            )
        )
    )
    return (
        with_seasonality.where("age < 0")
        .join(levels, "region")
        .selectExpr(
            "region",
            "day AS forecast_date",
            "pickups AS actual_pickups",
            "level * shape AS predicted_pickups",
            "baseline_pickups",
        )
    )


def _seasonal_factor_expr(history: DataFrame) -> str:
    """Build a SQL expression for a day's seasonal factor from at most 14 (weekday, is_holiday) groups.

    Each day is normalized by its window's mean, so neither trend nor long gaps without pickups bias the result.
    """
    daily_totals = history.groupBy("age", "weekday", "is_holiday").agg(
        *aliased_columns(pickups="sum(pickups)")
    )
    window_mean = f"coalesce(avg(if(is_holiday, NULL, pickups)) OVER (PARTITION BY age DIV {SMOOTHING_WINDOW_DAYS}), 0)"
    by_day_type = daily_totals.selectExpr("*", f"{window_mean} AS around").groupBy(
        "weekday", "is_holiday"
    )
    day_type_totals = (
        by_day_type.agg(*aliased_columns(pickups="sum(pickups)", around="sum(around)"))
        .where("around > 0")
        .collect()
    )
    weekday_factors = dict.fromkeys(range(7), 1.0) | {
        row.weekday: row.pickups / row.around
        for row in day_type_totals
        if not row.is_holiday
    }
    holiday_totals = sorted(row for row in day_type_totals if row.is_holiday)
    expected_pickups = sum(
        weekday_factors[row.weekday] * row.around for row in holiday_totals
    )
    holiday_factor = (
        sum(row.pickups for row in holiday_totals) / expected_pickups
        if expected_pickups
        else 1.0
    )
    return f"array({', '.join(f'{factor!r}d' for factor in weekday_factors.values())})[weekday] * if(is_holiday, {holiday_factor!r}d, 1)"


def forecast_daily_volume(
    spark: SparkSession,
    source_dir: str,
    history_end: date = DEFAULT_HISTORY_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast four weeks of daily pickups per region and report the error against a flat-average baseline."""
    extracts = Extracts(spark, source_dir)
    volumes = compute_daily_volumes(
        read_latest_records(extracts, DELIVERIES),
        read_latest_records(extracts, ROUTES),
        extracts.holidays(),
        history_end,
    )
    predictions = forecast(materialized(volumes))
    error_metrics = aliased_columns(
        pickups="sum(actual_pickups)",
        forecast_error="sum(abs(predicted_pickups - actual_pickups))",
        baseline_error="sum(abs(baseline_pickups - actual_pickups))",
    )
    ModelStore(spark, model_dir or work_folder(spark)).report(
        "quality", predictions.agg(*error_metrics)
    )
    return predictions.drop("baseline_pickups")
