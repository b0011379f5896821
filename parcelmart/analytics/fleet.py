"""Driver and vehicle reports: rankings, working hours, on-time rates, compliance and trip anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import all_not_null, aliased_columns
from parcelmart.functions.times import epoch_seconds
from parcelmart.model.entities import DELIVERIES, DRIVERS, PACKAGES, VEHICLES
from parcelmart.model.views import PUNCTUALITY_WINDOW_DAYS
from parcelmart.operators.intervals import conflicts
from parcelmart.operators.lookup import lookup
from parcelmart.operators.median import exact_medians
from parcelmart.operators.running import running_totals
from parcelmart.plans.marts import resource_performance
from parcelmart.plans.replay import replay
from parcelmart.plans.staging import read_latest_records
from parcelmart.plans.star import StarSchema
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import materialized

# Maps each date-based violation type to its deadline column.
DEADLINE_COLUMNS = {
    "LICENSE": "license_expiry",
    "INSURANCE": "insurance_expiry",
    "SERVICE": "next_service_date",
}

FUEL_MEASURES = ("distance_km", "fuel_used_liters")

# Distances and fuel quantities at or above this value are treated as data entry errors.
MEASURE_UPPER_BOUND = 100_000_000


def with_performance_rank(resources: DataFrame) -> DataFrame:
    """Populate the resource mart's `performance_rank` per resource type, ordered by deliveries, then on-time rate.

    A rank window would shuffle all drivers into a single partition. Instead, rows are counted per distinct
    score, and each rank is derived from the cumulative count of rows with a better score.
    """
    # Encode both sort keys in one score, where lower is better. A percentage has 10,001 possible values.
    score_expr = "-total_deliveries * 10001 - bigint(round(100 * coalesce(on_time_percentage, 0)))"
    scored = materialized(resources).selectExpr(
        "* EXCEPT (performance_rank)", f"{score_expr} AS score", "1 AS tied"
    )
    ranks = running_totals(
        scored, ["resource_type"], "score", 100_000, {"reached": "tied"}
    ).selectExpr(
        "resource_type", "score", "int(reached - tied + 1) AS performance_rank"
    )
    ranked = lookup(
        scored,
        materialized(ranks),
        ["resource_type", "score"],
        spread_by=["resource_identifier"],
    )
    return ranked.select(resources.columns)


def compute_rolling_on_time_rate(
    deliveries: DataFrame, lookback_days: int = PUNCTUALITY_WINDOW_DAYS
) -> DataFrame:
    """Compute the on-time rate per driver and working day over that day and the preceding `lookback_days`.

    The window runs over daily aggregates.
    """
    rolling_window = f"OVER (PARTITION BY driver_id ORDER BY unix_date(date_value) RANGE {lookback_days} PRECEDING)"
    return (
        deliveries.where(all_not_null("driver_id", "delivery_time"))
        .groupBy("driver_id", *aliased_columns(date_value="to_date(delivery_time)"))
        .agg(
            *aliased_columns(
                day_deliveries="count(*)", on_time="count_if(on_time_flag)"
            )
        )
        .selectExpr(
            "* EXCEPT (on_time)",
            f"sum(day_deliveries) {rolling_window} AS trailing_deliveries",
            f"sum(on_time) {rolling_window} AS trailing_on_time",
        )
        .selectExpr(
            "*", "100 * trailing_on_time / trailing_deliveries AS on_time_percentage"
        )
    )


def find_compliance_violations(star: StarSchema) -> DataFrame:
    """Return one row per fact and violation, based on the driver, vehicle and package versions the fact references."""
    facts = star.facts_with(
        {
            DRIVERS: ["driver_id", "license_expiry"],
            VEHICLES: [
                "vehicle_id",
                "insurance_expiry",
                "next_service_date",
                "capacity_kg",
            ],
            PACKAGES: ["weight_kg"],
        }
    )
    check_exprs = [
        f"'{violation}', datediff(to_date(delivery_time), {column}), NULL"
        for violation, column in DEADLINE_COLUMNS.items()
    ]
    check_exprs.append(
        "'OVERLOAD', NULL, CAST(weight_kg - capacity_kg AS decimal(15,2))"
    )
    return (
        facts.selectExpr(
            "*",
            f"stack({len(check_exprs)}, {', '.join(check_exprs)}) AS (breach, days_over, kg_over)",
        )
        .where("days_over > 0 OR kg_over > 0")
        .selectExpr(
            "delivery_id",
            "breach",
            "to_date(delivery_time) AS delivered_on",
            "driver_id",
            "vehicle_id",
            "days_over",
            "kg_over",
        )
    )


def find_double_bookings(deliveries: DataFrame) -> DataFrame:
    """Return trips that overlap another trip by the same driver in a different vehicle."""
    columns = [
        "delivery_id",
        "driver_id",
        "vehicle_id",
        "departure_time",
        "arrival_time",
    ]
    trips = deliveries.where(
        f"{all_not_null('driver_id', 'vehicle_id')} AND arrival_time > departure_time"
    )
    intervals = materialized(trips.select(*columns)).selectExpr(
        "*",
        f"{epoch_seconds('departure_time')} AS start",
        f"{epoch_seconds('arrival_time')} AS end",
    )
    overlapping_trips = conflicts(
        intervals, "delivery_id", group="driver_id", side="vehicle_id"
    )
    return overlapping_trips.selectExpr(
        *columns, "conflicts AS clashes", "first_conflict AS first_clash_id"
    )


def find_fuel_outliers(deliveries: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return deliveries that used more than `factor` times their vehicle's median fuel per kilometer."""
    range_checks = [
        f"{measure} > 0 AND {measure} < {MEASURE_UPPER_BOUND}"
        for measure in FUEL_MEASURES
    ]
    fuel_rates = materialized(
        deliveries.where(
            " AND ".join(["vehicle_id IS NOT NULL", *range_checks])
        ).selectExpr(
            "delivery_id",
            "vehicle_id",
            "double(fuel_used_liters) / double(distance_km) AS liters_per_km",
        )
    )
    medians = materialized(exact_medians(fuel_rates, "vehicle_id", "liters_per_km"))
    is_outlier = f"liters_per_km > {factor} * median"
    outliers = lookup(
        fuel_rates,
        medians,
        ["vehicle_id"],
        how="inner",
        where=is_outlier,
        spread_by=["delivery_id"],
    )
    return outliers.selectExpr(
        *fuel_rates.columns,
        "median AS median_liters_per_km",
        "size AS measured_deliveries",
    )


def resource_rank_and_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report performance rank and working hours, which the resource mart declares but does not populate."""
    resources = resource_performance(
        replay(Extracts(spark, source_dir), DRIVERS, VEHICLES), working_hours=True
    ).select(
        "resource_type",
        "resource_identifier",
        "total_deliveries",
        "on_time_percentage",
        "performance_rank",
        "total_working_hours",
    )
    return with_performance_rank(resources)


def rolling_on_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the dashboard's rolling on-time rate for every driver and working day, weighted by delivery count."""
    return compute_rolling_on_time_rate(
        read_latest_records(Extracts(spark, source_dir), DELIVERIES)
    )


def fleet_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report deliveries made with an expired license, lapsed insurance, overdue service or an overloaded vehicle."""
    return find_compliance_violations(replay(Extracts(spark, source_dir)))


def driver_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report overlapping trips recorded for the same driver in different vehicles."""
    return find_double_bookings(
        read_latest_records(Extracts(spark, source_dir), DELIVERIES)
    )


def fuel_use_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report deliveries that exceed twice their vehicle's median fuel per kilometer, using unrounded measures."""
    return find_fuel_outliers(
        read_latest_records(
            Extracts(spark, source_dir), DELIVERIES, as_given=FUEL_MEASURES
        )
    )
