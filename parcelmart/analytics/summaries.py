"""Bounded-size summaries: distinct counts, duration percentiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import all_not_null, aliased_columns
from parcelmart.functions.times import minutes_between, explode_periods
from parcelmart.model.entities import (
    CUSTOMERS,
    DELIVERIES,
    DRIVERS,
    ROUTES,
    VEHICLES,
    WAREHOUSES,
    Entity,
)
from parcelmart.plans.staging import read_latest_records
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import work_folder
from parcelmart.storage.table import Table

SKETCHED_ENTITIES = (CUSTOMERS, DRIVERS, VEHICLES)

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 1_000


def get_sketch_table(spark: SparkSession, base_dir: str) -> Table:
    """Return the daily sketch table. Commits upsert by date."""
    schema = "day date, total_deliveries bigint, " + ", ".join(
        f"{entity.name} binary" for entity in SKETCHED_ENTITIES
    )
    return Table(spark, f"{base_dir}/daily_sketches", schema, key=("day",))


def build_daily_sketches(deliveries: DataFrame) -> DataFrame:
    """Count deliveries and build HyperLogLog sketches of customer, driver and vehicle ids per delivery date."""
    sketches = {
        entity.name: f"hll_sketch_agg({entity.id}, {SKETCH_BITS})"
        for entity in SKETCHED_ENTITIES
    }
    by_day = deliveries.where("delivery_time IS NOT NULL").groupBy(
        *aliased_columns(day="to_date(delivery_time)")
    )
    return by_day.agg(*aliased_columns(total_deliveries="count(*)", **sketches))


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day, month, quarter and year by merging the daily sketches."""
    estimates = {
        entity.name: f"hll_sketch_estimate(hll_union_agg({entity.name}))"
        for entity in SKETCHED_ENTITIES
    }
    return (
        sketches.selectExpr(
            "*", explode_periods("day", "DAILY", "MONTHLY", "QUARTERLY", "YEARLY")
        )
        .groupBy("date_type", "date_value")
        .agg(*aliased_columns(total_deliveries="sum(total_deliveries)", **estimates))
    )


def estimate_duration_percentiles(
    deliveries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the exact min and max and approximate percentiles of departure-to-delivery minutes by route and month."""
    quantiles = ", ".join(f"{percentile / 100}d" for percentile in percentiles)
    percentile_exprs = [
        f"estimates[{i}] AS p{percentile}_min"
        for i, percentile in enumerate(percentiles)
    ]
    return (
        deliveries.where(all_not_null("route_id", "departure_time", "delivery_time"))
        .selectExpr(
            "*", f"{minutes_between('departure_time', 'delivery_time')} AS minutes"
        )
        .groupBy(
            "route_id",
            *aliased_columns(year="year(delivery_time)", month="month(delivery_time)"),
        )
        .agg(
            *aliased_columns(
                deliveries="count(*)",
                shortest_min="min(minutes)",
                longest_min="max(minutes)",
                estimates=f"percentile_approx(minutes, array({quantiles}), {PERCENTILE_ACCURACY})",
            )
        )
        .selectExpr("* EXCEPT (estimates)", *percentile_exprs)
    )


def find_heavy_hitters(
    deliveries: DataFrame, entities: Sequence[Entity], threshold_pct: int = 1
) -> DataFrame:
    """Return ids that account for at least `threshold_pct` percent of deliveries with a non-null id for that entity.

    Exact counting is cheaper than the upstream deduplication, so the reported estimates are exact. The
    totals, one per entity, reuse the same shuffle as the counts.
    """
    stack_args = ", ".join(f"'{entity.singular}', {entity.id}" for entity in entities)
    counts = (
        deliveries.selectExpr(
            f"stack({len(entities)}, {stack_args}) AS (dimension, business_id)"
        )
        .where("business_id IS NOT NULL")
        .groupBy("dimension", "business_id")
        .agg(*aliased_columns(estimated_deliveries="count(*)"))
    )
    totals = ", ".join(
        f"'{entity.singular}', sum(estimated_deliveries) FILTER (WHERE dimension = '{entity.singular}')"
        for entity in entities
    )
    return (
        counts.withColumn("totals", counts.selectExpr(f"map({totals})").scalar())
        .selectExpr("* EXCEPT (totals)", "totals[dimension] AS total_deliveries")
        .where(f"100 * estimated_deliveries >= {threshold_pct} * total_deliveries")
    )


def approx_active_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate active customers, drivers and vehicles per period."""
    table = get_sketch_table(spark, work_folder(spark))
    table.commit(
        build_daily_sketches(
            read_latest_records(Extracts(spark, source_dir), DELIVERIES)
        )
    )
    return estimate_active_counts(table.read())


def approx_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail delivery durations per route and month for service-level reporting."""
    return estimate_duration_percentiles(
        read_latest_records(Extracts(spark, source_dir), DELIVERIES)
    )


def approx_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customers, routes and warehouses that account for at least one percent of deliveries."""
    return find_heavy_hitters(
        read_latest_records(Extracts(spark, source_dir), DELIVERIES),
        (CUSTOMERS, ROUTES, WAREHOUSES),
    )
