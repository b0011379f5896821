"""Route and warehouse reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.arithmetic import money, share
from parcelmart.functions.columns import all_not_null, aliased_columns
from parcelmart.functions.times import (
    date_from_epoch_seconds,
    epoch_seconds,
    seconds_between,
)
from parcelmart.model.entities import DELIVERIES, ROUTES, WAREHOUSES
from parcelmart.operators.graphs import shortest_paths
from parcelmart.operators.intervals import sweep
from parcelmart.plans.staging import read_latest_records
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import materialized


def compare_planned_to_actual(deliveries: DataFrame, routes: DataFrame) -> DataFrame:
    """Return planned and actual travel time, delivery volume, on-time rate and revenue for every route."""
    travel_seconds = f"if(arrival_time > departure_time, {seconds_between('departure_time', 'arrival_time')}, NULL)"
    actuals = deliveries.groupBy("route_id").agg(
        *aliased_columns(
            deliveries="count(*)",
            timed_deliveries=f"count({travel_seconds})",
            avg_travel_min=f"avg({travel_seconds}) / 60",
            on_time_rate="avg(int(on_time_flag))",
            revenue="sum(total_delivery_cost)",
        )
    )
    return routes.join(actuals, "route_id", "left").selectExpr(
        "route_id",
        "origin_province",
        "destination_province",
        "double(average_time_min) AS planned_min",
        "coalesce(deliveries, 0) AS deliveries",
        "coalesce(timed_deliveries, 0) AS timed_deliveries",
        "avg_travel_min",
        "avg_travel_min - average_time_min AS avg_delay_min",
        "on_time_rate",
        f"{money('revenue')} AS revenue",
    )


def find_fastest_paths(deliveries: DataFrame, routes: DataFrame) -> DataFrame:
    """Find all-pairs shortest paths between connected provinces, weighting routes by mean actual travel time."""
    edges = compare_planned_to_actual(deliveries, routes).selectExpr(
        "origin_province AS origin",
        "destination_province AS destination",
        "avg_travel_min AS length",
    )
    return shortest_paths(edges.where("length IS NOT NULL")).selectExpr(
        "origin AS origin_province",
        "destination AS destination_province",
        "length AS total_min",
        "direct AS direct_min",
        "fewest_legs",
    )


def compute_peak_queue_lengths(
    deliveries: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compute the pickup count and peak queue length per warehouse and pickup date.

    Queue length is measured at each pickup. A delivery is queued from pickup until departure, even across midnight.
    """
    wait_intervals = materialized(
        deliveries.where(all_not_null("warehouse_id", "pickup_time")).selectExpr(
            "warehouse_id",
            "pickup_time",
            "if(departure_time > pickup_time, departure_time, NULL) AS waits_until",
        )
    )
    pickup_event = f"{epoch_seconds('pickup_time')}, 1, int(waits_until IS NOT NULL), 0"
    departure_event = f"{epoch_seconds('waits_until')}, 0, 0, 1"
    events = wait_intervals.selectExpr(
        "warehouse_id",
        f"stack(2, {pickup_event}, {departure_event}) AS (moment, pickups, opens, closes)",
    )
    return (
        sweep(events.where("moment IS NOT NULL"), ["warehouse_id"], picked_up="pickups")
        .where("pickups > 0")
        .groupBy(
            "warehouse_id",
            *aliased_columns(pickup_date=date_from_epoch_seconds("moment")),
        )
        .agg(
            *aliased_columns(
                pickups="sum(pickups)", peak_waiting="max(opened - closed)"
            )
        )
        .join(
            warehouses.select("warehouse_id", "capacity_packages"),
            "warehouse_id",
            "left",
        )
        .selectExpr("*", f"{share('peak_waiting', 'capacity_packages')} AS peak_load")
    )


def route_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each route's actual travel time with its unrounded planned time."""
    extracts = Extracts(spark, source_dir)
    return compare_planned_to_actual(
        read_latest_records(extracts, DELIVERIES),
        read_latest_records(extracts, ROUTES, as_given=["average_time_min"]),
    )


def fastest_province_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the fastest path between each pair of connected provinces in the route network."""
    extracts = Extracts(spark, source_dir)
    return find_fastest_paths(
        read_latest_records(extracts, DELIVERIES), read_latest_records(extracts, ROUTES)
    )


def warehouse_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each warehouse's daily pickup count and peak queue length relative to its capacity."""
    extracts = Extracts(spark, source_dir)
    return compute_peak_queue_lengths(
        read_latest_records(extracts, DELIVERIES),
        read_latest_records(extracts, WAREHOUSES),
    )
