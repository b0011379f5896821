"""Backlog reporting for open deliveries, which the fact table either omits or never marks as closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from parcelmart.functions.arithmetic import money
from parcelmart.functions.columns import aliased_columns
from parcelmart.model.entities import DELIVERIES
from parcelmart.plans.staging import filter_with_id, stage_extracts
from parcelmart.sources.extracts import Extracts

OPEN_STATUSES = ("Pending", "In Transit")


def compute_backlog(deliveries: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Compute open, carried-over, opened and cleared delivery counts and backlog age per run date and warehouse.

    `run_dates` holds the `extract_date`s to report on. An open record counts on every run date until the delivery's
    next record, and counts as cleared on that date unless it is still open at the same warehouse. Records with the
    same warehouse, interval and flags are pre-aggregated before being exploded by run date.
    """
    delivery_window = "OVER (PARTITION BY delivery_id ORDER BY extract_date)"
    open_warehouse_expr = (
        f"if(delivery_status IN {OPEN_STATUSES}, struct(warehouse_id), NULL)"
    )
    status_intervals = deliveries.selectExpr(
        "*", f"{open_warehouse_expr} AS open_at"
    ).selectExpr(
        "*",
        f"lag(open_at) {delivery_window} <=> open_at AS was_open",
        f"lead(open_at) {delivery_window} <=> open_at AS stays_open",
        f"lead(extract_date) {delivery_window} AS next_listed_on",
    )
    covered_dates_expr = """filter(run_days, day -> day >= extract_date AND
        (next_listed_on IS NULL OR day < next_listed_on OR day = next_listed_on AND NOT stays_open))"""
    return (
        status_intervals.where("open_at IS NOT NULL")
        .groupBy(
            "warehouse_id", "extract_date", "next_listed_on", "was_open", "stays_open"
        )
        .agg(
            *aliased_columns(
                deliveries="count(*)",
                amount="sum(total_delivery_cost)",
                first_pickup="min(pickup_time)",
            )
        )
        .withColumn("run_days", run_dates.agg(collect_set("extract_date")).scalar())
        .selectExpr("*", f"explode({covered_dates_expr}) AS run_date")
        .selectExpr(
            "*",
            "NOT run_date <=> next_listed_on AS is_open",
            "was_open OR run_date > extract_date AS is_old",
        )
        .groupBy("run_date", "warehouse_id")
        .agg(
            *aliased_columns(
                open_deliveries="sum(if(is_open, deliveries, 0))",
                carried_over="sum(if(is_open AND is_old, deliveries, 0))",
                opened="sum(if(is_old, 0, deliveries))",
                cleared="sum(if(is_open, 0, deliveries))",
                open_amount=money("sum(amount) FILTER (WHERE is_open)"),
                oldest_days="datediff(run_date, to_date(min(first_pickup) FILTER (WHERE is_open)))",
            )
        )
    )


def open_delivery_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report pending and in-transit deliveries per warehouse and run date."""
    extracts = Extracts(spark, source_dir)
    return compute_backlog(
        stage_extracts(extracts, DELIVERIES),
        filter_with_id(extracts.records(DELIVERIES), DELIVERIES),
    )
