"""Daily performance metrics, refreshed incrementally for the dates affected by each load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import aliased_columns
from parcelmart.functions.times import date_literal
from parcelmart.model.entities import DRIVERS, VEHICLES
from parcelmart.model.spec import MONEY_TOTAL_TYPE, Field, TableSpec, fields
from parcelmart.plans.marts import MEASURES, measures
from parcelmart.plans.replay import replay
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import measured, work_folder
from parcelmart.storage.table import Table

DAILY_METRICS = TableSpec(
    "daily_figures",
    (
        Field("date_value", "date", required=True),
        *fields(
            "bigint",
            "total_deliveries",
            "on_time_deliveries",
            "active_drivers",
            "active_vehicles",
        ),
        Field("total_revenue", MONEY_TOTAL_TYPE),
        Field("refreshes", "int"),
        Field("refreshed_on", "date"),
    ),
    primary_key=("date_value",),
)


def get_daily_metrics_table(spark: SparkSession, mart_dir: str) -> Table:
    """Return the table maintained by `refresh_daily_metrics`, with one row per delivery date."""
    return Table.keyed(spark, mart_dir, DAILY_METRICS)


def refresh_daily_metrics(
    metrics_table: Table, facts: DataFrame, load_date: date
) -> int:
    """Recompute metrics for the dates affected by a load, and return the number of rows upserted.

    Distinct counts are not additive, so each affected date is recomputed from all its facts. The collected
    dates are bounded by the calendar, and filtering on them lets Spark prune all other month partitions.
    Facts are append-only, so dates with an unchanged delivery count are not rewritten.
    """
    new_facts = facts.where(f"load_date = {date_literal(load_date)}")
    affected_date_keys = [
        key for (key,) in new_facts.select("date_key").distinct().collect()
    ]
    if not affected_date_keys:
        return 0
    dates, months = (
        ", ".join(map(str, values))
        for values in (affected_date_keys, {key // 100 for key in affected_date_keys})
    )
    recomputed_df = (
        facts.where(f"year * 100 + month IN ({months}) AND date_key IN ({dates})")
        .groupBy(*aliased_columns(date_value="to_date(delivery_time)"))
        .agg(
            *measures(*(name for name in DAILY_METRICS.columns if name in MEASURES)),
            *aliased_columns(
                refreshes="count(DISTINCT load_date)", refreshed_on="max(load_date)"
            ),
        )
    )
    changed_df = recomputed_df.join(
        metrics_table.changes(), ["date_value", "total_deliveries"], "left_anti"
    )
    return metrics_table.commit(DAILY_METRICS.conform(changed_df))


def incremental_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a daily metrics table, refresh it for each fact load in order, and return its contents."""
    facts = replay(Extracts(spark, source_dir), DRIVERS, VEHICLES).facts.select(
        "load_date",
        "date_key",
        "year",
        "month",
        "delivery_time",
        "driver_key",
        "vehicle_key",
        "on_time_flag",
        "total_delivery_cost",
    )
    facts, stats = measured(
        facts.sortWithinPartitions("load_date", "date_key"),
        loads="collect_set(load_date)",
    )
    metrics_table = get_daily_metrics_table(spark, work_folder(spark))
    for load_date in sorted(stats["loads"]):
        refresh_daily_metrics(
            metrics_table,
            facts.where(f"load_date <= {date_literal(load_date)}"),
            load_date,
        )
    return metrics_table.read()
