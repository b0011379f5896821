"""Streaming daily delivery metrics, where a corrected record replaces the delivery's previous contribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import aliased_columns
from parcelmart.model.entities import DELIVERIES
from parcelmart.model.spec import MONEY_TYPE, MONEY_TOTAL_TYPE, Field, TableSpec, fields
from parcelmart.plans.staging import cast_attributes, filter_with_id
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import work_folder
from parcelmart.streaming.base import (
    TableStream,
    date_partition_filter,
    with_batch_time,
)

# SQL predicate selecting the deliveries included in each count.
COUNT_CONDITIONS = {
    "total_deliveries": "true",
    "completed_deliveries": "status = 'Delivered'",
    "failed_deliveries": "status = 'Failed'",
    "open_deliveries": "status IN ('Pending', 'In Transit')",
    "on_time_deliveries": "on_time",
}

DAILY = TableSpec(
    "daily_performance",
    (
        Field("date_value", "date"),
        *fields("bigint", *COUNT_CONDITIONS),
        Field("total_revenue", MONEY_TOTAL_TYPE),
    ),
    primary_key=("date_value",),
)

_CONTRIBUTION_TYPE = (
    f"struct<date_value: date, status: string, on_time: boolean, revenue: {MONEY_TYPE}>"
)
# A record's month partition. Records with no delivery time use the extract date and are excluded from the metrics.
_MONTH_EXPR = "trunc(coalesce(to_date(delivery_time), extract_date), 'month')"


class DailyPerformance(TableStream):
    """Maintains daily metrics incrementally by adding each delivery's contribution and retracting its previous one.

    The state store holds each delivery's latest record and the month partitions it has appeared in. New
    deliveries and stale records therefore need no table lookup, and a correction reads only its own partitions.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"delivery_id string, counted {_CONTRIBUTION_TYPE}, replaced {_CONTRIBUTION_TYPE}, month date"
        self.deliveries = self.table(
            "deliveries", schema, "delivery_id", partition_by=("month",)
        )
        self.daily = self.table(DAILY.name, DAILY.schema, "date_value")

    def prepare(self, records: DataFrame) -> DataFrame:
        contribution_expr = """struct(to_date(delivery_time) AS date_value, delivery_status AS status,
                            on_time_flag AS on_time, total_delivery_cost AS revenue)"""
        record_expr = f"struct(-unix_date(extract_date), row_id, batch_time, {contribution_expr} AS counted, {_MONTH_EXPR} AS month)"
        batch_time_aggs = {
            "first_batch": "min(batch_time)",
            "this_batch": "max(batch_time)",
        }
        return (
            with_batch_time(
                cast_attributes(filter_with_id(records, DELIVERIES), DELIVERIES)
            )
            .groupBy("delivery_id")
            .agg(
                *aliased_columns(
                    winner=f"min({record_expr})",
                    months=f"collect_set({_MONTH_EXPR})",
                    **batch_time_aggs,
                )
            )
            .where("winner.batch_time = this_batch")
            .selectExpr(
                "*",
                "winner.counted",
                "winner.month",
                "first_batch < this_batch AS is_known",
            )
            .select("delivery_id", "counted", "month", "months", "is_known")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_records, _ = self.spooled(batch_df)
        corrections = latest_records.where("is_known")
        month_filter = date_partition_filter(
            "month",
            [
                month
                for (month,) in corrections.selectExpr("explode(months)")
                .distinct()
                .collect()
            ],
        )
        existing = self.deliveries.read(
            before=batch_id, keys=corrections.select("delivery_id"), where=month_filter
        )
        upserts = latest_records.join(
            existing.selectExpr("delivery_id", "counted AS replaced"),
            "delivery_id",
            "left",
        )
        self.deliveries.commit_once(
            upserts.drop("months", "is_known").hint("rebalance", "month"), batch_id
        )
        deltas = (
            self.deliveries.changes(after=batch_id - 1)
            .selectExpr("stack(2, 1, counted, -1, replaced) AS (sign, delivery)")
            .selectExpr("sign", "delivery.*")
            .where("date_value IS NOT NULL")
            .select(
                "date_value",
                *aliased_columns(
                    **{
                        name: f"if({condition}, sign, 0)"
                        for name, condition in COUNT_CONDITIONS.items()
                    }
                ),
                *aliased_columns(total_revenue="sign * coalesce(revenue, 0)"),
            )
        )
        previous_totals = self.daily.read(
            before=batch_id, keys=deltas.select("date_value")
        )
        sums = aliased_columns(
            **{name: f"sum({name})" for name in (*COUNT_CONDITIONS, "total_revenue")}
        )
        updated_totals = (
            previous_totals.unionByName(deltas).groupBy("date_value").agg(*sums)
        )
        self.daily.commit_once(DAILY.conform(updated_totals), batch_id)

    def read(self) -> DataFrame:
        return self.daily.read().where("total_deliveries > 0")


def stream_daily_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivery records and return the daily performance metrics."""
    return DailyPerformance(spark, work_folder(spark)).catch_up(
        Extracts(spark, source_dir)
    )
