"""Streaming match of deliveries to their packages, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.model.entities import DELIVERIES, PACKAGES
from parcelmart.operators.dedup import first_per_key
from parcelmart.operators.lookup import lookup
from parcelmart.plans.staging import cast_attributes, filter_with_id
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import work_folder
from parcelmart.streaming.base import (
    TableStream,
    date_partition_filter,
    with_batch_time,
)

_MATCH_SCHEMA = (
    "delivery_id string, row_id bigint, package_id string, "
    "package_seen date, package_type string, fragile boolean, delivery_seen date"
)
_MATCH_STATUS_EXPR = """CASE WHEN package_id IS NULL THEN 'NO_ID'
                 WHEN package_seen IS NULL THEN 'WAITING'
                 WHEN package_seen > delivery_seen THEN 'LATE'
                 ELSE 'READY' END"""


class PackageMatch(TableStream):
    """Joins the earliest record of each delivery to the earliest record of its package.

    A delivery is stored as unmatched until its package arrives. The state store holds the earliest records.
    Each delivery also updates its package's state, which emits the package into the micro-batch and records
    the delivery's extract date. Stored matches are therefore read only when a package arrives or changes
    after its deliveries, and then only from the partitions for the recorded dates.

    A stream-stream join would not work here: it can neither emit an unmatched delivery without a
    watermark, nor retract a match when an earlier record arrives out of order.
    """

    inputs = (DELIVERIES, PACKAGES)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.matches = self.table(
            "matches",
            _MATCH_SCHEMA,
            "delivery_id",
            "row_id",
            partition_by=("delivery_seen",),
        )

    def prepare(self, deliveries: DataFrame, packages: DataFrame) -> DataFrame:
        """Union both streams into one stateful aggregation with a row per delivery and per package."""
        deliveries = cast_attributes(filter_with_id(deliveries, DELIVERIES), DELIVERIES)
        deliveries = deliveries.select(
            "delivery_id", "extract_date", "row_id", "package_id"
        )
        packages = cast_attributes(filter_with_id(packages, PACKAGES), PACKAGES)
        events = union_all(
            [
                deliveries.selectExpr("true AS is_delivery", "delivery_id AS id", "*"),
                packages.selectExpr("false AS is_delivery", "package_id AS id", "*"),
                deliveries.selectExpr(
                    "false AS is_delivery",
                    "package_id AS id",
                    "extract_date AS wanted_on",
                ),
            ]
        )
        record_expr = "struct(extract_date AS seen, row_id, position, batch_time, package_id, package_type, fragile)"
        return (
            with_batch_time(events.where("id IS NOT NULL"))
            .groupBy("is_delivery", "id")
            .agg(
                *aliased_columns(
                    record=f"min(if(wanted_on IS NULL, {record_expr}, NULL))",
                    wanted_on="collect_set(wanted_on)",
                    first_wanted="min(if(wanted_on IS NULL, NULL, batch_time))",
                    this_batch="max(batch_time)",
                )
            )
            .where("record IS NOT NULL")
            .selectExpr("* EXCEPT (record)", "record.*")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        state_updates, _ = self.spooled(batch_df)
        changed = state_updates.where("batch_time = this_batch")
        new_deliveries = changed.where("is_delivery")
        new_deliveries = new_deliveries.selectExpr(
            "id AS delivery_id", "row_id", "package_id", "seen AS delivery_seen"
        )
        late_packages = changed.where("first_wanted < this_batch")
        partition_dates = [
            day
            for (day,) in late_packages.selectExpr("explode(wanted_on)")
            .distinct()
            .collect()
        ]
        existing = (
            self.matches.changes(before=batch_id)
            .where(date_partition_filter("delivery_seen", partition_dates))
            .select(new_deliveries.columns)
        )
        to_rematch = lookup(
            existing,
            late_packages.select("package_id"),
            ["package_id"],
            how="inner",
            spread_by=["delivery_id"],
        )

        packages = state_updates.where("NOT is_delivery")
        packages = packages.selectExpr(
            "package_id", "seen AS package_seen", "package_type", "fragile"
        )
        matched = lookup(
            new_deliveries.union(to_rematch.distinct()),
            packages,
            ["package_id"],
            spread_by=["delivery_id"],
        )
        self.matches.commit_once(matched.hint("rebalance", "delivery_seen"), batch_id)

    def read(self) -> DataFrame:
        """Return the current match for each delivery, skipping superseded records that remain in the table."""
        current_matches = first_per_key(
            self.matches.changes(),
            ["delivery_id"],
            ["delivery_seen", "row_id", "commit DESC"],
        )
        output_columns = [
            "delivery_id",
            "package_id",
            "delivery_seen",
            "package_seen",
            "package_type",
            "fragile",
        ]
        return current_matches.selectExpr(
            *output_columns, f"{_MATCH_STATUS_EXPR} AS state"
        )


def stream_delivery_package_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream deliveries and packages, and return each delivery with its package attributes and match status."""
    return PackageMatch(spark, work_folder(spark)).catch_up(Extracts(spark, source_dir))
