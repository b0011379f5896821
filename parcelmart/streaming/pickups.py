"""Streaming aggregation of delivery records into hourly warehouse pickups and driver shifts."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from parcelmart.functions.columns import aliased_columns
from parcelmart.functions.times import seconds_between
from parcelmart.model.entities import DELIVERIES
from parcelmart.plans.staging import cast_attributes, filter_with_id
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import work_folder
from parcelmart.storage.table import Table
from parcelmart.streaming.base import TableStream, with_batch_time

# A longer gap between consecutive pickups starts a new shift.
MAX_GAP_SECONDS = 4 * 3600


class PickupStream(TableStream):
    """Deduplicates pickups by delivery ID, `owner` ID and pickup time, and aggregates them into `summary`.

    The state store tracks the pickups already seen. Deduplication uses an aggregation instead of `dropDuplicates`
    because Spark partially aggregates before the shuffle, so a heavily duplicated key cannot skew one task.
    """

    output_mode = "update"
    owner: str
    summary: Table

    @abstractmethod
    def summarize(self, pickups: DataFrame) -> DataFrame:
        """Aggregate new pickups into summary rows."""

    @abstractmethod
    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge existing and new summary rows."""

    def prepare(self, records: DataFrame) -> DataFrame:
        dedup_keys = ["delivery_id", self.owner, "pickup_time"]
        return (
            with_batch_time(
                cast_attributes(filter_with_id(records, DELIVERIES), DELIVERIES)
            )
            .dropna(subset=dedup_keys)
            .groupBy(*dedup_keys)
            .agg(*aliased_columns(is_new="min(batch_time) = max(batch_time)"))
            .where("is_new")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_summary, _ = self.spooled(self.summarize(batch_df))
        existing = self.summary.read(
            before=batch_id, keys=batch_summary.select(*self.summary.key)
        )
        self.summary.commit_once(
            self.combine(existing.unionByName(batch_summary)), batch_id
        )

    def read(self) -> DataFrame:
        return self.summary.read()


class HourlyPickups(PickupStream):
    """Counts pickups per warehouse in hourly tumbling windows. A batch rewrites only the windows it affects."""

    owner = "warehouse_id"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "warehouse_id string, window_start timestamp_ntz, window_end timestamp_ntz, "
            "pickups bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz"
        )
        self.summary = self.table(
            "hourly_pickups", schema, "warehouse_id", "window_start"
        )

    def summarize(self, pickups: DataFrame) -> DataFrame:
        return (
            pickups.groupBy("warehouse_id", window("pickup_time", "1 hour"))
            .agg(
                *aliased_columns(
                    pickups="count(*)",
                    first_pickup="min(pickup_time)",
                    last_pickup="max(pickup_time)",
                )
            )
            .selectExpr(
                "* EXCEPT (window)",
                "window.start AS window_start",
                "window.end AS window_end",
            )
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("warehouse_id", "window_start", "window_end").agg(
            *aliased_columns(
                pickups="sum(pickups)",
                first_pickup="min(first_pickup)",
                last_pickup="max(last_pickup)",
            )
        )


class DriverShifts(PickupStream):
    """Incrementally sessionizes pickups into driver shifts; a late pickup can merge two existing shifts.

    Pickups in the same tumbling window of `MAX_GAP_SECONDS` always belong to the same shift, so they
    are pre-aggregated. This leaves at most six rows per driver per day, regardless of pickup volume.
    """

    owner = "driver_id"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "driver_id string, shift_start timestamp_ntz, shift_end timestamp_ntz, pickups bigint"
        self.summary = self.table("driver_shifts", schema, "driver_id")

    def summarize(self, pickups: DataFrame) -> DataFrame:
        return (
            pickups.groupBy(
                "driver_id", window("pickup_time", f"{MAX_GAP_SECONDS} seconds")
            )
            .agg(
                *aliased_columns(
                    shift_start="min(pickup_time)",
                    shift_end="max(pickup_time)",
                    pickups="count(*)",
                )
            )
            .drop("window")
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return merge_shifts(summaries)


def merge_shifts(partial_shifts: DataFrame) -> DataFrame:
    """Merge each driver's partial shifts that overlap or are at most `MAX_GAP_SECONDS` apart."""
    window_spec = "PARTITION BY driver_id ORDER BY shift_start, shift_end"
    max_previous_end = f"max(shift_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_shift = f"{seconds_between('reached', 'shift_start')} > {MAX_GAP_SECONDS}"
    return (
        partial_shifts.selectExpr("*", f"{max_previous_end} AS reached")
        .selectExpr("*", f"count_if({is_new_shift}) OVER ({window_spec}) AS shift")
        .groupBy("driver_id", "shift")
        .agg(
            *aliased_columns(
                shift_start="min(shift_start)",
                shift_end="max(shift_end)",
                pickups="sum(pickups)",
            )
        )
        .drop("shift")
    )


def stream_hourly_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivery records and return hourly pickup counts per warehouse."""
    return HourlyPickups(spark, work_folder(spark)).catch_up(
        Extracts(spark, source_dir)
    )


def stream_driver_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivery records and return each driver's shifts."""
    return DriverShifts(spark, work_folder(spark)).catch_up(Extracts(spark, source_dir))
