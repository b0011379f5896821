"""Dimension tables and their daily incremental loads."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import (
    AUDIT_COLUMNS,
    aliased_columns,
    with_audit_columns,
)
from parcelmart.functions.times import date_literal
from parcelmart.jobs.progress import OutOfOrderError
from parcelmart.jobs.stage import stage_history
from parcelmart.model.entities import (
    CUSTOMERS,
    DELIVERIES,
    DRIVERS,
    PACKAGES,
    ROUTES,
    VEHICLES,
    WAREHOUSES,
    Entity,
)
from parcelmart.model.warehouse import DIM_DATE, DIMENSION_TABLES
from parcelmart.operators.dedup import first_per_key
from parcelmart.operators.history import any_column_differs
from parcelmart.operators.numbering import number_ranges
from parcelmart.plans.dimensions import (
    as_date_rows,
    as_dimension_rows,
    delivery_dates,
    expired,
    open_versions,
)
from parcelmart.plans.replay import replay_dimension
from parcelmart.session import run_concurrently
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.buckets import BucketedTable
from parcelmart.storage.scratch import measured, scratch_scope, work_folder
from parcelmart.storage.table import Table


class LoadCounts(NamedTuple):
    """Row counts for one run day's load of a table, including rows written by earlier attempts for that day."""

    staged_rows: int
    inserted_rows: int
    expired_rows: int
    skipped_rows: int
    total_rows: int


class Dimension:
    """An SCD Type 2 dimension table.

    A merge writes only the versions it opens and closes, in a single atomic commit, so readers
    never see an expired version without its successor. The table is bucketed by business key,
    so neither merges nor reads shuffle the stored versions.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str, entity: Entity):
        self.entity = entity
        self.spec = DIMENSION_TABLES[entity]
        self.table = BucketedTable(
            spark,
            f"{warehouse_dir}/{self.spec.name}",
            self.spec.schema,
            key=(entity.id, entity.key),
            bucket_by=entity.id,
            figures={
                "highest_key": f"coalesce(max({entity.key}), 0)",
                "last_change": "string(max(effective_date))",
            },
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def bootstrap(self, extracts: Extracts) -> DataFrame:
        """Load the full history in one pass if the table does not exist yet, and return all versions."""
        if not self.table.exists():
            self.table.commit(
                as_dimension_rows(
                    with_audit_columns(replay_dimension(extracts, self.entity)),
                    self.entity,
                )
            )
        return self.read()

    def current_keys(self) -> DataFrame:
        """Return each ID's current surrogate key. Every commit that modifies an ID includes its current version."""
        latest_key_agg = {self.entity.key: f"max_by({self.entity.key}, commit)"}
        return (
            self.table.changes()
            .where("is_current")
            .groupBy(self.entity.id)
            .agg(*aliased_columns(**latest_key_agg))
        )

    @scratch_scope()
    def merge(self, snapshot_df: DataFrame, run_day: date) -> LoadCounts:
        """Open a version for every new or changed ID in a staged snapshot. IDs missing from it remain current."""
        entity, day = self.entity, date_literal(run_day)
        commit_stats = [
            stats for stats in self.table.figures_by_commit() if stats["rows"]
        ]
        max_key = max((stats["highest_key"] for stats in commit_stats), default=0)
        last_change_date = max(
            (date.fromisoformat(stats["last_change"]) for stats in commit_stats),
            default=None,
        )
        if last_change_date and last_change_date > run_day:
            raise OutOfOrderError(
                f"{self.spec.name} is ahead of {run_day}; work that day in as a late extract"
            )
        # Sampling the range bounds reruns the join, but not the upstream shuffle, and avoids materializing all changes.
        partitioned_df = self.changes_in(snapshot_df).repartitionByRange(entity.id)
        staged_rows, (keyed_df, new_rows) = run_concurrently(
            self.table.spark,
            snapshot_df.count,
            lambda: number_ranges(partitioned_df, [entity.id], entity.key, max_key),
        )
        inserted_rows, expired_rows = new_rows, 0
        if new_rows:
            expired_rows = (
                self.table.commit(
                    as_dimension_rows(open_versions(keyed_df), entity).unionByName(
                        expired(keyed_df)
                    )
                )
                - new_rows
            )
        if last_change_date == run_day:
            day_totals_df = self.read().selectExpr(
                f"count_if(effective_date = {day})", f"count_if(expiry_date = {day})"
            )
            inserted_rows, expired_rows = day_totals_df.first()
        # Surrogate keys have no gaps, so the maximum key equals the number of versions.
        return LoadCounts(
            staged_rows, inserted_rows, expired_rows, 0, max_key + new_rows
        )

    def changes_in(self, snapshot_df: DataFrame) -> DataFrame:
        """Return the new or changed staged records, each with the `stored` version it supersedes, if any.

        Uses a shuffle hash join with the snapshot as the build side, so the history buckets need no sort.
        """
        entity = self.entity
        stored_expr = f"struct({', '.join(self.spec.columns)}) AS stored"
        history_df = (
            self.table.changes()
            .where("is_current")
            .selectExpr(entity.id, "commit", stored_expr)
        )
        staged_df = snapshot_df.select("extract_date", *entity.columns).hint(
            "shuffle_hash"
        )
        joined_df = first_per_key(
            staged_df.join(history_df, entity.id, "left"), [entity.id], ["commit DESC"]
        )
        return joined_df.drop("commit").where(
            f"stored IS NULL OR {any_column_differs(entity.tracked, 'stored')}"
        )


class DateDimension:
    """An append-only dimension of the dates that have at least one delivery."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spec = DIM_DATE
        self.table = Table(spark, f"{warehouse_dir}/{DIM_DATE.name}", DIM_DATE.schema)

    def read(self) -> DataFrame:
        return self.table.read()

    @scratch_scope()
    def extend(self, deliveries_df: DataFrame, run_day: date) -> LoadCounts:
        """Append any new dates from the run day's staged deliveries."""
        existing_df = self.read().selectExpr("full_date", "effective_date AS stored_on")
        dates_df, counts = measured(
            delivery_dates(deliveries_df).join(existing_df, "full_date", "full"),
            staged="count(extract_date)",
            inserted=f"count_if(coalesce(stored_on, extract_date) = {date_literal(run_day)})",
            unseen="count_if(stored_on IS NULL)",
        )
        if counts["unseen"]:
            self.table.commit(as_date_rows(dates_df.where("stored_on IS NULL")))
        return LoadCounts(counts["staged"], counts["inserted"], 0, 0, counts["rows"])


def load_dimension(extracts: Extracts, entity: Entity) -> DataFrame:
    """Merge all run days, one at a time, into a new dimension table and return its versions."""
    staging = stage_history(extracts, [entity])
    dimension = Dimension(extracts.spark, work_folder(extracts.spark), entity)
    for day in staging.days():
        dimension.merge(staging.read(entity, day), day)
    return dimension.read().drop(*AUDIT_COLUMNS)


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the SCD Type 2 customer dimension. Changes to registration date or age do not create a version."""
    return load_dimension(Extracts(spark, source_dir), CUSTOMERS)


def load_dim_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the SCD Type 2 driver dimension. Changes to hire date or age do not create a version."""
    return load_dimension(Extracts(spark, source_dir), DRIVERS)


def load_dim_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the SCD Type 2 vehicle dimension, including the vehicle age for each version."""
    return load_dimension(Extracts(spark, source_dir), VEHICLES)


def load_dim_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the SCD Type 2 route dimension."""
    return load_dimension(Extracts(spark, source_dir), ROUTES)


def load_dim_package(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the SCD Type 2 package dimension. Changes to weight or value create a new version."""
    return load_dimension(Extracts(spark, source_dir), PACKAGES)


def load_dim_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the SCD Type 2 warehouse dimension."""
    return load_dimension(Extracts(spark, source_dir), WAREHOUSES)


def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a new date dimension one run day at a time and return its rows."""
    staging = stage_history(
        Extracts(spark, source_dir), [DELIVERIES], ["delivery_time"]
    )
    dimension = DateDimension(spark, work_folder(spark))
    for day in staging.days():
        dimension.extend(staging.read(DELIVERIES, day), day)
    return dimension.read().drop(*AUDIT_COLUMNS)
