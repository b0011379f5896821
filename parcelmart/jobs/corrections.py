"""Tables that track changes the star schema ignores: delivery corrections and customer deletes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.times import END_OF_TIME, date_literal
from parcelmart.jobs.stage import StagingArea, stage_history
from parcelmart.model.entities import CUSTOMERS, DELIVERIES, Entity
from parcelmart.model.spec import Field, TableSpec, fields
from parcelmart.model.warehouse import VALIDITY_FIELDS
from parcelmart.operators.dedup import first_per_key
from parcelmart.operators.history import (
    any_column_differs,
    find_new_or_changed,
    join_stored,
)
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.buckets import BucketedTable
from parcelmart.storage.scratch import work_folder
from parcelmart.storage.table import Table

# Delivery columns that a later extract may correct.
CORRECTABLE_COLUMNS = (
    "customer_id",
    "delivery_time",
    "delivery_status",
    "payment_status",
    "total_delivery_cost",
)

CURRENT_DELIVERIES = TableSpec(
    "current_delivery",
    (
        *(DELIVERIES.field(name) for name in ("delivery_id", *CORRECTABLE_COLUMNS)),
        Field("inserted_on", "date"),
        Field("updates", "int"),
        Field("updated_on", "date"),
    ),
    primary_key=("delivery_id",),
)


def get_current_deliveries_table(spark: SparkSession, warehouse_dir: str) -> Table:
    """Return the table holding the latest state of every delivery, including incomplete ones."""
    return _get_bucketed_table(spark, warehouse_dir, CURRENT_DELIVERIES)


def _get_bucketed_table(
    spark: SparkSession, warehouse_dir: str, spec: TableSpec
) -> Table:
    key = spec.primary_key
    return BucketedTable(
        spark, f"{warehouse_dir}/{spec.name}", spec.schema, key, bucket_by=key[0]
    )


def upsert_day(table: Table, deliveries_df: DataFrame) -> int:
    """Upsert one day of staged deliveries and return the number of rows written.

    An earlier day never overwrites data from a later one, so replaying any day is idempotent.
    """
    return table.commit(compute_upserts(table, deliveries_df))


def compute_upserts(table: Table, deliveries_df: DataFrame) -> DataFrame:
    """Return the rows to upsert for one day. Only stored rows with matching IDs are ranked, and none are shuffled."""
    changes_df = find_new_or_changed(
        deliveries_df,
        table.read(keys=deliveries_df.select("delivery_id")),
        "delivery_id",
        CORRECTABLE_COLUMNS,
    )
    is_not_stale = "stored IS NULL OR extract_date >= coalesce(stored.updated_on, stored.inserted_on)"
    return changes_df.where(is_not_stale).selectExpr(
        "delivery_id",
        *CORRECTABLE_COLUMNS,
        "coalesce(stored.inserted_on, extract_date) AS inserted_on",
        "coalesce(stored.updates + if(stored.updated_on <=> extract_date, 0, 1), 0) AS updates",
        "if(stored IS NULL, NULL, extract_date) AS updated_on",
    )


def upsert_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all run days in order into a new current deliveries table and return its rows."""
    staging = stage_history(
        Extracts(spark, source_dir), [DELIVERIES], CORRECTABLE_COLUMNS
    )
    table = get_current_deliveries_table(spark, work_folder(spark))
    for day in staging.days():
        upsert_day(table, staging.read(DELIVERIES, day))
    return table.read()


class SnapshotHistory:
    """SCD Type 2 history built from full daily snapshots. An ID missing from a snapshot is treated as deleted."""

    def __init__(self, spark: SparkSession, warehouse_dir: str, entity: Entity):
        columns = (
            *entity.fields,
            *VALIDITY_FIELDS,
            *fields("string", "opened_by", "closed_by"),
        )
        spec = TableSpec(
            f"{entity.singular}_roster",
            columns,
            primary_key=(entity.id, "effective_date"),
        )
        self.entity = entity
        self.table = _get_bucketed_table(spark, warehouse_dir, spec)

    def merge(self, snapshot_df: DataFrame, run_day: date) -> int:
        """Open and close versions from a staged snapshot and return the number of rows written.

        An empty snapshot is treated as a failed extract rather than a delete of every record. IDs whose
        history has changed after `run_day` are skipped.
        """
        if snapshot_df.isEmpty():
            return 0
        entity, day = self.entity, date_literal(run_day)
        latest_df = first_per_key(
            self.table.changes(), [entity.id], ["effective_date DESC", "commit DESC"]
        )
        event = f"""CASE WHEN stored IS NULL THEN 'NEW'
                         WHEN if(stored.is_current, stored.effective_date, stored.expiry_date) > {day} THEN NULL
                         WHEN extract_date IS NULL THEN if(stored.is_current, 'DELETED', NULL)
                         WHEN NOT stored.is_current THEN 'RETURNED'
                         WHEN {any_column_differs(entity.tracked, "stored")} THEN 'CHANGED' END"""
        # A change closes one version and opens another, unless it corrects a version from the same day.
        closes_and_opens = f"event = 'CHANGED' AND stored.effective_date < {day}"
        open_flags = (
            f"if({closes_and_opens}, array(false, true), array(event <> 'DELETED'))"
        )
        versions_df = (
            join_stored(snapshot_df, latest_df, entity.id, "full")
            .selectExpr("*", f"{event} AS event")
            .where("event IS NOT NULL")
            .selectExpr("*", f"explode({open_flags}) AS opens")
            .selectExpr(
                *(
                    f"if(opens, {column}, stored.{column}) AS {column}"
                    for column in entity.columns
                ),
                f"if(opens, {day}, stored.effective_date) AS effective_date",
                f"if(opens, {END_OF_TIME}, {day}) AS expiry_date",
                "opens AS is_current",
                "if(opens, event, stored.opened_by) AS opened_by",
                "if(opens, NULL, event) AS closed_by",
            )
        )
        return self.table.commit(versions_df)


def apply_corrections(
    spark: SparkSession, staging_dir: str, warehouse_dir: str, run_day: date
) -> dict[str, int]:
    """Merge a staged run day into the current deliveries and customer history; return the written row counts."""
    staging = StagingArea(spark, staging_dir).holding(run_day)
    deliveries_table = get_current_deliveries_table(spark, warehouse_dir)
    history = SnapshotHistory(spark, warehouse_dir, CUSTOMERS)
    return {
        DELIVERIES.name: upsert_day(
            deliveries_table, staging.read(DELIVERIES, run_day)
        ),
        CUSTOMERS.name: history.merge(staging.read(CUSTOMERS, run_day), run_day),
    }


def dim_customer_with_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer history with deletes and reinserts, recording why each version was opened and closed."""
    staging = stage_history(Extracts(spark, source_dir), [CUSTOMERS])
    history = SnapshotHistory(spark, work_folder(spark), CUSTOMERS)
    for day in staging.days():
        history.merge(staging.read(CUSTOMERS, day), day)
    return history.table.read().select(
        "customer_id",
        "effective_date",
        "expiry_date",
        "is_current",
        "opened_by",
        "closed_by",
        "province",
        "loyalty_level",
    )
