"""Merge a late-arriving extract into a warehouse that has already loaded later dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelmart.functions.columns import union_all
from parcelmart.functions.times import date_literal
from parcelmart.jobs.dimensions import Dimension, LoadCounts
from parcelmart.jobs.ingest import get_raw_folder, read_raw_records
from parcelmart.jobs.warehouse import Warehouse
from parcelmart.model.entities import DELIVERIES, Entity
from parcelmart.operators.history import valid_on
from parcelmart.operators.numbering import number_rows
from parcelmart.plans.dimensions import as_dimension_rows, build_history
from parcelmart.plans.staging import stage_records
from parcelmart.storage import files
from parcelmart.storage.scratch import materialized, measured


def repair_history(
    dimension: Dimension, snapshots: DataFrame, late_date: date
) -> DataFrame:
    """Rebuild the SCD Type 2 history in one commit, as if the `late_date` extract had arrived on time.

    `snapshots` must contain the staged rows for `late_date` and every later merged date, since the
    dimension alone cannot distinguish an unchanged id from an absent one. Returns every version from
    before or after the repair with its `action`: ADDED, REMOVED, REDATED or KEPT.

    All surrogate keys are preserved. A version is removed only when the late extract has the same values
    at an earlier date. That earlier version inherits its key, so the facts that reference it stay valid.
    """
    entity = dimension.entity
    diff_df, stats = measured(
        _compare_versions(dimension.read(), snapshots, entity, late_date),
        highest_key=f"coalesce(max(old.{entity.key}), 0)",
        changes="count_if(action <> 'KEPT')",
    )
    if stats["changes"]:
        dimension.table.commit(
            _build_repaired_versions(diff_df, entity, stats["highest_key"])
        )
    return diff_df.selectExpr(
        entity.id,
        "effective_date",
        "action",
        "old.expiry_date AS old_expiry_date",
        "new.expiry_date AS new_expiry_date",
        *(
            f"if(new IS NULL, old.{field.name}, new.{field.name}) AS {field.name}"
            for field in entity.attributes
        ),
    )


def repair_from_raw(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    entity: Entity,
    late_date: date,
) -> DataFrame:
    """Run `repair_history` for an ingested late extract. The raw zone must still contain the later dates."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw = get_raw_folder(spark, raw_dir, entity)
    dimension = warehouse.dimensions[entity]
    effective_dates = (
        dimension.table.changes().select("effective_date").distinct().collect()
    )
    required_dates = {late_date} | {
        day for (day,) in effective_dates if day > late_date
    }
    if missing_dates := required_dates - set(raw.days()):
        raise FileNotFoundError(
            f"{raw.path} lacks {', '.join(map(str, sorted(missing_dates)))}"
        )
    date_filter = col("extract_date").isin(
        [*required_dates, *warehouse.summaries.days()]
    )
    return repair_history(
        dimension,
        stage_records(
            read_raw_records(spark, raw_dir, entity).where(date_filter), entity
        ),
        late_date,
    )


def load_late_deliveries(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, late_date: date
) -> LoadCounts:
    """Append new deliveries from an ingested late extract using point-in-time lookups. Repair the dimensions first."""
    files.require_exists(
        spark, get_raw_folder(spark, raw_dir, DELIVERIES).partition(late_date)
    )
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = materialized(
        stage_records(
            read_raw_records(spark, raw_dir, DELIVERIES, late_date), DELIVERIES
        )
    )
    warehouse.dates.extend(deliveries, late_date)
    as_of_filter = valid_on(date_literal(late_date))
    versions = {
        entity: dimension.read().where(as_of_filter)
        for entity, dimension in warehouse.dimensions.items()
    }
    return warehouse.facts.load(deliveries, versions, late_date)


def _compare_versions(
    dimension_df: DataFrame, snapshots: DataFrame, entity: Entity, late_date: date
) -> DataFrame:
    """Join the stored (`old`) and rebuilt (`new`) versions, and label each with its `action`."""
    cutoff = date_literal(late_date)
    # Before the late date, the stored versions carry the same information as the snapshots.
    earlier_df = dimension_df.where(f"effective_date < {cutoff}").selectExpr(
        "effective_date AS extract_date", *entity.columns
    )
    later_df = snapshots.where(f"extract_date >= {cutoff}").select(
        "extract_date", *entity.columns
    )
    join_keys = [entity.id, "effective_date"]
    new_df = build_history(earlier_df.unionByName(later_df), entity).selectExpr(
        *join_keys, "struct(*) AS new"
    )
    action = """CASE WHEN old IS NULL THEN 'ADDED'
                     WHEN new IS NULL THEN 'REMOVED'
                     WHEN old.expiry_date <> new.expiry_date THEN 'REDATED'
                     ELSE 'KEPT' END"""
    old_df = dimension_df.selectExpr(*join_keys, "struct(*) AS old")
    return old_df.join(new_df, join_keys, "full").selectExpr("*", f"{action} AS action")


def _build_repaired_versions(
    diff_df: DataFrame, entity: Entity, highest_key: int
) -> DataFrame:
    """Return all versions of the ids whose history changed, with surrogate keys assigned."""
    partition_clause = f"PARTITION BY {entity.id}"
    inherited_key = f"lead(if(action = 'REMOVED', old.{entity.key}, NULL)) OVER ({partition_clause} ORDER BY effective_date)"
    versions = (
        diff_df.selectExpr(
            "*",
            f"any(action <> 'KEPT') OVER ({partition_clause}) AS affected",
            f"{inherited_key} AS inherited",
        )
        .where("affected AND new IS NOT NULL")
        .selectExpr(
            f"coalesce(old.{entity.key}, inherited) AS {entity.key}",
            "new.*",
            "coalesce(old.created_at, current_timestamp()) AS created_at",
            "if(action = 'KEPT', old.updated_at, current_timestamp()) AS updated_at",
        )
    )
    unkeyed_df = versions.where(f"{entity.key} IS NULL").drop(entity.key)
    newly_keyed_df = number_rows(
        unkeyed_df, ["effective_date", entity.id], entity.key, after=highest_key
    )
    return as_dimension_rows(
        union_all([versions.where(f"{entity.key} IS NOT NULL"), newly_keyed_df]), entity
    )
