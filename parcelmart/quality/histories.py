"""Checks on the SCD Type 2 dimensions for history integrity and attribute churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import (
    concat_matching_labels,
    aliased_columns,
    union_all,
)
from parcelmart.functions.times import END_OF_TIME
from parcelmart.model.entities import DIMENSIONS, Entity
from parcelmart.plans.staging import stage_extracts
from parcelmart.sources.extracts import Extracts


def find_invalid_versions(versions: DataFrame, entity: Entity) -> DataFrame:
    """Return versions with a GAP or OVERLAP in their validity ranges, or an incorrect `is_current` (WRONG_FLAG)."""
    next_start_expr = f"lead(effective_date) OVER (PARTITION BY {entity.id} ORDER BY effective_date, expiry_date)"
    violation_expr = f"""CASE WHEN expiry_date < coalesce(next_start, {END_OF_TIME}) THEN 'GAP'
                     WHEN expiry_date > next_start THEN 'OVERLAP'
                     WHEN NOT is_current <=> (next_start IS NULL) THEN 'WRONG_FLAG' END"""
    return (
        versions.selectExpr("*", f"{next_start_expr} AS next_start")
        .select(
            *aliased_columns(entity=f"'{entity.name}'", business_id=entity.id),
            "effective_date",
            *aliased_columns(fault=violation_expr),
        )
        .where("fault IS NOT NULL")
    )


def count_attribute_changes(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Count the IDs for which each tracked attribute changed, and those where it was the only change, per extract date."""
    previous_row_expr = f"lag(struct({', '.join(entity.tracked)})) OVER (PARTITION BY {entity.id} ORDER BY extract_date)"
    changed_cols_expr = concat_matching_labels(
        {column: f"NOT ({column} <=> before.{column})" for column in entity.tracked}
    )
    return (
        snapshots.selectExpr("*", f"{previous_row_expr} AS before")
        .where("before IS NOT NULL")
        .groupBy("extract_date", *aliased_columns(changed=changed_cols_expr))
        .count()
        .where("changed <> ''")
        .selectExpr("*", "explode(split(changed, ',')) AS column_name")
        .groupBy(
            *aliased_columns(entity=f"'{entity.name}'"), "extract_date", "column_name"
        )
        .agg(
            *aliased_columns(
                changes="sum(count)",
                sole_changes="sum(if(changed = column_name, count, 0))",
            )
        )
    )


def dimension_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which attributes trigger new versions each day. Each new version excludes earlier facts from the marts."""
    extracts = Extracts(spark, source_dir)
    return union_all(
        count_attribute_changes(stage_extracts(extracts, entity), entity)
        for entity in DIMENSIONS
    )
