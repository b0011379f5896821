"""Daily profiling of staged columns, to detect columns that become all null, constant or dominated by new values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.model.entities import ENTITIES, Entity
from parcelmart.plans.staging import stage_extracts
from parcelmart.sources.extracts import Extracts


def unpivot_values(snapshots_df: DataFrame, entity: Entity) -> DataFrame:
    """Unpivot to one row per staged value. Distinct values of a column remain distinct when cast to string."""
    stack_args = ", ".join(f"'{column}', string({column})" for column in entity.columns)
    stack_expr = f"stack({len(entity.columns)}, {stack_args}) AS (column_name, value)"
    return snapshots_df.selectExpr(
        f"'{entity.name}' AS entity", "extract_date", stack_expr
    )


def profile_columns(unpivoted_df: DataFrame) -> DataFrame:
    """Compute exact row, null, distinct, most frequent value and new value counts per entity, date and column.

    Partial aggregation combines equal values before the shuffle, so constant columns are cheap to profile.
    """
    first_seen_expr = "min(extract_date) OVER (PARTITION BY entity, column_name, value)"
    return (
        unpivoted_df.groupBy("entity", "column_name", "value", "extract_date")
        .count()
        .selectExpr("*", f"extract_date = {first_seen_expr} AS is_new")
        .groupBy("entity", "extract_date", "column_name")
        .agg(
            *aliased_columns(
                staged_rows="sum(count)",
                null_values="sum(if(value IS NULL, count, 0))",
                distinct_values="count(value)",
                top_count="max(if(value IS NULL, 0, count))",
                new_values="count_if(is_new AND value IS NOT NULL)",
            )
        )
    )


def staging_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every staged column of all seven entities by extract date."""
    extracts = Extracts(spark, source_dir)
    return profile_columns(
        union_all(
            unpivot_values(stage_extracts(extracts, entity), entity)
            for entity in ENTITIES
        )
    )
