"""Uniqueness and referential integrity checks, equivalent to a database's primary and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import all_not_null, aliased_columns, union_all
from parcelmart.functions.conversions import trimmed
from parcelmart.functions.times import date_literal
from parcelmart.model.entities import DELIVERIES, DIMENSIONS, ENTITIES, Entity
from parcelmart.model.spec import TableSpec
from parcelmart.model.warehouse import DIM_DATE, DIMENSION_TABLES, FACT_DELIVERY
from parcelmart.operators.lookup import lookup
from parcelmart.plans.staging import first_seen_dates, filter_with_id, stage_extracts
from parcelmart.session import map_concurrently
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import materialized

# SQL expressions per warehouse table: (business id, current-row flag, date the row was added).
_AUDIT_COLUMNS = {
    spec: (entity.id, "is_current", "effective_date")
    for entity, spec in DIMENSION_TABLES.items()
} | {
    DIM_DATE: ("full_date", "true", "effective_date"),
    FACT_DELIVERY: ("delivery_id", "true", "load_date"),
}


def find_duplicate_ids(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the business ids duplicated within an extract date, with their number of content `variants`.

    Ids are counted first so that only the few duplicate records need a content comparison. Records with the
    same `row_id` are exact copies and belong to the same variant, so distinct row id counts can be summed.
    """
    records_df = filter_with_id(records_df, entity)
    key_columns = ["extract_date", entity.id]
    duplicate_keys_df = materialized(
        records_df.groupBy(*key_columns).count().where("count > 1").drop("count")
    )
    content_exprs = [
        trimmed(field.name) if field.source_type == "string" else field.name
        for field in entity.source_fields
    ]
    variants_df = (
        lookup(
            records_df,
            duplicate_keys_df,
            key_columns,
            how="inner",
            spread_by=["row_id", "spark_partition_id()"],
        )
        .groupBy(
            "extract_date",
            *aliased_columns(
                business_id=entity.id, content=f"struct({', '.join(content_exprs[1:])})"
            ),
        )
        .agg(
            *aliased_columns(
                records="count(*)",
                row_ids="count(DISTINCT row_id)",
                first_row_id="min(row_id)",
            )
        )
    )
    return (
        variants_df.groupBy(
            *aliased_columns(entity=f"'{entity.name}'"), "extract_date", "business_id"
        )
        .agg(
            *aliased_columns(
                records="sum(records)",
                distinct_row_ids="sum(row_ids)",
                variants="count(*)",
                kept_row_id="min(first_row_id)",
            )
        )
        .where("records > 1")
    )


def id_resolution(
    deliveries_df: DataFrame, first_seen_dfs: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Count staged deliveries with null, resolved, late-arriving and orphan ids per extract date and dimension.

    Deliveries are pre-aggregated by id, so each id is joined to its dimension only once per date.
    """
    stack_args = ", ".join(
        f"'{entity.singular}', {entity.id}" for entity in first_seen_dfs
    )
    references_df = deliveries_df.selectExpr(
        "extract_date", f"stack({len(first_seen_dfs)}, {stack_args}) AS (dimension, id)"
    )
    dimension_ids_df = union_all(
        df.selectExpr(
            f"'{entity.singular}' AS dimension", f"{entity.id} AS id", "first_seen"
        )
        for entity, df in first_seen_dfs.items()
    )
    is_orphan = "id IS NOT NULL AND first_seen IS NULL"
    return (
        references_df.groupBy("extract_date", "dimension", "id")
        .count()
        .join(dimension_ids_df, ["dimension", "id"], "left")
        .groupBy("extract_date", "dimension")
        .agg(
            *aliased_columns(
                checked_rows="sum(count)",
                null_rows="sum(if(id IS NULL, count, 0))",
                resolved_rows="sum(if(first_seen <= extract_date, count, 0))",
                late_rows="sum(if(first_seen > extract_date, count, 0))",
                orphan_rows=f"sum(if({is_orphan}, count, 0))",
                orphan_ids=f"count_if({is_orphan})",
            )
        )
    )


def repeated_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the primary key values that occur in more than one row."""
    return df.groupBy(*spec.primary_key).count().where("count > 1")


def dangling_rows(spec: TableSpec, tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the rows with a foreign key that has no match in its parent table.

    Distinct keys are checked first, so the full table is joined only to parents with missing keys.
    """
    df = tables[spec]
    if not (parents := _parents_with_missing_keys(spec, tables)):
        return df.limit(0)
    for parent in parents:
        parent_keys_df = (
            tables[parent]
            .selectExpr(*parent.primary_key, f"true AS in_{parent.name}")
            .distinct()
        )
        df = lookup(
            df,
            parent_keys_df,
            parent.primary_key,
            spread_by=spec.primary_key,
            census=tables[spec],
        )
    return df.where(
        f"NOT ({all_not_null(*(f'in_{parent.name}' for parent in parents))})"
    ).select(spec.columns)


def _parents_with_missing_keys(
    spec: TableSpec, tables: Mapping[TableSpec, DataFrame]
) -> list[TableSpec]:
    def find_missing_keys(parent: TableSpec) -> DataFrame:
        join_keys = list(parent.primary_key)
        # Avoid an anti join: Spark would push it below `distinct`, sending all rows of a hot key to one task.
        joined_df = (
            tables[spec]
            .select(join_keys)
            .distinct()
            .join(
                tables[parent].selectExpr(*join_keys, "true AS known"),
                join_keys,
                "left",
            )
        )
        return joined_df.where("known IS NULL").selectExpr(f"'{parent.name}' AS parent")

    if not spec.parents:
        return []
    parent_names = {
        row.parent
        for row in union_all(map(find_missing_keys, spec.parents)).distinct().collect()
    }
    return [parent for parent in spec.parents if parent.name in parent_names]


def audit_warehouse(tables: Mapping[TableSpec, DataFrame], run_date: date) -> DataFrame:
    """Return one row per stored warehouse table with its row counts, rows added on `run_date` and key violations.

    In a consistent warehouse, `current_rows` equals `distinct_ids`, and `repeated_keys` and `dangling_rows` are 0.
    """

    def audit_table(spec: TableSpec) -> DataFrame:
        df, (business_id, is_current, added_on) = tables[spec], _AUDIT_COLUMNS[spec]
        counts_df = df.agg(
            *aliased_columns(
                table_name=f"'{spec.name}'",
                total_rows="count(*)",
                current_rows=f"count_if({is_current})",
                distinct_ids=f"count(DISTINCT {business_id})",
                last_day_rows=f"count_if({added_on} = {date_literal(run_date)})",
            )
        )
        violations = {
            "repeated_keys": repeated_keys(df, spec),
            "dangling_rows": dangling_rows(spec, tables),
        }
        return counts_df.withColumns(
            {
                name: invalid_df.selectExpr("count(*)").scalar()
                for name, invalid_df in violations.items()
            }
        )

    return union_all(map(audit_table, tables))


def duplicate_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate ids in each daily CSV or database extract, covering both exact and conflicting duplicates."""
    extracts = Extracts(spark, source_dir)
    flat_entities = [entity for entity in ENTITIES if not entity.nested]
    return union_all(
        map_concurrently(
            spark,
            lambda entity: find_duplicate_ids(extracts.records(entity), entity),
            flat_entities,
        ).values()
    )


def referential_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily null, resolved, late-arriving and orphan counts for the six dimension ids of staged deliveries."""
    extracts = Extracts(spark, source_dir)
    return id_resolution(
        stage_extracts(extracts, DELIVERIES),
        {entity: first_seen_dates(extracts, entity) for entity in DIMENSIONS},
    )
