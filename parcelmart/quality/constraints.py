"""Column-level checks for values nulled during staging and violations of declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.functions.conversions import (
    constraint_violation_expr,
    cast_field,
    trimmed,
)
from parcelmart.model.entities import CUSTOMERS, DELIVERIES, DRIVERS, ENTITIES, Entity
from parcelmart.model.spec import Field
from parcelmart.plans.staging import deduplicate_per_day, stage_extracts
from parcelmart.sources.extracts import Extracts


def find_constraint_violations(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per not-null or max-length violation. Valid rows are filtered out before unpivoting."""
    rules = {
        field: rule
        for field in entity.fields
        if (rule := constraint_violation_expr(field))
    }
    stack_args = ", ".join(
        f"'{f.name}', {rule}, {f.max_length}, length({f.name})"
        for f, rule in rules.items()
    )
    return (
        staged.where(f"coalesce({', '.join(rules.values())}) IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(rules)}, {stack_args}) AS (column_name, rule, declared_length, value_length)",
        )
        .where("rule IS NOT NULL")
        .selectExpr(
            f"'{entity.name}' AS entity",
            "extract_date",
            f"{entity.id} AS business_id",
            "column_name",
            "rule",
            "if(rule = 'TOO_LONG', declared_length, NULL) AS max_length",
            "value_length",
        )
    )


def _cast_can_fail(field: Field) -> bool:
    if field.source_type == "string":
        return field.type != "string" or field.name == "email"
    return field.type not in (field.source_type, "boolean")


def count_conversion_failures(records: DataFrame, entity: Entity) -> DataFrame:
    """Count missing values, failed casts and valid values per extract date and cast column, after deduplication."""
    checked_fields = [field for field in entity.attributes if _cast_can_fail(field)]
    count_exprs = {"staged_rows": "count(*)"}
    for field in checked_fields:
        count_exprs[f"{field.name}_given"] = (
            f"count({trimmed(field.name) if field.source_type == 'string' else field.name})"
        )
        count_exprs[f"{field.name}_valid"] = f"count({cast_field(field)})"
    stack_args = ", ".join(
        f"'{field.name}', {field.name}_given, {field.name}_valid"
        for field in checked_fields
    )
    return (
        deduplicate_per_day(records, entity)
        .groupBy("extract_date")
        .agg(*aliased_columns(**count_exprs))
        .selectExpr(
            "extract_date",
            "staged_rows",
            f"stack({len(checked_fields)}, {stack_args}) AS (column_name, given, valid)",
        )
        .selectExpr(
            f"'{entity.name}' AS entity",
            "extract_date",
            "column_name",
            "staged_rows",
            "staged_rows - given AS missing_values",
            "given - valid AS lost_values",
            "valid AS valid_values",
        )
    )


def column_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report staged values that violate a not-null or max-length constraint, across all entities."""
    extracts = Extracts(spark, source_dir)
    return union_all(
        find_constraint_violations(stage_extracts(extracts, entity), entity)
        for entity in ENTITIES
    )


def conversion_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many customer, driver and delivery values are nulled in staging, per extract date and column."""
    extracts = Extracts(spark, source_dir)
    return union_all(
        count_conversion_failures(extracts.records(entity), entity)
        for entity in (CUSTOMERS, DRIVERS, DELIVERIES)
    )
