"""Column and projection helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

AUDIT_COLUMNS = ("created_at", "updated_at")


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one column per SQL expression, aliased to its keyword, for use in `select` and `agg`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def concat_matching_labels(conditions: Mapping[str, str]) -> str:
    """Concatenate the labels whose conditions are true, comma-separated and in the given order."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{label}' END"
        for label, condition in conditions.items()
    )
    return f"concat_ws(',', {cases})"


def all_not_null(*columns: str) -> str:
    """Build a predicate that is true when all the given columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def with_audit_columns(df: DataFrame) -> DataFrame:
    """Add `created_at` and `updated_at` columns set to the current timestamp."""
    return df.selectExpr(
        "*", *(f"current_timestamp() AS {column}" for column in AUDIT_COLUMNS)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
