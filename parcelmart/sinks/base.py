"""The sink interface and the row validation shared by all sinks.

Rows that violate the declared constraints are quarantined intact in a Parquet directory and counted. Values are never
truncated. In referenced tables, a placeholder row is published instead, so that child rows are not lost as well.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from parcelmart.functions.columns import concat_matching_labels, aliased_columns
from parcelmart.functions.conversions import constraint_violation_expr
from parcelmart.model.spec import Field, TableSpec
from parcelmart.storage import files
from parcelmart.storage.table import Table

# Used in placeholder rows to replace a required string that is null or too long.
PLACEHOLDER = "(held back)"


class PublishStats(NamedTuple):
    """Row counts for one table: published, published as placeholders (a subset), and quarantined only."""

    published_rows: int = 0
    stand_in_rows: int = 0
    held_back_rows: int = 0


class Sink(Protocol):
    """A destination for published tables. `name` identifies the sink type in reports."""

    name: str

    def replace(
        self, tables: Mapping[TableSpec, DataFrame]
    ) -> dict[TableSpec, PublishStats]:
        """Overwrite the target tables with the given DataFrames. `tables` must list parents before their children.

        Also creates the views that depend only on these tables.
        """

    def catch_up(
        self, tables: Mapping[TableSpec, Table], rollback_count: int = 0
    ) -> dict[TableSpec, PublishStats]:
        """Sync the target with the stored tables. `tables` must list parents before their children.

        `rollback_count` is the number of times the stored tables have been rolled back.
        """


def quarantine_invalid_rows(
    df: DataFrame,
    spec: TableSpec,
    published_specs: Collection[TableSpec],
    quarantine_dir: str,
) -> tuple[DataFrame, PublishStats]:
    """Quarantine invalid rows, listing the failing columns in `refused_for`. Return the rows to publish and stats."""
    violations = {
        field.name: f"{violation_expr} IS NOT NULL"
        for field in spec.fields
        if (violation_expr := constraint_violation_expr(field))
    }
    validated_df = spec.conform(df).selectExpr(
        "*", f"{concat_matching_labels(violations)} AS refused_for"
    )
    invalid_count = files.overwrite(
        validated_df.where("refused_for <> ''"), quarantine_dir
    )["rows"]
    if any(spec in other.parents for other in published_specs):
        return validated_df.select(
            aliased_columns(
                **{f.name: _valid_value_or_fallback(f) for f in spec.fields}
            )
        ), PublishStats(df.count(), invalid_count)
    return validated_df.where("refused_for = ''").drop("refused_for"), PublishStats(
        df.count() - invalid_count, 0, invalid_count
    )


def _valid_value_or_fallback(field: Field) -> str:
    """Build a SQL expression that replaces invalid values with null, or with `PLACEHOLDER` for required strings."""
    if not (violation_expr := constraint_violation_expr(field)):
        return field.name
    fallback = (
        f"'{PLACEHOLDER}'" if field.required and field.type == "string" else "NULL"
    )
    return f"if({violation_expr} IS NULL, {field.name}, {fallback})"
