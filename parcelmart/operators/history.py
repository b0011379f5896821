"""SCD Type 2 history. A version is valid from its effective date (inclusive) to its expiry date (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelmart.functions.times import END_OF_TIME


def any_column_differs(columns: Sequence[str], struct_column: str) -> str:
    """Build a null-safe SQL predicate that is true if any column differs from the same field in `struct_column`."""
    return (
        "NOT ("
        + " AND ".join(f"{column} <=> {struct_column}.{column}" for column in columns)
        + ")"
    )


def valid_on(date_expr: str) -> str:
    """Build a SQL predicate that is true for versions valid on the given date."""
    return f"effective_date <= {date_expr} AND {date_expr} < expiry_date"


def join_stored(
    source_df: DataFrame, target_df: DataFrame, id_column: str, how: str = "left"
) -> DataFrame:
    """Join each source row to its target row, nested in the struct `stored`. Both sides must have one row per ID."""
    return source_df.join(
        target_df.selectExpr(id_column, "struct(*) AS stored"), id_column, how
    )


def find_new_or_changed(
    snapshot_df: DataFrame,
    current_df: DataFrame,
    id_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return new or changed snapshot records. `stored` holds the version that each one supersedes, if any."""
    return join_stored(snapshot_df, current_df, id_column).where(
        f"stored IS NULL OR {any_column_differs(tracked_columns, 'stored')}"
    )


def versions(
    snapshots_df: DataFrame,
    id_column: str,
    date_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build the SCD Type 2 history in one shuffle and one sort, equivalent to merging the snapshots in date order.

    Snapshots have one record per ID and date, so a window partition never has more rows than there are dates.
    """
    window_clause = f"OVER (PARTITION BY {id_column} ORDER BY {date_column})"
    return (
        snapshots_df.selectExpr(
            "*", f"lag(struct({', '.join(tracked_columns)})) {window_clause} AS _before"
        )
        .where(f"_before IS NULL OR {any_column_differs(tracked_columns, '_before')}")
        .selectExpr(
            f"* EXCEPT (_before, {date_column})",
            f"{date_column} AS effective_date",
            f"lead({date_column}, 1, {END_OF_TIME}) {window_clause} AS expiry_date",
        )
        .selectExpr("*", f"expiry_date = {END_OF_TIME} AS is_current")
    )
