"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from parcelmart.functions.columns import aliased_columns


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_column: str,
    bucket_width: float,
    totals: Mapping[str, str],
) -> DataFrame:
    """Return sums and running totals, with one row per group and value of the numeric `order_column`.

    `totals` maps each running total's name to the column it sums. Totals include the current row.
    Group keys and `order_column` must not be null. For fractional order values, `bucket_width` must be a power of two.

    A window over a whole group would run in a single task. Instead, each window covers one bucket of
    width `bucket_width`, and only the bucket subtotals are accumulated across the group.
    """
    group_keys = ", ".join(by)
    preceding_window = f"PARTITION BY {group_keys} ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucket_window = f"PARTITION BY {group_keys}, _bucket ORDER BY {order_column} ROWS UNBOUNDED PRECEDING"
    sums = {column: f"sum({column})" for column in totals.values()}
    bucket = aliased_columns(
        _bucket=f"{order_column} - pmod({order_column}, {bucket_width})"
    )
    offset_exprs = [
        f"coalesce({total} OVER ({preceding_window}), 0) AS _{column}"
        for column, total in sums.items()
    ]
    running_exprs = [
        f"_{column} + {sums[column]} OVER ({bucket_window}) AS {name}"
        for name, column in totals.items()
    ]
    bucket_offsets = (
        df.groupBy(*by, *bucket)
        .agg(*aliased_columns(**sums))
        .selectExpr(*by, "_bucket", *offset_exprs)
    )
    aggregated = (
        df.groupBy(*by, order_column).agg(*aliased_columns(**sums)).select("*", *bucket)
    )
    return aggregated.join(bucket_offsets, [*by, "_bucket"]).selectExpr(
        *by, order_column, *sums, *running_exprs
    )
