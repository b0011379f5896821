"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelmart.functions.columns import aliased_columns

# Buckets per power of two. Trades off the size of a group's histogram against the size of each bucket.
_HISTOGRAM_RESOLUTION = 2_048


def exact_medians(df: DataFrame, by: str, value_column: str) -> DataFrame:
    """Return the exact `median` and `size` of each group. Values must be positive.

    Spark's built-in `median` holds all of a group's values in one task. This uses a histogram to find the
    one or two narrow buckets containing the middle values, then sorts only their distinct values.
    """
    bucketed = df.selectExpr(
        by,
        value_column,
        f"floor(log2(greatest({value_column}, 1e-300)) * {_HISTOGRAM_RESOLUTION}) AS bucket",
    )
    # True if the `count` values ending at rank `reached` include the lower or upper median.
    contains_median = "reached >= (size + 1) DIV 2 AND reached - count <= size DIV 2"
    median_buckets = (
        bucketed.groupBy(by, "bucket")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {by} ORDER BY bucket) AS reached",
            f"sum(count) OVER (PARTITION BY {by}) AS size",
        )
        .where(contains_median)
        .selectExpr(by, "bucket", "size", "reached - count AS below")
    )
    return (
        bucketed.groupBy(by, "bucket", value_column)
        .count()
        .join(median_buckets, [by, "bucket"])
        .selectExpr(
            "*",
            f"below + sum(count) OVER (PARTITION BY {by}, bucket ORDER BY {value_column}) AS reached",
        )
        .where(contains_median)
        .groupBy(by, "size")
        .agg(
            *aliased_columns(median=f"(min({value_column}) + max({value_column})) / 2")
        )
    )
