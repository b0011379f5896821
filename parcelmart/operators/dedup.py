"""Top-N selection, deduplication and semi-joins by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order` (SQL sort expressions), numbered from 1 in `rank_column`.

    Spark optimizes a filter on `row_number` into a window group limit that also runs before the shuffle,
    so each input partition shuffles at most `limit` rows per key, regardless of its size.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)})"
    )
    return rows.selectExpr("*", f"{row_number_expr} AS {rank_column}").where(
        f"{rank_column} <= {limit}"
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order`. Unlike `min_by` on a struct, this allows column pruning."""
    return top_per_key(rows, key, order, 1, "_position").drop("_position")


def semi_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys_df` on all of its columns. `rows` is not shuffled if it is bucketed by one of them.

    The keys are deduplicated as a single struct so they do not end up partitioned by the join columns. Otherwise
    Spark would keep the partitioning of whichever side has more partitions, and might shuffle `rows` instead.
    """
    distinct_keys_df = keys_df.selectExpr("struct(*) AS key").distinct().select("key.*")
    return rows.join(distinct_keys_df, keys_df.columns, "left_semi")
