"""Distributed row numbering without a global window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from parcelmart.functions.columns import aliased_columns
from parcelmart.storage.scratch import measured

# `monotonically_increasing_id` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

_HASH_BUCKETS = 1 << 24


def with_unique_ids(
    df: DataFrame, unique_key: Sequence[str], output_column: str
) -> DataFrame:
    """Add a unique, deterministic, positive id to each row. Ids are neither consecutive nor ordered.

    Rows are numbered within hash buckets, so unlike `number_rows` this needs no materialization or counting.
    """
    key = ", ".join(unique_key)
    bucket_expr = f"pmod(xxhash64({key}), {_HASH_BUCKETS})"
    row_number_expr = f"row_number() OVER (PARTITION BY {bucket_expr} ORDER BY {key})"
    return df.selectExpr(
        f"{row_number_expr} * {_HASH_BUCKETS}L + {bucket_expr} AS {output_column}", "*"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers sorted by `order_by`, starting at `after + 1`.

    If the sort key is unique, the numbers do not depend on the input partitioning.
    """
    return number_ranges(
        df.repartitionByRange(*order_by), order_by, output_column, after
    )[0]


def number_ranges(
    df: DataFrame, order_by: Sequence[str], output_column: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number rows that are already range-partitioned by `order_by`, and return them with the row count.

    Each task sorts and numbers one partition, and only the partition sizes are collected to compute
    offsets. Range boundaries vary between runs, so the rows are materialized before they are counted.
    """
    indexed, metrics = _materialize_with_offsets(df, order_by)
    partition_sizes = (
        dict(indexed.groupBy("_range").count().collect())
        if metrics["last_range"]
        else {}
    )
    partition_starts = accumulate(
        (partition_sizes.get(index, 0) for index in range(metrics["last_range"])),
        initial=after + 1,
    )
    row_number_expr = f"array({', '.join(f'{start}L' for start in partition_starts)})[_range] + _place"
    return (
        indexed.selectExpr(
            f"{row_number_expr} AS {output_column}", "* EXCEPT (_range, _place)"
        ),
        metrics["rows"],
    )


def number_ranges_by_day(
    df: DataFrame, date_column: str, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Number rows from 1 by `date_column`, then `order_by`. The input must be range-partitioned by `order_by` alone.

    The rows are not shuffled. Each day forms one contiguous run per partition, and only run sizes are collected.
    """
    indexed, metrics = _materialize_with_offsets(df, [date_column, *order_by])
    epoch_day_expr = f"coalesce(unix_date({date_column}), {-1 << 31})"
    runs = indexed.groupBy(*aliased_columns(_day=epoch_day_expr), "_range").agg(
        *aliased_columns(first="min(_place)", size="count(*)")
    )
    offsets_by_day, start = {}, 1
    for epoch_day, partition_id, first_offset, size in sorted(runs.collect()):
        offsets_by_day.setdefault(epoch_day, [0] * (metrics["last_range"] + 1))[
            partition_id
        ] = (start - first_offset)
        start += size
    offset_expr = f"from_json('{json.dumps(offsets_by_day)}', 'map<string, array<bigint>>')[string({epoch_day_expr})][_range]"
    return indexed.selectExpr(
        f"{offset_expr} + _place AS {output_column}", "* EXCEPT (_range, _place)"
    )


def _materialize_with_offsets(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Sort within partitions and materialize the rows with their partition id (`_range`) and offset (`_place`)."""
    offset_expr = f"monotonically_increasing_id() & {(1 << _ROW_OFFSET_BITS) - 1}"
    return measured(
        df.sortWithinPartitions(*order_by).selectExpr(
            "*", "spark_partition_id() AS _range", f"{offset_expr} AS _place"
        ),
        dense=True,
        last_range="coalesce(max(_range), 0)",
    )
