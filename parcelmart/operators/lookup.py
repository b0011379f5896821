"""Skew-tolerant joins from large DataFrames to lookup tables with few rows per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor

from parcelmart.operators.dedup import semi_join_keys

# A key is hot if it fills at least two slices (salt buckets). Each slice holds at least 1 / MAX_SLICES of all
# rows, so neither the broadcast list of hot keys nor their total slice count can exceed MAX_SLICES.
MAX_SLICES = 100_000
MIN_SLICE_ROWS = 1_000

KEY_COUNT_COLUMN = "_census_count"

# Pruning a table is worthwhile once its key column is this many times the size of the requested keys.
NARROW_FROM_RATIO = 8


class Lookup(NamedTuple):
    """A lookup table with join key `on` and extra predicate `where`, giving at most one match per input row."""

    table: DataFrame
    on: str
    where: str = "true"

    @property
    def added(self) -> list[str]:
        return [column for column in self.table.columns if column != self.on]


def key_hash(*columns: str) -> str:
    return f"xxhash64({', '.join(columns)})"


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's auto-broadcast join threshold."""
    return (
        _estimate_size_bytes(table)
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def prune_history(history: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large history to the keys referenced by the daily batch `rows`; return a small one unchanged.

    Pruning needs no shuffle if the history is bucketed by the key and at most one otherwise,
    and it keeps unused rows out of all downstream steps.
    """
    keys = rows.select(key)
    if fits_broadcast(history) or _estimate_size_bytes(
        history.select(key)
    ) < NARROW_FROM_RATIO * _estimate_size_bytes(keys):
        return history
    return semi_join_keys(history, keys)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    where: str = "true",
    census: DataFrame | None = None,
    counted_with: Sequence[str] = (),
    strategy: str | None = None,
) -> DataFrame:
    """Join `rows` to `table` using the keys `on` and predicate `where`, adding the table's non-key columns.

    Small tables are broadcast. Otherwise, hot keys are salted with the hash of `spread_by`, which
    should distinguish rows that share a key, and only the table's hot-key rows are replicated
    across the salt buckets. `how` is "left" or "inner".

    Hot keys are detected from `census`, which defaults to `rows` and never affects the result. Pass a
    cheaper DataFrame with a similar key distribution, such as the input to a chain of lookups, or one
    with precomputed counts in `KEY_COUNT_COLUMN`. Single-column lookups that pass the same
    `counted_with` columns share one scan of `census`. `strategy` is the join hint to use when the
    table is not broadcast.
    """
    join_keys = list(on)
    if not fits_broadcast(table):
        types = dict(rows.dtypes)

        def build_hash_expr(*columns: str) -> str:
            return f"xxhash64({', '.join(f'CAST({column} AS {types[column]})' for column in columns)})"

        join_hash = build_hash_expr(*on)
        census_hash = (
            f"explode(array({', '.join(map(build_hash_expr, counted_with))}))"
            if counted_with
            else join_hash
        )
        hot_keys = _find_hot_keys(rows if census is None else census, census_hash)
        rows = _salt_hot_keys(
            rows,
            hot_keys,
            join_hash,
            f"pmod({key_hash(*spread_by)}, coalesce(_slices, 1))",
        )
        table = _salt_hot_keys(
            table, hot_keys, join_hash, "explode(sequence(0, coalesce(_slices, 1) - 1))"
        )
        table = table.hint(strategy) if strategy else table
        join_keys.append("_slice")
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    join_condition = " AND ".join(
        f"{key} = {alias}" for key, alias in key_aliases.items()
    )
    joined = rows.join(
        table.withColumnsRenamed(key_aliases),
        expr(f"{join_condition} AND ({where})"),
        how,
    )
    return joined.drop("_slice", *key_aliases.values())


def chained_lookups(
    rows: DataFrame, tables: Sequence[Lookup], id_column: str, census: DataFrame
) -> DataFrame:
    """Left join each lookup table in turn. Full rows are shuffled for every table that is not broadcast."""
    skewed_columns = [spec.on for spec in tables if spec.on != id_column]
    for spec in tables:
        rows = _joined(rows, spec, "left", id_column, census, skewed_columns)
    return rows


def lookups(
    rows: DataFrame,
    tables: Sequence[Lookup],
    id_column: str,
    day: str | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Left join all lookup tables, shuffling the full rows only once regardless of how many tables are large.

    Each large table is joined to just the join key and a row identifier (the hash of `id_column`, plus `day`), which
    is used to join the matches back. This reads `rows` once per large table, so it should be a plain scan.
    Falls back to `chained_lookups` if the row identifiers are not unique.
    """
    census = rows if census is None else census
    small_tables = []
    large_tables = []
    for spec in tables:
        (small_tables if fits_broadcast(spec.table) else large_tables).append(spec)
    columns = [*rows.columns, *(column for spec in tables for column in spec.added)]
    enriched = chained_lookups(rows, small_tables, id_column, census)
    if not large_tables or fits_broadcast(rows):
        return chained_lookups(enriched, large_tables, id_column, census).selectExpr(
            *columns
        )

    day_columns = [day] if day else []
    join_keys = [spec.on for spec in large_tables]
    hash_exprs = {
        column: f"if({column} IS NULL, NULL, {key_hash(column)})"
        for column in join_keys
    }
    max_sizes = _max_group_sizes(
        rows, hash_exprs | {"_address": key_hash(id_column, *day_columns)}
    )
    if max_sizes.get("_address", 0) > 1:
        return chained_lookups(enriched, large_tables, id_column, census).selectExpr(
            *columns
        )

    skewed_columns = [
        column for column in join_keys if max_sizes.get(column, 0) >= 2 * MIN_SLICE_ROWS
    ]
    probe_rows = rows.selectExpr("*", f"{key_hash(id_column)} AS _address")
    # Inequalities keep the day out of the equi-join keys, so all days of an id share a partition for later comparison.
    rejoin_condition = f"{key_hash(id_column)} = _address" + (
        f" AND {day} >= _day AND {day} <= _day" if day else ""
    )
    for spec in large_tables:
        matches = _joined(probe_rows, spec, "inner", "_address", census, skewed_columns)
        lookup_values = matches.selectExpr(
            "_address", *(f"{day} AS _day" for day in day_columns), *spec.added
        )
        enriched = enriched.join(lookup_values, expr(rejoin_condition), "left").drop(
            "_address", "_day"
        )
    return enriched.selectExpr(*columns)


def _joined(
    rows: DataFrame,
    spec: Lookup,
    how: str,
    row_id: str,
    census: DataFrame,
    skewed_columns: Sequence[str],
) -> DataFrame:
    """Join one lookup table, salting only keys in `skewed_columns`. Unsalted joins avoid shuffling a bucketed table."""
    table, on, where = spec
    if on in skewed_columns:
        return lookup(
            rows,
            table,
            [on],
            how=how,
            where=where,
            spread_by=[row_id],
            census=census,
            counted_with=skewed_columns,
        )
    return rows.join(
        table.withColumnRenamed(on, "_key"), expr(f"{on} = _key AND ({where})"), how
    ).drop("_key")


def _max_group_sizes(rows: DataFrame, hash_exprs: Mapping[str, str]) -> dict[str, int]:
    """Return the largest group size for each named hash expression, ignoring nulls and omitting all-null expressions."""
    stack_args = ", ".join(
        f"{index}, {hash_expr}" for index, hash_expr in enumerate(hash_exprs.values())
    )
    unpivoted = rows.selectExpr(
        f"stack({len(hash_exprs)}, {stack_args}) AS (place, hash)"
    ).where("hash IS NOT NULL")
    max_sizes = (
        unpivoted.groupBy("place", "hash")
        .count()
        .groupBy("place")
        .max("count")
        .collect()
    )
    return {list(hash_exprs)[index]: size for index, size in max_sizes}


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which Spark derives from file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _find_hot_keys(census: DataFrame, hash_expr: str) -> DataFrame:
    """Find hot keys by counting hashes, which are compact and null-safe. A collision only salts an extra key."""
    weight = KEY_COUNT_COLUMN if KEY_COUNT_COLUMN in census.columns else "1"
    by_key = census.selectExpr(f"{hash_expr} AS _hot", f"{weight} AS _weight").groupBy(
        "_hot"
    )
    counts = by_key.agg(F.sum("_weight").alias("count"))
    rows_per_slice = counts.selectExpr(
        f"greatest(ceil(sum(count) / {MAX_SLICES}), {MIN_SLICE_ROWS})"
    ).scalar()
    return counts.select(
        "_hot", floor(col("count") / rows_per_slice).alias("_slices")
    ).where("_slices > 1")


def _salt_hot_keys(
    side: DataFrame, hot_keys: DataFrame, hash_expr: str, salt_expr: str
) -> DataFrame:
    joined = side.join(broadcast(hot_keys), expr(f"{hash_expr} = _hot"), "left")
    return joined.selectExpr("*", f"{salt_expr} AS _slice").drop("_hot", "_slices")
