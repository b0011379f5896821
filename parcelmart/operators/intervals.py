"""Interval overlap calculations that avoid a pairwise self-join.

Intervals are non-empty and half-open, [`start`, `end`), with both bounds in seconds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from parcelmart.functions.columns import all_not_null, aliased_columns
from parcelmart.functions.times import SECONDS_PER_DAY
from parcelmart.operators.dedup import top_per_key
from parcelmart.operators.lookup import key_hash, lookup
from parcelmart.operators.running import running_totals
from parcelmart.storage.scratch import materialized, measured

# Weekly buckets cap each sort at 604,800 distinct timestamps, regardless of the group's interval count.
_BUCKET_SECONDS = 7 * SECONDS_PER_DAY

# Groups with up to this many intervals are sorted in a single task, which needs only one shuffle.
MAX_SORTED_INTERVALS = 10_000


def explode_endpoints(intervals: DataFrame) -> DataFrame:
    """Explode each interval into a start event (`opens` = 1) and an end event (`closes` = 1), timestamped by `moment`."""
    return intervals.selectExpr(
        "*", "stack(2, start, 1, 0, end, 0, 1) AS (moment, opens, closes)"
    )


def sweep(events: DataFrame, by: Sequence[str], **extra_totals: str) -> DataFrame:
    """Return one row per group and `moment`, with inclusive running counts of `opened` and `closed` intervals."""
    totals = {"opened": "opens", "closed": "closes", **extra_totals}
    return running_totals(events, by, "moment", _BUCKET_SECONDS, totals)


def _dispatch_by_group_size(
    intervals: DataFrame,
    by: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    crowded: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `crowded` to oversized groups and `ordinary` to the rest (repartitioned by group), then union the results."""
    intervals, group_hash = intervals.where(all_not_null(*by)), key_hash(*by)
    large_groups, metrics = measured(
        intervals.groupBy(*aliased_columns(_crowd=group_hash))
        .count()
        .where(f"count > {MAX_SORTED_INTERVALS}")
    )
    if not metrics["rows"]:
        return ordinary(intervals.repartition(*by))
    regular, skewed = (
        intervals.join(broadcast(large_groups), expr(f"{group_hash} = _crowd"), how)
        for how in ("anti", "semi")
    )
    return ordinary(regular.repartition(*by)).unionByName(materialized(crowded(skewed)))


def covered_seconds(intervals: DataFrame, by: Sequence[str], marked: str) -> DataFrame:
    """Return the seconds per group covered by intervals matching `marked`, by other intervals, and by both."""

    def build_events(df: DataFrame) -> DataFrame:
        return explode_endpoints(df).selectExpr(
            "*", f"if({marked}, opens - closes, 0) AS marked_change"
        )

    def compute_within_partition(df: DataFrame) -> DataFrame:
        # No tiebreaker is needed, since no time elapses between events with the same timestamp.
        window = f"OVER (PARTITION BY {', '.join(by)} ORDER BY moment ROWS UNBOUNDED PRECEDING)"
        totals = {"opened": "opens", "closed": "closes", "marked_open": "marked_change"}
        running_exprs = [
            f"sum({column}) {window} AS {name}" for name, column in totals.items()
        ]
        return _seconds_by_state(build_events(df).selectExpr("*", *running_exprs), by)

    def compute_by_week(df: DataFrame) -> DataFrame:
        return _seconds_by_state(
            sweep(build_events(df), by, marked_open="marked_change"), by
        )

    return _dispatch_by_group_size(
        intervals, by, compute_within_partition, compute_by_week
    )


def _seconds_by_state(running_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    other_open = "opened - closed - marked_open"
    other_change = "opens - closes - marked_change"
    states = {
        "marked_seconds": ("marked_open > marked_change", "marked_open > 0"),
        "other_seconds": (f"{other_open} > {other_change}", f"{other_open} > 0"),
    }
    states["shared_seconds"] = tuple(
        " AND ".join(conditions) for conditions in zip(*states.values())
    )
    # Sum durations by adding the timestamp when a state ends and subtracting it when the state begins.
    duration_exprs = {
        name: f"sum(moment * (int({before}) - int({after})))"
        for name, (before, after) in states.items()
    }
    return running_counts.groupBy(*by).agg(*aliased_columns(**duration_exprs))


def conflicts(intervals: DataFrame, id_column: str, group: str, side: str) -> DataFrame:
    """Return intervals that overlap another interval with the same `group` and a different `side`.

    Adds the overlap count as `conflicts` and the lowest conflicting id as `first_conflict`. `side` values
    must not be empty strings. Runs in O(n log n) rather than O(n^2), even if all n intervals overlap.
    """
    conflict_counts = _dispatch_by_group_size(
        intervals,
        [group],
        ordinary=lambda df: _count_conflicts_within_partition(df, group, side),
        crowded=lambda df: _count_conflicts(df, id_column, group, side),
    )
    conflicting = materialized(conflict_counts)
    return conflicting.join(
        _first_conflicts(conflicting, id_column, group, side), id_column
    )


def _count_conflicts(
    intervals: DataFrame, id_column: str, group: str, side: str
) -> DataFrame:
    """Count each interval's conflicts: overlaps in the whole group (empty `scope`) minus those on its own side.

    The overlap count is the number of intervals that start before it ends, minus those that end by its start.
    """
    events = explode_endpoints(
        intervals.selectExpr("*", f"explode(array('', {side})) AS scope")
    )
    join_keys = [group, "scope", "moment"]
    counts = sweep(events, [group, "scope"]).selectExpr(
        *join_keys, "closed", "opened - opens AS opened_before"
    )
    return (
        lookup(events, counts, join_keys, spread_by=[id_column])
        .groupBy(*intervals.columns)
        .agg(
            *aliased_columns(
                conflicts="sum(if(scope = '', 1, -1) * if(closes = 1, opened_before, -closed))"
            )
        )
        .where("conflicts > 0")
    )


def _count_conflicts_within_partition(
    intervals: DataFrame, group: str, side: str
) -> DataFrame:
    """Count conflicts for groups that each sit in one partition. On timestamp ties, end events sort first."""

    def build_overlap_expr(*partition_columns: str) -> str:
        window = f"OVER (PARTITION BY {', '.join(partition_columns)} ORDER BY moment, opens ROWS UNBOUNDED PRECEDING)"
        return f"if(closes = 1, sum(opens) {window}, -sum(closes) {window})"

    return (
        explode_endpoints(intervals)
        .selectExpr(
            "*",
            f"{build_overlap_expr(group)} - {build_overlap_expr(group, side)} AS share",
        )
        .groupBy(*intervals.columns)
        .agg(*aliased_columns(conflicts="sum(share)"))
        .where("conflicts > 0")
    )


def _compress_coordinates(
    intervals: DataFrame, id_column: str, group: str, side: str
) -> DataFrame:
    """Map each endpoint to a slot, defined as the number of intervals in the group that start before it."""
    events = explode_endpoints(intervals)
    join_keys = [group, "moment"]
    slots = sweep(events, [group]).selectExpr(*join_keys, "opened - opens AS slot")
    return (
        lookup(events, slots, join_keys, spread_by=[id_column])
        .groupBy(id_column, group, side)
        .agg(*aliased_columns(start_slot="min(slot)", end_slot="max(slot)"))
    )


def _first_conflicts(
    intervals: DataFrame, id_column: str, group: str, side: str
) -> DataFrame:
    """Find the lowest conflicting id for each interval using a segment tree decomposition.

    Two intervals overlap if and only if one's slot range contains the other's start slot. Slots are
    grouped into aligned blocks of size 1, 2, 4 and so on. Each interval decomposes into at most two
    blocks per level and starts in one block per level, so overlaps are found by joining covering
    blocks to start blocks. Each block keeps only its two lowest ids from distinct sides, since at
    least one of those is on a different side from any interval that probes the block.
    """
    compressed, metrics = measured(
        _compress_coordinates(intervals, id_column, group, side),
        widest="max(end_slot - start_slot)",
    )
    levels = (metrics["widest"] or 1).bit_length()
    low = "shiftright(start_slot - 1, level) + 1"
    high = "shiftright(end_slot, level)"
    blocks_expr = f"""stack(3, if({low} < {high} AND ({low}) & 1 = 1, {low}, NULL), true,
                          if({low} < {high} AND {high} & 1 = 1, {high} - 1, NULL), true,
                          shiftright(start_slot, level), false) AS (block, tiled)"""
    interval_blocks = (
        compressed.selectExpr("*", f"explode(sequence(0, {levels - 1})) AS level")
        .selectExpr(id_column, group, side, "level", blocks_expr)
        .where("block IS NOT NULL")
    )
    join_keys = [group, "level", "block", "tiled"]
    min_id_by_side = interval_blocks.groupBy(*join_keys, side).agg(
        *aliased_columns(other_id=f"min({id_column})")
    )
    candidates = top_per_key(
        min_id_by_side, join_keys, ["other_id"], 2, "position"
    ).selectExpr(
        group,
        "level",
        "block",
        "NOT tiled AS tiled",
        f"{side} AS other_side",
        "other_id",
    )
    return (
        lookup(
            interval_blocks,
            candidates,
            join_keys,
            how="inner",
            where=f"other_side <> {side}",
            spread_by=[id_column],
        )
        .groupBy(id_column)
        .agg(*aliased_columns(first_conflict="min(other_id)"))
    )
