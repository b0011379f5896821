"""Partition the pairwise comparisons in a group of any size into task-sized tiles, without materializing the pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData

from parcelmart.functions.columns import aliased_columns
from parcelmart.operators.lookup import lookup
from parcelmart.storage.scratch import materialized


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each row (`id`, `contest`, `role`, `weight` and any other columns) to the tiles that need it.

    Within a comparison group (`contest`), either every 'left' row is compared with every 'right' row, or all
    rows have the role 'both' and are compared pairwise. Each side is hash-partitioned into blocks of about
    `block_weight`, and a tile holds one block from each side, so every pair is compared in exactly one tile.
    `is_left` and `is_right` give a row's side in the tile; both are true when a block is compared with itself.
    """
    count_template = "CAST(ceil(sum(weight) FILTER (WHERE role <> '{}') / {}) AS INT)"
    block_counts = members.groupBy("contest").agg(
        *aliased_columns(
            left_blocks=count_template.format("right", block_weight),
            right_blocks=count_template.format("left", block_weight),
        )
    )
    large_groups = materialized(
        block_counts.where("left_blocks > 1 OR right_blocks > 1")
    )
    replicated = lookup(
        members, large_groups, ["contest"], spread_by=["id"]
    ).selectExpr(
        "* EXCEPT (left_blocks, right_blocks)",
        "pmod(hash(id), greatest(if(role = 'left', left_blocks, right_blocks), 1)) AS own",
        "explode(sequence(0, greatest(if(role = 'left', right_blocks, left_blocks), 1) - 1)) AS other",
    )
    is_left = "role = 'left' OR role = 'both' AND own <= other"
    return replicated.selectExpr(
        "* EXCEPT (role, weight, own, other)",
        f"if({is_left}, own, other) AS left_block",
        f"if({is_left}, other, own) AS right_block",
        f"{is_left} AS is_left",
        "role = 'right' OR role = 'both' AND own >= other AS is_right",
    )


def group_by_tile(tiled: DataFrame) -> GroupedData:
    return tiled.groupBy("contest", "left_block", "right_block")
