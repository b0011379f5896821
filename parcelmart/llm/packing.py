"""Pack documents into fixed-length training sequences, keeping similar documents in separate sequences.

Two chunks conflict if they have the same source or duplicate cluster, because packing them together would
teach a model to copy. Chunks are hash-partitioned into shards, so each shard reflects the corpus distribution
regardless of skew. Each shard is then packed with best-fit bin packing, in descending order of difficulty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import flatten

from parcelmart.functions.columns import aliased_columns
from parcelmart.llm.workers import prepare_workers
from parcelmart.storage.scratch import measured

_BIN_BITS = 24
_PLACEMENT_SCHEMA = "doc_id long, piece int, token_start long, n_tokens long, source string, cluster string"


@dataclass(frozen=True)
class PackingConfig:
    """`capacity` is the sequence length in tokens. Larger shards pack slightly tighter but take longer per chunk."""

    capacity: int = 2_048
    shard_pieces: int = 4_096


def pack_documents(
    items: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack items (`doc_id`, `n_tokens`, `source`, `cluster`); return a row per chunk with `bin_id` and `bin_offset`.

    Only documents that exceed the capacity are split, into full chunks and a remainder. `piece` is the chunk
    index, and `token_start` and `n_tokens` give its token range. No tokens are dropped.

    A null source or cluster never conflicts. An item with a null, zero or negative length is returned with zero
    tokens and a null bin. Rows are deduplicated on all four columns, a null id is treated like any other id,
    ties are broken by id, and other columns are ignored. The result does not depend on partitioning.
    """
    prepare_workers(items.sparkSession)
    capacity = config.capacity
    items = items.selectExpr(
        "CAST(doc_id AS LONG)",
        "greatest(CAST(n_tokens AS LONG), 0) AS length",
        "CAST(source AS STRING)",
        "CAST(cluster AS STRING)",
    )
    last_chunk_expr = f"CAST(greatest(length - 1, 0) DIV {capacity} AS INT)"
    items, metrics = measured(
        items.distinct(), pieces=f"coalesce(sum({last_chunk_expr} + 1), 0)"
    )
    num_shards = metrics["pieces"] // config.shard_pieces + 1
    chunks = items.selectExpr(
        "*", f"explode(sequence(0, {last_chunk_expr})) AS piece"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS token_start",
        f"least(length - piece * {capacity}L, {capacity}) AS n_tokens",
        "source",
        "cluster",
        f"pmod(xxhash64(doc_id, piece, length, source, cluster), {num_shards}) AS shard",
    )
    schema = f"bin_id long, bin_offset long, {_PLACEMENT_SCHEMA}"
    return chunks.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity), schema
    )


def build_packed_sequences(placements: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build each bin's `token_ids` from its documents in `tokens`, with the `doc_ids` and `lengths` of its chunks.

    `tokens` must have one row per `doc_id`. Sequences are not padded.
    """
    chunks = placements.where("bin_id IS NOT NULL").join(
        tokens.select("doc_id", "token_ids"), "doc_id"
    )
    slice_expr = "slice(token_ids, CAST(token_start + 1 AS INT), CAST(n_tokens AS INT))"
    bins = chunks.groupBy("bin_id").agg(
        *aliased_columns(
            pieces=f"sort_array(collect_list(struct(bin_offset, doc_id, n_tokens, {slice_expr} AS ids)))"
        )
    )
    return bins.select(
        "bin_id", flatten("pieces.ids"), "pieces.doc_id", "pieces.n_tokens"
    ).toDF("bin_id", "token_ids", "doc_ids", "lengths")


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Yield (bin id, offset) for each chunk in order, using the tightest conflict-free bin or opening a new one."""
    open_bins: list[tuple[int, int]] = []
    source_masks: list[int] = []
    cluster_masks: list[int] = []
    for size, source_bit, cluster_bit in zip(
        sizes, _assign_conflict_bits(sources), _assign_conflict_bits(clusters)
    ):
        for index in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            free_space, bin_id = open_bins[index]
            if not (
                source_masks[bin_id] & source_bit or cluster_masks[bin_id] & cluster_bit
            ):
                del open_bins[index]
                break
        else:
            free_space, bin_id = capacity, len(source_masks)
            source_masks.append(0)
            cluster_masks.append(0)
        source_masks[bin_id] |= source_bit
        cluster_masks[bin_id] |= cluster_bit
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
        yield bin_id, capacity - free_space


def _assign_conflict_bits(labels: Sequence[Hashable]) -> list[int]:
    """Return each label's bit in a bin's conflict bitmask. Null and unique labels cannot conflict, so they get 0."""
    repeated_labels = [
        label
        for label, count in Counter(labels).items()
        if count > 1 and label is not None
    ]
    bits = {label: 1 << index for index, label in enumerate(repeated_labels)}
    return [bits.get(label, 0) for label in labels]


def _compute_packing_difficulty(shard: pa.Table, capacity: int) -> np.ndarray:
    """Score each chunk as its fraction of a bin plus the fraction of the shard it conflicts with, or 0 if empty.

    Sorting by size alone would leave a large source's small chunks until last, when every open bin already has one.
    """
    sizes = shard["n_tokens"].to_numpy()
    conflicts = np.zeros(len(shard))
    for labels in (shard["source"].to_pylist(), shard["cluster"].to_pylist()):
        counts = Counter(labels)
        conflicts += [0 if label is None else counts[label] - 1 for label in labels]
    return np.where(sizes > 0, sizes / capacity + conflicts / len(shard), 0)


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    sort_keys = [
        (name, "ascending") for name in ("ease", "doc_id", "piece", "source", "cluster")
    ]
    chunks = shard.append_column(
        "ease", pa.array(-_compute_packing_difficulty(shard, capacity))
    )
    chunks = chunks.sort_by(sort_keys, null_placement="at_start").drop_columns(
        ["shard", "ease"]
    )
    sizes = [size for size in chunks["n_tokens"].to_pylist() if size]
    placements = np.zeros((len(chunks), 2), np.int64)
    for row, placement in enumerate(
        pack_best_fit(
            sizes, chunks["source"].to_pylist(), chunks["cluster"].to_pylist(), capacity
        )
    ):
        placements[row] = placement
    is_empty = np.arange(len(chunks)) >= len(sizes)
    first_bin_id = shard["shard"][0].as_py() << _BIN_BITS
    chunks = chunks.add_column(
        0, "bin_offset", pa.array(placements[:, 1], mask=is_empty)
    )
    return chunks.add_column(
        0, "bin_id", pa.array(first_bin_id + placements[:, 0], mask=is_empty)
    )
