"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by, struct

from parcelmart.functions.columns import aliased_columns
from parcelmart.llm.bag_minhash import (
    compute_band_hashes,
    positions_within_runs,
    build_shingle_bag,
    compute_signatures,
)
from parcelmart.llm.components import connected_components
from parcelmart.llm.tiles import group_by_tile, assign_tiles
from parcelmart.llm.workers import list_array, batch_udf, text_or_empty
from parcelmart.operators.lookup import KEY_COUNT_COLUMN, lookup
from parcelmart.storage.scratch import materialized

# Fixed per-document cost in a tile, added to its shingle count. Comparisons are quadratic in a tile's row count,
# so a block of short texts must not hold many more rows than a block of long texts.
_ROW_WEIGHT = 1_500


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) settings.

    A pair with similarity s shares no band with probability (1 - s ** band_rows) ** bands: 3 in a million
    at 0.8. `block_shingles` limits the work per tile and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 250_000


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per integer id, with its cluster's smallest id as `class_id` and `kept` true only for that id.

    Two texts are connected by an edge if their BagMinHash signatures match in a band and the exact similarity
    of their shingle multisets meets the threshold. LSH buckets are neither capped nor expanded into pairs:

    1. Texts with identical multisets are connected to the one with the smallest id, which represents them from here.
    2. Each text is compared with its hub, the most central text in its buckets. This resolves a cluster of
       near duplicates with one comparison per member.
    3. Texts that share a bucket, but are not both connected to the same hub, are compared in tiles.

    A text that is null or has no words never matches. Rows with the same id are treated as one document, which
    can match through any of their texts. Rows with a null id are dropped, and other columns are ignored.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    texts = texts.where("id IS NOT NULL")
    signature_udf = batch_udf(
        docs.sparkSession,
        lambda batch: _compute_signature_batch(batch, config),
        "digest binary, size long, buckets array<long>",
    )
    signatures = materialized(
        texts.select("id", signature_udf("text").alias("signed")).select(
            "id", "signed.*"
        )
    )
    representatives, exact_edges = _collapse_exact_duplicates(
        signatures.where("size > 0")
    )
    # The candidate set grows with the corpus, and a shuffle hash join avoids sorting the texts.
    candidates = materialized(
        texts.join(_assign_hubs(representatives).hint("shuffle_hash"), "id").distinct()
    )
    hub_edges = _verify_candidates(
        _plan_hub_comparisons(candidates), candidates, config
    )
    cross_group_edges = _verify_candidates(
        _plan_cross_group_comparisons(candidates, hub_edges), candidates, config
    )

    components = connected_components(
        exact_edges.union(hub_edges).union(cross_group_edges)
    ).toDF("id", "component")
    class_id = coalesce("component", "id")
    clustered = signatures.select("id").distinct().join(components, "id", "left")
    return clustered.select("id", class_id, class_id == col("id")).toDF(
        id_column, "class_id", "kept"
    )


def remove_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document with the smallest id in each cluster, with all its columns.

    Rows with the same id are deduplicated to one whose text sorts first. Rows with a null id cannot be
    identified, so all are kept.
    """
    kept_ids = (
        cluster_near_duplicates(docs, config, id_column, text_column)
        .where("kept")
        .select(id_column)
        .toDF("id")
    )
    rows = docs.select(
        col(id_column).cast("long").alias("id"), struct("*").alias("row")
    )
    by_id = rows.join(kept_ids.hint("merge"), "id", "left_semi").groupBy("id")
    deduplicated = by_id.agg(
        min_by("row", struct(col("row")[text_column])).alias("row")
    )
    return deduplicated.select("row.*").union(docs.where(col(id_column).isNull()))


def _compute_signature_batch(
    texts: pa.Array, config: SimilarityConfig
) -> pa.StructArray:
    bags = [build_shingle_bag(text, config.shingle_words) for text in texts.to_pylist()]
    buckets = compute_band_hashes(
        compute_signatures(bags, config.bands * config.band_rows), config.bands
    )
    fields = {
        "digest": pa.array(
            [
                xxhash.xxh3_128_digest(bag.shingles.tobytes() + bag.counts.tobytes())
                for bag in bags
            ]
        ),
        "size": pa.array([bag.counts.sum() for bag in bags], pa.int64()),
        "buckets": list_array(buckets.ravel(), np.full(len(bags), config.bands)),
    }
    return pa.record_batch(fields).to_struct_array()


def _collapse_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the document with the smallest id for each shingle multiset, and the edges to its duplicates."""
    representatives = materialized(
        signatures.groupBy("digest").agg(
            *aliased_columns(
                id="min(id)",
                copied="count(*) > 1",
                size="any_value(size)",
                buckets="any_value(buckets)",
            )
        )
    )
    duplicate_groups = representatives.where("copied").selectExpr("digest", "id AS a")
    doc_digests = signatures.selectExpr("digest", "id AS b")
    edges = lookup(
        doc_digests,
        duplicate_groups,
        ["digest"],
        spread_by=["b"],
        how="inner",
        where="a <> b",
    )
    return representatives, edges.select("a", "b")


def _assign_hubs(representatives: DataFrame) -> DataFrame:
    """Return the documents that share LSH buckets, with those `buckets`, their tile `weight` and their `hub`.

    Centrality is the total size of a text's shared buckets, which favours the original among near duplicates.
    """
    entries = representatives.selectExpr(
        "id", f"size + {_ROW_WEIGHT} AS weight", "explode(buckets) AS bucket"
    )
    shared_buckets = materialized(entries.groupBy("bucket").count().where("count > 1"))
    agg_columns = aliased_columns(weight="max(weight)", buckets="collect_set(bucket)")
    key_counts = shared_buckets.toDF("bucket", KEY_COUNT_COLUMN)
    candidates = lookup(
        entries,
        shared_buckets,
        ["bucket"],
        spread_by=["id"],
        how="inner",
        census=key_counts,
    )
    candidates = materialized(
        candidates.groupBy("id").agg(
            *agg_columns, *aliased_columns(centrality="sum(count)")
        )
    )
    entries = candidates.selectExpr(
        "id", "weight", "centrality", "explode(buckets) AS bucket"
    )
    bucket_hubs = entries.groupBy("bucket").agg(
        *aliased_columns(centre="max(struct(centrality, id))")
    )
    with_hubs = lookup(entries, bucket_hubs, ["bucket"], spread_by=["id"], how="inner")
    return with_hubs.groupBy("id").agg(
        *agg_columns, *aliased_columns(hub="max(centre).id")
    )


def _plan_hub_comparisons(candidates: DataFrame) -> DataFrame:
    members = candidates.where("id <> hub").selectExpr(
        "id", "hub AS contest", "'right' AS role", "weight"
    )
    hubs = members.selectExpr(
        "contest AS id", "contest", "'left' AS role", "1L AS weight"
    ).distinct()
    return members.union(hubs).selectExpr("*", "id AS family")


def _plan_cross_group_comparisons(
    candidates: DataFrame, hub_edges: DataFrame
) -> DataFrame:
    """Plan the comparisons that the hub pass left unresolved.

    Each hub's documents form two groups (`side`): those that matched the hub and those that did not (`stray`).
    Any two groups that share a bucket get one comparison task (`contest`) over their documents in shared buckets.
    Unmatched documents that share a bucket are also compared within their own group.
    """
    with_groups = candidates.join(
        hub_edges.selectExpr("b AS id", "a AS linked_to"), "id", "left"
    ).selectExpr(
        "id",
        "weight",
        "coalesce(linked_to, id) AS family",
        "struct(hub, coalesce(linked_to, id) <> hub AS stray) AS side",
        "buckets",
    )
    entries = materialized(with_groups).selectExpr(
        "* EXCEPT (buckets)", "explode(buckets) AS bucket"
    )
    group_counts = entries.groupBy("bucket", col("side").alias("other")).count()
    collisions = lookup(
        entries,
        group_counts,
        ["bucket"],
        spread_by=["id"],
        how="inner",
        where="side <> other OR side.stray AND count > 1",
    )
    comparisons = collisions.selectExpr(
        "id",
        "CAST(sort_array(array(side, other)) AS STRING) AS contest",
        "CASE WHEN side < other THEN 'left' WHEN side > other THEN 'right' ELSE 'both' END AS role",
        "weight",
        "family",
    )
    return materialized(comparisons.distinct())


def _verify_candidates(
    comparisons: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (left id `a`, right id `b`) that connect all similar texts within each comparison task."""
    tile_assignments = assign_tiles(comparisons, config.block_shingles)
    with_texts = candidates.select("id", "buckets", "text").join(
        tile_assignments.hint("shuffle_hash"), "id"
    )
    return materialized(
        group_by_tile(with_texts).applyInArrow(
            lambda tile: _build_spanning_forest(tile, config), "a long, b long"
        )
    )


def _build_spanning_forest(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Build a spanning forest of a tile's similarity graph, skipping pairs that are already connected."""
    shingles = _HashSetIndex(
        [
            build_shingle_bag(text, config.shingle_words).as_set()
            for text in tile["text"].to_pylist()
        ]
    )
    buckets = _HashSetIndex(tile["buckets"].to_numpy())
    ids, components, is_pending = (
        tile[name].to_numpy().copy() for name in ("id", "family", "is_right")
    )
    left, right = [], []
    for row in np.flatnonzero(tile["is_left"].to_numpy()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (components != components[row]))
        candidates = candidates[buckets.overlaps(row, candidates) > 0]
        overlap = shingles.overlaps(row, candidates)
        matches = candidates[
            overlap / (shingles.sizes[row] + shingles.sizes[candidates] - overlap)
            >= config.threshold
        ]
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[row]
            left += [row] * len(first_indices)
            right += matches[first_indices].tolist()
    return pa.table({"a": ids[left], "b": ids[right]})


class _HashSetIndex:
    """Index of non-empty hash sets for fast one-to-many intersection counts."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(members) for members in sets])
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._members, unique_hashes = pd.factorize(np.concatenate(sets))
        self._marked = np.zeros(len(unique_hashes), bool)

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        query_members = self._members[self._starts[row] :][: self.sizes[row]]
        sizes = self.sizes[candidates]
        self._marked[query_members] = True
        is_shared = self._marked[
            self._members[
                np.repeat(self._starts[candidates], sizes)
                + positions_within_runs(sizes)
            ]
        ]
        self._marked[query_members] = False
        return np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
