"""Cluster near-duplicate embeddings with random-hyperplane LSH (Charikar, 2002) and exact cosine verification."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.llm.components import connected_components, find_local_components
from parcelmart.llm.tiles import group_by_tile, assign_tiles
from parcelmart.llm.workers import list_array, batch_udf
from parcelmart.operators.dedup import semi_join_keys
from parcelmart.operators.lookup import lookup
from parcelmart.storage.scratch import materialized, measured

# Vectors of different dimensions never share a bucket.
_BUCKET_KEY = "concat_ws(' ', dimensions, place, code)"
_ROUNDING_MARGIN = 1e-9

# A sketch holds a vector's leading sign bits, so it also contains the hash codes for the first tables.
SKETCH_BITS = 256
# Share of the false-negative budget (1 - recall) given to the sketch filter. The hash tables get the rest.
_SKETCH_MISS_RATE = 0.01
_TILE_ASSIGNMENT_COLUMNS = (
    "id",
    "place",
    "contest",
    "left_block",
    "right_block",
    "is_left",
    "is_right",
)


@dataclass(frozen=True)
class LshConfig:
    """Cosine similarity threshold and LSH search parameters.

    `recall` is the probability of finding a pair exactly at the threshold, regardless of dataset size; more
    similar pairs have higher recall. Hash codes are sized to keep the average bucket at `bucket_rows` rows.
    `block_rows` limits tile size and `tables_at_once` limits shuffle size; neither affects the result.
    """

    threshold: float = 0.9
    recall: float = 0.9999
    bucket_rows: int = 256
    block_rows: int = 768
    tables_at_once: int = 32
    seed: int = 0

    def shape(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and the number of hyperplanes per table."""
        bits = max(4, math.ceil(math.log2(max(num_vectors, 1) / self.bucket_rows)))
        p_collision = (1 - self._sign_flip) ** bits
        miss_rate = (1 - self.recall) * (1 - _SKETCH_MISS_RATE)
        return (
            math.ceil(math.log(miss_rate) / math.log1p(-p_collision))
            if p_collision < 1
            else 1
        ), bits

    def sketch_distance(self) -> int:
        """Return the maximum Hamming distance between a candidate pair's sketches, as a binomial quantile."""
        p_flip = self._sign_flip
        miss_rate = (1 - self.recall) * _SKETCH_MISS_RATE
        distances = range(SKETCH_BITS, 0, -1)
        probabilities = (
            math.comb(SKETCH_BITS, k) * p_flip**k * (1 - p_flip) ** (SKETCH_BITS - k)
            for k in distances
        )
        return sum(p_tail > miss_rate for p_tail in accumulate(probabilities))

    @property
    def _sign_flip(self) -> float:
        """Probability that a random hyperplane separates a pair at the threshold."""
        return math.acos(self.threshold) / math.pi


def vector_components(
    vectors: DataFrame,
    config: LshConfig = LshConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per integer id with `n_links`, `component_id` (the minimum id in its component) and `kept`.

    Two vectors are linked if they collide in at least one hash table, their sketches are close, and their
    double-precision cosine similarity meets the threshold. Only the sketch (32 bytes at any dimension) is
    shuffled for every table; full vectors are joined in for candidates only. Identical vectors are searched once.
    Buckets are compared tile by tile, and each tile emits only counts and a spanning forest, never the pairs.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of
    different dimensions are never linked. Duplicate ids resolve to the minimum vector. Rows with a null id
    are dropped, and other columns are ignored.
    """
    df = vectors.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    df, num_vectors = _deduplicate_by_id(df.where("id IS NOT NULL"))
    num_tables, bits = config.shape(num_vectors)
    hash_udf = batch_udf(
        df.sparkSession,
        lambda batch: _hash_vectors(batch, num_tables, bits, config.seed),
        "digest binary, sketch binary, codes array<long>",
    )
    hashed = df.select("*", hash_udf("vector").alias("coded"))
    hashed = materialized(
        hashed.selectExpr("id", "vector", "size(vector) AS dimensions", "coded.*")
    )
    valid = hashed.where("digest IS NOT NULL")
    shared_aggs = {
        name: f"any_value({name})" for name in ("dimensions", "sketch", "codes")
    }
    signatures = materialized(
        valid.groupBy("digest").agg(
            *aliased_columns(id="min(id)", copies="count(*)", **shared_aggs)
        )
    )
    valid_vectors = valid.select("id", "vector")
    signatures = _assign_near_duplicate_groups(signatures, valid_vectors, config)
    candidates = union_all(
        _find_candidates(signatures, start, bits, config)
        for start in range(0, num_tables, config.tables_at_once)
    )
    verified = _verify_candidates(signatures, valid_vectors, candidates, config)
    edges = (
        verified.select("root", "id")
        .union(signatures.select("family", "id"))
        .toDF("a", "b")
        .where("a <> b")
    )
    group_sizes = signatures.groupBy("family").agg(
        *aliased_columns(relatives="sum(copies) - 1")
    )
    components = (
        lookup(
            signatures.select("id", "digest", "family"),
            group_sizes,
            ["family"],
            spread_by=["id"],
        )
        .join(
            verified.groupBy("id").agg(*aliased_columns(partners="sum(partners)")),
            "id",
            "left",
        )
        .join(connected_components(edges).toDF("id", "component"), "id", "left")
        .selectExpr(
            "digest",
            "relatives + coalesce(partners, 0) AS links",
            "coalesce(component, id) AS component",
        )
    )
    labeled = lookup(
        hashed.select("id", "digest"), components, ["digest"], spread_by=["id"]
    )
    result = labeled.selectExpr(
        "id",
        "coalesce(links, 0)",
        "coalesce(component, id)",
        "coalesce(component, id) = id",
    )
    return result.toDF(id_column, "n_links", "component_id", "kept")


def _deduplicate_by_id(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the minimum vector per id and the id count. Counting first avoids shuffling vectors if ids are unique."""
    num_rows, num_ids = df.selectExpr("count(id)", "count(DISTINCT id)").first()
    return (
        df
        if num_rows == num_ids
        else df.groupBy("id").agg(F.min("vector").alias("vector"))
    ), num_ids


def _assign_near_duplicate_groups(
    signatures: DataFrame, vectors: DataFrame, config: LshConfig
) -> DataFrame:
    """Group the near-duplicates in hot buckets so that comparisons within a group can be skipped.

    The centre of a hot bucket is its member with the largest total size of hot buckets. A vector joins the group
    (`family`) of its top-ranked centre if their angle is at most half the threshold angle, so any two members
    are linked by the triangle inequality. `centres` maps each table to the centre of the vector's hot bucket.
    """
    entries = signatures.selectExpr("*", "posexplode(codes) AS (place, code)")
    entries = entries.selectExpr("id", "place", f"{_BUCKET_KEY} AS bucket")
    hot_buckets, metrics = measured(
        entries.groupBy("bucket").count().where(col("count") > config.block_rows)
    )
    if not metrics["rows"]:
        return signatures.selectExpr(
            "*", "id AS family", "CAST(NULL AS map<int, long>) AS centres"
        )
    entries = materialized(
        lookup(entries, hot_buckets, ["bucket"], spread_by=["id"], how="inner")
    )
    ranked = entries.selectExpr(
        "bucket",
        "struct(sum(count) OVER (PARTITION BY id) AS centrality, id) AS member",
    )
    centres = materialized(
        ranked.groupBy("bucket").agg(*aliased_columns(centre="max(member)"))
    )
    hubs = lookup(entries, centres, ["bucket"], spread_by=["id"]).groupBy("id")
    hubs = hubs.agg(
        *aliased_columns(
            hub="max(centre).id",
            centres="map_from_entries(collect_list(struct(place, centre.id)))",
        )
    )
    hubs = materialized(hubs)

    hub_vectors = semi_join_keys(vectors.toDF("hub", "hub_vector"), hubs.select("hub"))
    hub_pairs = lookup(
        vectors.join(hubs, "id"),
        materialized(hub_vectors),
        ["hub"],
        spread_by=["id"],
        census=hubs,
    )
    cosine_udf = batch_udf(
        signatures.sparkSession, _rowwise_cosine_similarity, "double"
    )
    is_near = (
        cosine_udf("vector", "hub_vector")
        >= math.cos(math.acos(config.threshold) / 2) + _ROUNDING_MARGIN
    )
    groups = hub_pairs.select(
        "id", "centres", when(is_near, col("hub")).alias("family")
    )
    return materialized(
        signatures.join(groups, "id", "left").withColumn(
            "family", coalesce("family", "id")
        )
    )


def _find_candidates(
    signatures: DataFrame, first_table: int, bits: int, config: LshConfig
) -> DataFrame:
    """For one batch of hash tables, return the tile assignments of vectors that pass the sketch filter.

    In a hot bucket, the centre's group is compared only with the remaining vectors, which are also compared pairwise.
    """
    roles_expr = """CASE WHEN centres[place] = family THEN array('left')
                    WHEN centres[place] IS NOT NULL THEN array('right', 'both')
                    ELSE array('both') END"""
    entries = (
        signatures.selectExpr("*", "posexplode(codes) AS (place, code)")
        .where(f"place - {first_table} BETWEEN 0 AND {config.tables_at_once - 1}")
        .selectExpr("*", f"explode({roles_expr}) AS role")
        .selectExpr(
            "id",
            "family",
            "sketch",
            "place",
            "role",
            f"concat({_BUCKET_KEY}, if(role = 'both', '', ' centre')) AS contest",
            "1 AS weight",
        )
    )
    tiled = assign_tiles(entries, config.block_rows)
    max_distance = config.sketch_distance()
    candidates = group_by_tile(tiled).applyInArrow(
        lambda tile: _filter_tile_by_sketch(tile, bits, max_distance),
        tiled.select(*_TILE_ASSIGNMENT_COLUMNS).schema,
    )
    return materialized(candidates)


def _filter_tile_by_sketch(tile: pa.Table, bits: int, max_distance: int) -> pa.Table:
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    left, right = _side_indices(tile)
    hamming_distances = sum(
        np.bitwise_count(word[left, None] ^ word[right]).astype(np.uint16)
        for word in sketches.T
    )
    earlier_bits = min(tile["place"][0].as_py(), SKETCH_BITS // bits) * bits
    earlier_codes = _pack_sign_bits(
        np.unpackbits(sketches.view(np.uint8), axis=1)[:, :earlier_bits], bits
    )
    a, b = _new_pairs(
        hamming_distances <= max_distance,
        left,
        right,
        (tile["family"].to_numpy(), *earlier_codes.T),
    )
    return tile.select(_TILE_ASSIGNMENT_COLUMNS).take(np.union1d(a, b))


def _verify_candidates(
    signatures: DataFrame, vectors: DataFrame, candidates: DataFrame, config: LshConfig
) -> DataFrame:
    """Per tile, return each id's neighbor count by exact cosine similarity (`partners`) and spanning tree `root`."""
    candidate_vectors = (
        signatures.select("id", "family", "copies", "codes")
        .join(candidates, "id")
        .join(vectors, "id")
    )
    tiles = group_by_tile(
        candidate_vectors.selectExpr(
            "* EXCEPT (codes)", "slice(codes, 1, place) AS earlier_codes"
        )
    )
    return materialized(
        tiles.applyInArrow(
            lambda tile: _count_tile_neighbors(tile, config.threshold),
            "id long, partners long, root long",
        )
    )


def _count_tile_neighbors(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("id")
    vectors, (left, right) = _to_matrix(tile["vector"]), _side_indices(tile)
    is_similar = _cosine_similarity_matrix(vectors[left], vectors[right]) >= threshold
    a, b = _new_pairs(
        is_similar,
        left,
        right,
        (tile["family"].to_numpy(), *_to_matrix(tile["earlier_codes"]).T),
    )
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    neighbor_counts = np.zeros(len(tile), np.int64)
    np.add.at(neighbor_counts, a, copies[b])
    np.add.at(neighbor_counts, b, copies[a])
    nodes, roots = find_local_components(a, b)
    return pa.table(
        {"id": ids[nodes], "partners": neighbor_counts[nodes], "root": ids[roots]}
    )


def _side_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.flatnonzero(tile["is_left"].to_numpy()), np.flatnonzero(
        tile["is_right"].to_numpy()
    )


def _new_pairs(
    is_similar: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    exclusion_labels: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar pairs that differ in every array of `exclusion_labels`.

    This counts each pair once: in its near-duplicate group, or else in the first hash table where it collides.
    """
    left_positions, right_positions = np.nonzero(
        np.triu(is_similar, 1) if np.array_equal(left, right) else is_similar
    )
    a = left[left_positions]
    b = right[right_positions]
    for labels in exclusion_labels:
        labels_differ = labels[a] != labels[b]
        a, b = a[labels_differ], b[labels_differ]
    return a, b


def _hash_vectors(
    vectors: pa.ListArray, num_tables: int, bits: int, seed: int
) -> pa.StructArray:
    """Compute the digest, sketch and per-table hash codes of each finite, nonzero vector."""
    digests = np.full(len(vectors), None)
    codes = np.zeros((len(vectors), num_tables), np.int64)
    sketches = np.zeros((len(vectors), SKETCH_BITS // 8), np.uint8)
    for rows in _group_indices_by_length(vectors):
        matrix = _to_matrix(vectors.take(rows))
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        rows, matrix = rows[is_valid], _rescale(matrix[is_valid])
        signs = (
            matrix
            @ _random_hyperplanes(
                matrix.shape[1], max(num_tables * bits, SKETCH_BITS), seed
            )
            > 0
        )
        codes[rows] = _pack_sign_bits(signs[:, : num_tables * bits], bits)
        sketches[rows] = np.packbits(signs[:, :SKETCH_BITS], axis=1)
        digests[rows] = np.array(
            [xxhash.xxh3_128_digest(vector.tobytes()) for vector in matrix], object
        )
    fields = {
        "digest": pa.array(digests, pa.binary()),
        "sketch": pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
        "codes": list_array(codes.ravel(), np.full(len(codes), num_tables)),
    }
    return pa.record_batch(fields).to_struct_array()


def _pack_sign_bits(signs: np.ndarray, bits: int) -> np.ndarray:
    """Pack each group of `bits` consecutive sign bits in a row into an integer."""
    return signs.reshape(len(signs), signs.shape[1] // bits, bits) @ (
        1 << np.arange(bits)
    )


@lru_cache(maxsize=4)
def _random_hyperplanes(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, count))


def _group_indices_by_length(vectors: pa.ListArray) -> Iterator[np.ndarray]:
    """Group row indices by vector length, skipping null and empty vectors."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    return (
        np.flatnonzero(lengths == length) for length in np.unique(lengths[lengths > 0])
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix. Null elements become NaN."""
    return (
        pc.list_flatten(lists)
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), len(lists[0]))
    )


def _cosine_similarity_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = _rescale(left), _rescale(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _rowwise_cosine_similarity(left: pa.ListArray, right: pa.ListArray) -> pa.Array:
    """Compute the cosine similarity of each row's two vectors, which must have the same length."""
    similarities = np.zeros(len(left))
    for rows in _group_indices_by_length(left):
        a, b = (_rescale(_to_matrix(side.take(rows))) for side in (left, right))
        similarities[rows] = np.vecdot(a, b) / (
            np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        )
    return pa.array(similarities)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which is exact and avoids overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
