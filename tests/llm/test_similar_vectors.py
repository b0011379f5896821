"""Test LSH links between embeddings against exact pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from parcelmart.llm.similar_vectors import (
    SKETCH_BITS,
    LshConfig,
    _hash_vectors,
    _filter_tile_by_sketch,
    vector_components,
)
from tests.llm.corpus import with_conflicting_columns
from tests.llm.graphs import component_labels
from tests.records import create_df, values


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    """Return loose clusters near the cosine threshold, a dense cluster with outliers, duplicates and singletons."""
    rng = np.random.default_rng(1)
    loose_clusters = np.repeat(rng.normal(size=(30, 32)), 10, axis=0) + rng.normal(
        scale=0.35, size=(300, 32)
    )
    dense_cluster = (
        rng.normal(size=32)
        + rng.normal(size=(250, 32)) * np.linspace(0.01, 0.3, 250)[:, None]
    )
    return rng.permutation(
        np.vstack(
            [
                loose_clusters,
                dense_cluster,
                loose_clusters[:40],
                loose_clusters[:5],
                rng.normal(size=(100, 32)),
            ]
        )
    ).astype("f")


def compute_exact_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def create_embeddings_df(spark, vectors: np.ndarray):
    return create_df(
        spark, "vec_id long, embedding array<float>", enumerate(vectors.tolist())
    )


@pytest.mark.parametrize(
    "hashing",
    [LshConfig(), LshConfig(bucket_rows=16, block_rows=60, tables_at_once=10)],
)
def test_links_match_similar_pairs_sharing_a_hash_code(spark, clustered, hashing):
    hashed = _hash_vectors(
        pa.array(clustered.tolist()), *hashing.shape(len(clustered)), hashing.seed
    )
    codes = np.array(hashed.field("codes").to_pylist())
    is_similar = compute_exact_adjacency(clustered)
    is_linked = is_similar & (codes[:, None] == codes).any(axis=2)
    assert is_linked.sum() / is_similar.sum() >= hashing.recall
    component_ids = component_labels(len(clustered), zip(*np.nonzero(is_linked)))
    expected = [
        (id, is_linked[id].sum(), component_id, id == component_id)
        for id, component_id in enumerate(component_ids)
    ]
    assert (
        values(vector_components(create_embeddings_df(spark, clustered), hashing))
        == expected
    )


def test_fewer_hash_tables_meet_target_recall_without_false_positives(spark, clustered):
    components_df = vector_components(
        create_embeddings_df(spark, clustered), LshConfig(recall=0.9, bucket_rows=1)
    )
    link_counts = np.array(values(components_df, "vec_id", "n_links"))[:, 1]
    exact_counts = compute_exact_adjacency(clustered).sum(axis=1)
    in_loose_clusters = exact_counts < 50
    assert (link_counts <= exact_counts).all()
    assert (
        0.9
        <= link_counts[in_loose_clusters].sum() / exact_counts[in_loose_clusters].sum()
        < 1
    )


@pytest.mark.usefixtures("as_at_scale")
def test_dense_clusters_with_different_dimensions_are_not_linked(spark):
    rng = np.random.default_rng(4)
    clusters = [
        rng.normal(size=dim) + rng.normal(scale=0.01, size=(40, dim)) for dim in (8, 16)
    ]
    rows = enumerate(vector.tolist() for pair in zip(*clusters) for vector in pair)
    components_df = vector_components(
        create_df(spark, "vec_id long, embedding array<double>", rows),
        LshConfig(block_rows=10),
    )
    assert values(components_df) == [(id, 39, id % 2, id < 2) for id in range(80)]


def compute_sketches(vectors: np.ndarray) -> pa.Array:
    return _hash_vectors(pa.array(vectors.tolist()), 32, 8, 0).field("sketch")


def test_sketch_distance_accepts_pairs_at_threshold_and_rejects_orthogonal_pairs():
    rng = np.random.default_rng(2)
    base_vectors, orthogonal_vectors = np.linalg.qr(
        rng.normal(size=(5_000, 64, 2))
    ).Q.transpose(2, 0, 1)

    def compute_hamming_distances(other_vectors: np.ndarray) -> np.ndarray:
        pairs = zip(
            compute_sketches(base_vectors).to_pylist(),
            compute_sketches(other_vectors).to_pylist(),
        )
        return np.array(
            [(int.from_bytes(a) ^ int.from_bytes(b)).bit_count() for a, b in pairs]
        )

    at_threshold = 0.9 * base_vectors + math.sqrt(1 - 0.9**2) * orthogonal_vectors
    assert (
        compute_hamming_distances(at_threshold).max()
        <= LshConfig().sketch_distance()
        < compute_hamming_distances(orthogonal_vectors).min()
    )
    assert [LshConfig(threshold=cosine).sketch_distance() for cosine in (1, -1)] == [
        0,
        SKETCH_BITS,
    ]


@pytest.mark.parametrize(("table", "seated"), [(0, [7, 200]), (1, []), (40, [])])
def test_sketch_filter_keeps_only_candidate_pairs_not_seen_in_earlier_tables(
    table, seated
):
    unrelated_vectors = np.random.default_rng(3).normal(size=(200, 768))
    constant_columns = {
        "place": table,
        "contest": "",
        "left_block": 0,
        "right_block": 0,
        "is_left": True,
        "is_right": True,
    }
    per_row_columns = {
        "id": range(201),
        "family": range(201),
        "sketch": compute_sketches(
            np.vstack([unrelated_vectors, 3 * unrelated_vectors[7]])
        ),
    }
    tile = pa.table(
        per_row_columns
        | {name: [value] * 201 for name, value in constant_columns.items()}
    )
    assert (
        _filter_tile_by_sketch(tile, 8, LshConfig().sketch_distance())["id"].to_pylist()
        == seated
    )


def test_handles_edge_case_vectors_and_threshold_boundary(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0, 0.0, 0.0]),
        (21, [9.0, 3.0, 3.0, 1.0]),
        (22, [9.0, -3.0, -3.0, -1.001]),
        (30, [1e300, 1e300]),
        (31, [3e-300, 3e-300]),
        (32, [-1.0, -1.0]),
        (40, [1.0] * 5_000),
        (41, [2.0] * 5_000),
        (41, [2.0] * 5_000),
        (None, [1.0] * 5_000),
    ]
    components_df = vector_components(
        with_conflicting_columns(
            create_df(spark, "vec_id long, embedding array<double>", rows)
        )
    )
    assert components_df.count() == 20
    assert values(
        components_df.where("n_links > 0 OR NOT kept"),
        "vec_id",
        "n_links",
        "component_id",
    ) == [
        (20, 1, 20),
        (21, 1, 20),
        (30, 1, 30),
        (31, 1, 30),
        (40, 1, 40),
        (41, 1, 40),
    ]
