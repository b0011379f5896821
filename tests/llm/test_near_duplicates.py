"""Test BagMinHash against exact weighted Jaccard similarity, and clustering against a brute-force baseline."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from parcelmart.llm.bag_minhash import ShingleBag, build_shingle_bag, compute_signatures
from parcelmart.llm.components import connected_components
from parcelmart.llm.near_duplicates import (
    SimilarityConfig,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from parcelmart.llm.tiles import assign_tiles
from tests.llm.corpus import (
    documents,
    apply_edits,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.llm.graphs import component_labels
from tests.records import create_df, values


def shingles(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def brute_force_clusters(texts: list[str]) -> list[int]:
    bags = list(enumerate(map(shingles, texts)))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(bags, 2)
        if (a & b).total() / (a | b).total() >= 0.8
    ]
    return component_labels(len(texts), edges)


def make_weighted_bag(*counts: int) -> ShingleBag:
    nonzero_indices = np.flatnonzero(counts)
    return ShingleBag(
        nonzero_indices.astype(np.uint64) * np.uint64(0x1234567890ABCDEF),
        np.array(counts)[nonzero_indices],
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ((1,), (2,)),
        ((5,), (7,)),
        ((1, 1, 1, 0), (0, 1, 1, 1)),
        ((100_000, 3), (70_001, 9_000)),
        ((1, 2, 3) * 300, (3, 2, 0) * 300),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(first, second):
    a, b = compute_signatures(
        [make_weighted_bag(*first), make_weighted_bag(*second)], 20_000
    )
    similarity = sum(map(min, first, second)) / sum(map(max, first, second))
    assert (a == b).mean() == pytest.approx(similarity, abs=0.015)


def test_signatures_are_independent_of_batching():
    bags = [
        build_shingle_bag(text, 5)
        for text in ("one", "", generate_text(3_000, 1), "la " * 500)
    ]
    assert np.array_equal(
        compute_signatures(bags, 64),
        np.vstack([compute_signatures([bag], 64) for bag in bags]),
    )


@pytest.mark.parametrize("at_scale", [False, True])
def test_clusters_match_brute_force(spark, request, at_scale):
    if at_scale:
        request.getfixturevalue("as_at_scale")
    edit_chain = [generate_text(150, 2)]
    for step in range(25):
        edit_chain.append(apply_edits(edit_chain[-1], 3, step))
    texts = [
        *edit_chain,
        *(apply_edits(generate_text(120, 1), seed % 6, seed) for seed in range(90)),
        *(
            f"{generate_text(seed % 25, seed)} {generate_text(80, 3)}"
            for seed in range(100, 160)
        ),
        *(generate_text(60, seed) for seed in range(200, 220)),
        *("again and " * repeats for repeats in (10, 12, 30, 31, 100)),
    ]
    random.Random(1).shuffle(texts)
    config = SimilarityConfig(block_shingles=3_000) if at_scale else SimilarityConfig()
    clusters = cluster_near_duplicates(documents(spark, enumerate(texts)), config)
    assert values(clusters) == [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(brute_force_clusters(texts))
    ]


def test_clustering_handles_edge_case_rows_and_threshold_boundary(spark):
    tokens = words(104, 4)
    long_text = generate_text(200_000, 5)
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:84])),
        (3, " ".join(tokens[-83:])),
        (4, None),
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "Two words"),
        (9, " two\tWORDS\n"),
        (10, "words two"),
        (11, long_text),
        (12, apply_edits(long_text, 50, 1)),
        (13, long_text[: len(long_text) // 2]),
        (14, "said twice"),
        (14, "said twice"),
        (15, "words two"),
        (15, "said twice"),
        (None, "Two words"),
        (-(2**63), "first of all"),
        (2**63 - 1, "first of all"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    duplicates = values(
        cluster_near_duplicates(docs).where("NOT kept"), "doc_id", "class_id"
    )
    assert duplicates == [
        (2, 1),
        (9, 8),
        (12, 11),
        (14, 10),
        (15, 10),
        (2**63 - 1, -(2**63)),
    ]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (2, "a b"),
                (1, "A b"),
                (1, "A b"),
                (3, None),
                (None, "a b"),
                (None, "a b"),
            ],
        )
    )
    docs = docs.selectExpr("*", "map('cannot', 'be ordered') AS tags")
    deduplicated = remove_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated, "doc_id", "text") == [
        (None, "a b"),
        (None, "a b"),
        (1, "A b"),
        (3, None),
    ]


def test_each_candidate_pair_is_in_exactly_one_bounded_tile(spark):
    ids_by_role = {"both": range(40), "left": range(40, 43), "right": range(43, 90)}
    members = [
        (member_id, "all" if role == "both" else "sides", role, 1)
        for role, ids in ids_by_role.items()
        for member_id in ids
    ]
    assignments = assign_tiles(
        create_df(spark, "id long, contest string, role string, weight int", members), 5
    ).toPandas()
    pair_counts = Counter()
    for _, tile in assignments.groupby(["contest", "left_block", "right_block"]):
        assert len(tile) <= 25
        pair_counts.update(
            {
                frozenset((a, b))
                for a in tile.id[tile.is_left]
                for b in tile.id[tile.is_right]
                if a != b
            }
        )
    expected_pairs = [
        *combinations(ids_by_role["both"], 2),
        *((a, b) for a in ids_by_role["left"] for b in ids_by_role["right"]),
    ]
    assert pair_counts == Counter(map(frozenset, expected_pairs))


@pytest.mark.usefixtures("as_at_scale")
def test_connected_components_across_partitions(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(900), 900)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[300:600]),
    ]
    edges += [(node, rng.choice(nodes[600:])) for node in nodes[600:]]
    rng.shuffle(edges)
    components = connected_components(
        create_df(spark, "a long, b long", edges).repartition(8)
    )
    assert values(components) == list(enumerate(component_labels(900, edges)))
