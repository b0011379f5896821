"""Test best-fit packing against a brute-force reference, and packed sequences against the input documents."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmart.llm.packing import (
    PackingConfig,
    pack_best_fit,
    build_packed_sequences,
    pack_documents,
)
from tests.llm.corpus import with_conflicting_columns
from tests.records import create_df, values

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster string"
LABEL_STRATEGY = st.none() | st.integers(0, 5)


def brute_force_pack(pieces: list[tuple], capacity: int) -> list[tuple[int, int]]:
    bins, placements = [], []
    for size, source, cluster in pieces:
        labels = {
            label
            for label in (("source", source), ("cluster", cluster))
            if label[1] is not None
        }
        candidate_bins = [
            n
            for n, (used, bin_labels) in enumerate(bins)
            if used + size <= capacity and not bin_labels & labels
        ]
        bin_id = max(candidate_bins, key=lambda n: bins[n][0], default=len(bins))
        used, bin_labels = bins[bin_id] if candidate_bins else (0, set())
        bins[bin_id : bin_id + 1] = [(used + size, bin_labels | labels)]
        placements.append((bin_id, used))
    return placements


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 20), LABEL_STRATEGY, LABEL_STRATEGY),
        min_size=1,
        max_size=60,
    )
)
def test_best_fit_matches_brute_force(pieces):
    assert list(pack_best_fit(*zip(*pieces), 20)) == brute_force_pack(pieces, 20)


def test_packs_skewed_corpus_densely_without_token_loss_or_conflicts(spark):
    rng = random.Random(1)
    rows = [
        (
            id,
            rng.randint(1, 260),
            "hot" if id % 3 == 0 else str(rng.randrange(20)),
            str(max(id % 500 - 150, 0)),
        )
        for id in range(3_000)
    ]
    items_df = create_df(spark, ITEMS_SCHEMA, rows)
    config = PackingConfig(capacity=100, shard_pieces=1_000)
    placements_df = pack_documents(items_df, config)
    assert values(placements_df) == values(
        pack_documents(items_df.repartition(5), config)
    )
    pieces = placements_df.toPandas().sort_values(["bin_id", "bin_offset"])
    bins = pieces.groupby("bin_id")
    assert (bins.n_tokens.cumsum() - pieces.n_tokens == pieces.bin_offset).all()
    assert bins.n_tokens.sum().max() == 100 and bins.n_tokens.sum().mean() >= 97
    assert (
        not pieces.duplicated(["bin_id", "source"]).any()
        and not pieces.duplicated(["bin_id", "cluster"]).any()
    )
    assert len(pieces) == sum(-(-row[1] // 100) for row in rows)

    tokens_df = items_df.selectExpr(
        "doc_id", "sequence(doc_id * 1000, doc_id * 1000 + n_tokens - 1) AS token_ids"
    )
    sequences = build_packed_sequences(placements_df, tokens_df).collect()
    expected_tokens = [id * 1000 + n for id, length, *_ in rows for n in range(length)]
    assert sorted(id for row in sequences for id in row.token_ids) == expected_tokens
    for row in sequences:
        assert [id // 1000 for id in row.token_ids] == [
            d for d, n in zip(row.doc_ids, row.lengths) for _ in range(n)
        ]


def test_handles_null_duplicate_empty_and_oversized_items(spark):
    rows = [
        (1, None, "a", "x"),
        (2, 0, "a", "x"),
        (3, -5, "a", "x"),
        (None, 3, None, None),
        (5, 3, None, None),
        (4, 3, None, None),
        (4, 3, None, None),
        (6, 1_000_000, "a", "x"),
    ]
    placements_df = pack_documents(
        with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, rows)),
        PackingConfig(capacity=1_000),
    )
    assert values(
        placements_df.where("n_tokens < 1000"),
        "doc_id",
        "n_tokens",
        "bin_id",
        "bin_offset",
    ) == [
        (None, 3, 1_000, 0),
        (1, 0, None, None),
        (2, 0, None, None),
        (3, 0, None, None),
        (4, 3, 1_000, 3),
        (5, 3, 1_000, 6),
    ]
    assert values(placements_df.where("doc_id = 6"), "token_start") == list(
        range(0, 1_000_000, 1_000)
    )
