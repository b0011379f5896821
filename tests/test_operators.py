"""Tests that compare the generic operators with brute-force implementations on skewed data."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from itertools import accumulate, product

import pytest
from pyspark.sql import DataFrame

from parcelmart.operators.dedup import first_per_key, top_per_key
from parcelmart.operators.graphs import connected_components, shortest_paths
from parcelmart.operators.intervals import conflicts, covered_seconds
from parcelmart.operators.lookup import KEY_COUNT_COLUMN, lookup, prune_history
from parcelmart.operators.median import exact_medians
from parcelmart.operators.numbering import number_rows, with_unique_ids
from parcelmart.operators.running import running_totals
from tests.comparison import assert_same_rows
from tests.records import create_df, values


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = values(
        df.selectExpr("spark_partition_id() AS part").groupBy("part").count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_first_per_key_keeps_whole_rows_and_treats_null_as_a_key(spark):
    df = create_df(
        spark,
        "key string, rank int, text string",
        [("a", 2, "x"), ("a", 1, None), (None, 3, "y")] * 2,
    )
    assert values(first_per_key(df, ["key"], ["rank"])) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]


def test_top_per_key_returns_ranked_top_n_rows(spark):
    df = spark.range(10).selectExpr("id % 2 AS key", "id")
    assert values(top_per_key(df, ["key"], ["id DESC"], 2, "place")) == [
        (0, 6, 2),
        (0, 8, 1),
        (1, 7, 2),
        (1, 9, 1),
    ]


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_standard_join(spark, how):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )
    lookup_df = spark.range(800).selectExpr("int(id % 400) AS key", "id AS label")
    result_df = lookup(
        df, lookup_df, ["key"], how=how, where="label <> id", spread_by=["id"]
    )
    expected_df = df.join(
        lookup_df, (df.key == lookup_df.key) & (lookup_df.label != df.id), how
    )
    assert values(result_df, "id", "label") == values(expected_df, "id", "label")


@pytest.mark.usefixtures("as_at_scale")
def test_lookup_distributes_hot_key_across_partitions(spark):
    df = spark.range(200_000).selectExpr("id", "if(id % 2 = 0, 7, id) AS key")
    lookup_df = spark.range(200_000).selectExpr("id AS key")
    assert largest_partition_share(df.join(lookup_df, "key")) > 0.5
    assert (
        largest_partition_share(
            lookup(df, lookup_df, ["key"], how="inner", spread_by=["id"])
        )
        < 0.2
    )
    key_counts_df = df.groupBy("key").count().toDF("key", KEY_COUNT_COLUMN)
    assert (
        largest_partition_share(
            lookup(
                df,
                lookup_df,
                ["key"],
                how="inner",
                spread_by=["id"],
                census=key_counts_df,
            )
        )
        < 0.2
    )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_in_utf8_order_for_any_partitioning(
    spark, partitions
):
    ids = ["😀", "～", "Z", "a", "é", *(f"id-{n}" for n in range(500))]
    df = create_df(spark, "id string", [(id,) for id in ids]).repartition(partitions)
    assert values(number_rows(df, ["id"], "key", after=10)) == list(
        enumerate(sorted(ids, key=str.encode), start=11)
    )


def test_generated_ids_are_positive_unique_and_deterministic(spark):
    first_run, second_run = (
        values(
            with_unique_ids(spark.range(0, 50_000, 1, num_partitions), ["id"], "key")
        )
        for num_partitions in (1, 7)
    )
    assert first_run == second_run
    assert first_run[0][0] > 0 and len({key for key, _ in first_run}) == 50_000


@pytest.mark.usefixtures("as_at_scale")
def test_history_is_pruned_only_when_much_larger_than_batch(spark):
    history_df = spark.range(1000)
    assert values(
        prune_history(
            history_df, spark.range(998, 1002).union(spark.range(999, 1000)), "id"
        )
    ) == [998, 999]
    assert prune_history(history_df, spark.range(500), "id") is history_df


def test_number_rows_handles_empty_input(spark):
    assert values(number_rows(spark.range(5).where("id > 9"), ["id"], "key")) == []


def test_running_totals_accumulate_across_buckets(spark):
    amounts = [random.Random(step).randint(-5, 9) for step in range(60)]
    rows = [
        (group, step - 30, amount)
        for group in "ab"
        for step, amount in enumerate(amounts)
    ]
    steps_df = create_df(spark, "name string, step int, amount int", rows * 2)
    totals_df = running_totals(steps_df, ["name"], "step", 7, {"total": "amount"})
    assert [total for *_, total in values(totals_df)] == [
        2 * total for total in accumulate(amounts)
    ] * 2


def test_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "one": [3.0],
        "far apart": [1e-9, 1e9],
        "equal": [0.1] * 6,
        "one bucket": [1 + n * 1e-12 for n in range(10)],
        "odd": [rng.lognormvariate(0, 2) for _ in range(3001)],
        "even with ties": [round(rng.uniform(1, 2), 2) for _ in range(3000)],
    }
    df = create_df(
        spark,
        "name string, x double",
        [(name, x) for name, samples in groups.items() for x in samples],
    )
    expected = sorted(
        (name, len(samples), statistics.median(samples))
        for name, samples in groups.items()
    )
    assert values(exact_medians(df, "name", "x"), "name", "size", "median") == expected


@pytest.fixture(scope="module")
def intervals() -> list[tuple]:
    """Generate short, long, identical and adjacent intervals on an hourly grid spanning several days around time 0."""
    rng = random.Random(2)
    rows = []
    for number in rng.sample(range(1000), 400):
        start = rng.randint(-100, 100)
        duration = rng.choice([1, 1, 1, 2, 3, 5, 150 if number % 20 == 0 else 1])
        owner = rng.choice(["hot", "hot", "b", "c", "d", "e"])
        rows.append(
            (
                f"{number:03}",
                owner,
                rng.choice("xxxxyz"),
                start * 3600,
                (start + duration) * 3600,
            )
        )
    return rows


INTERVALS_SCHEMA = "id string, owner string, side string, start bigint, end bigint"


def test_conflicts_match_pairwise_comparison(spark, intervals):
    expected = []
    for interval_id, owner, side, start, end in intervals:
        conflicting_ids = [
            o[0]
            for o in intervals
            if o[1] == owner and o[2] != side and o[3] < end and start < o[4]
        ]
        if conflicting_ids:
            expected.append((interval_id, len(conflicting_ids), min(conflicting_ids)))
    result_df = conflicts(
        create_df(spark, INTERVALS_SCHEMA, intervals), "id", group="owner", side="side"
    )
    assert values(result_df, "id", "conflicts", "first_conflict") == sorted(expected)


def test_conflicts_handles_many_mutually_overlapping_intervals(spark):
    overlapping_df = spark.range(20_000).selectExpr(
        "id",
        "'hot' AS owner",
        "string(id % 2) AS side",
        "id AS start",
        "id + 50000 AS end",
    )
    result_df = (
        conflicts(overlapping_df, "id", group="owner", side="side")
        .groupBy("side", "conflicts", "first_conflict")
        .count()
    )
    assert values(result_df) == [("0", 10_000, 1, 10_000), ("1", 10_000, 0, 10_000)]


def test_covered_seconds_counts_overlaps_once(spark, intervals):
    hours_by_owner = defaultdict(lambda: (set(), set()))
    for _, owner, _, start, end in intervals:
        hours_by_owner[owner][end % 7200 == 0].update(range(start, end, 3600))
    expected = sorted(
        (owner, *(3600 * len(hours) for hours in (a, b, a & b)))
        for owner, (b, a) in hours_by_owner.items()
    )
    assert (
        values(
            covered_seconds(
                create_df(spark, INTERVALS_SCHEMA, intervals),
                ["owner"],
                "end % 7200 = 0",
            )
        )
        == expected
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = list(range(200))
    star = list(range(1000, 1300))
    pair = [2000, 2001]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 1100) for leaf in star),
        (2000, 2001),
        (2001, 2000),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in values(
        connected_components(create_df(spark, "a int, b int", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [chain, star, pair]


def test_shortest_paths_match_floyd_warshall(spark):
    rng, nodes = random.Random(3), range(20)
    edges = [(node, node + 1, 1.0) for node in range(15)]
    edges += [
        (rng.choice(nodes), rng.choice(nodes), rng.uniform(5, 40)) for _ in range(25)
    ]
    direct_lengths = {}
    for origin, destination, length in edges:
        direct_lengths[origin, destination] = min(
            length, direct_lengths.get((origin, destination), length)
        )
    lengths = dict(direct_lengths)
    hops = dict.fromkeys(direct_lengths, 1)
    for costs, via, origin, destination in product(
        (lengths, hops), nodes, nodes, nodes
    ):
        if (origin, via) in costs and (via, destination) in costs:
            candidate_cost = costs[origin, via] + costs[via, destination]
            costs[origin, destination] = min(
                candidate_cost, costs.get((origin, destination), candidate_cost)
            )
    expected = [
        (*pair, lengths[pair], hops[pair], direct_lengths.get(pair))
        for pair in lengths
        if pair[0] != pair[1]
    ]
    result_df = shortest_paths(
        create_df(spark, "origin int, destination int, length double", edges)
    )
    assert_same_rows(
        result_df.select(
            "origin", "destination", "length", "fewest_legs", "direct"
        ).collect(),
        expected,
    )
