"""Connected components and shortest paths using iterative joins. Each pass is materialized to truncate the lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from parcelmart.functions.columns import aliased_columns
from parcelmart.operators.lookup import lookup
from parcelmart.storage.scratch import materialized, measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to every `node` in the undirected edges (`a`, `b`), ignoring self-loops.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). In every pass, each node merges into
    the node with the lowest hash among itself and its neighbors. The graph shrinks by a constant factor on
    average, so even a chain of n nodes needs about log n passes, each smaller than the one before.
    """
    representatives_by_pass = []
    edges = materialized(edges.where("a <> b"))
    while True:
        representatives = _choose_representatives(
            edges, seed=len(representatives_by_pass)
        )
        representatives_by_pass.append(representatives)
        edges, metrics = measured(_contract_edges(edges, representatives))
        if not metrics["rows"]:
            return reduce(_compose_labels, reversed(representatives_by_pass))


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_column: str) -> str:
        return f"struct(xxhash64({seed}, {node_column}) AS lot, {node_column} AS node)"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({build_sort_key('a')}, {build_sort_key('b')}) AS candidate",
    )
    return materialized(
        candidates.groupBy("node").agg(
            *aliased_columns(component="min(candidate).node")
        )
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    labeled_edges = edges
    for endpoint in ("a", "b"):
        labeled_edges = lookup(
            labeled_edges,
            representatives.toDF(endpoint, f"leader_{endpoint}"),
            [endpoint],
            spread_by=["a", "b"],
            census=edges,
        )
    contracted_edges = labeled_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    )
    return contracted_edges.where("a <> b").distinct()


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Relabel the nodes of an earlier pass with the final component of their representatives."""
    joined_labels = lookup(
        earlier, later.toDF("component", "final"), ["component"], spread_by=["node"]
    )
    return materialized(
        joined_labels.selectExpr("node", "coalesce(final, component) AS component")
    )


def shortest_paths(edges: DataFrame, hops_per_pass: int = 6) -> DataFrame:
    """Compute all-pairs shortest paths over directed edges (`origin`, `destination`, positive `length`).

    Each reachable pair of distinct nodes has its minimum `length`, its minimum hop count over any path (`fewest_legs`)
    and its shortest `direct` edge, if any. Paths are extended one hop at a time until none improves. They are
    partitioned by origin, so hops within a pass need no shuffle as long as the edges are small enough to broadcast.
    """
    direct_edges = (
        edges.where("origin <> destination")
        .groupBy("origin", "destination")
        .agg(*aliased_columns(length="min(length)"))
    )
    direct_edges = materialized(direct_edges)
    # Add zero-length self-loops to carry the best known paths into the next hop.
    transitions = direct_edges.selectExpr(
        "origin AS destination", "destination AS onward", "length AS step", "1 AS moved"
    ).union(direct_edges.selectExpr("destination", "destination", "0d", "0").distinct())
    paths = direct_edges.selectExpr(
        "origin", "destination", "length", "1 AS fewest_legs", "length AS direct"
    )
    while True:
        extended_paths = paths.repartition("origin")
        for _ in range(hops_per_pass):
            extended_paths = _extend_paths(extended_paths, transitions, census=paths)
        paths, metrics = measured(extended_paths, improved="count_if(improved)")
        if not metrics["improved"]:
            return paths.drop("improved")


def _extend_paths(
    paths: DataFrame, transitions: DataFrame, census: DataFrame
) -> DataFrame:
    extended_paths = lookup(
        paths,
        transitions,
        ["destination"],
        how="inner",
        where="onward <> origin",
        spread_by=["origin"],
        census=census,
    )
    return extended_paths.groupBy("origin", *aliased_columns(destination="onward")).agg(
        *aliased_columns(
            improved="NOT min(length + step) <=> min(length) FILTER (WHERE moved = 0)",
            length="min(length + step)",
            fewest_legs="min(fewest_legs + moved)",
            direct="min(direct) FILTER (WHERE moved = 0)",
        )
    )
