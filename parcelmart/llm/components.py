"""Connected components of a similarity graph, labelled by their smallest node id."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelmart.functions.columns import aliased_columns
from parcelmart.llm.workers import prepare_workers
from parcelmart.operators.lookup import lookup
from parcelmart.storage.scratch import materialized, measured

# At Spark's default of 10,000 rows per Arrow batch, a task contracts one million edges at a time.
BATCHES_PER_CONTRACTION = 100


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory graph and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its smallest reachable id, as `component`.

    In each iteration, every task contracts its local edges into trees. A node in multiple trees adds edges
    between their roots, and those edges form the next, smaller graph. Each local contraction emits one row
    per node, which limits skew even if one node has a third of all edges. Every iteration is materialized.
    """
    prepare_workers(edges.sparkSession)
    edges, mappings = edges.select("a", "b"), []
    while True:
        trees = edges.mapInArrow(_contract_edges, "node long, root long")
        nodes, metrics = measured(
            trees.groupBy("node").agg(
                *aliased_columns(roots="sort_array(collect_set(root))")
            ),
            undecided="count_if(size(roots) > 1)",
        )
        mappings.append(nodes.selectExpr("node", "roots[0] AS component"))
        if not metrics["undecided"]:
            return reduce(_compose_component_mappings, reversed(mappings))
        root_edges = nodes.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )
        edges = _range_partition_edges(root_edges, seed=len(mappings))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        nodes, roots = find_local_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})


def _range_partition_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Partition and sort distinct edges by a random endpoint, so even a path graph shrinks by a third per iteration.

    Unlike hash partitioning, range partitioning spreads a high-degree node's edges over as many tasks as needed.
    """
    keyed_edges = edges.distinct().selectExpr(
        "a", "b", f"least(xxhash64({seed}, a), xxhash64({seed}, b)) AS lot"
    )
    return (
        keyed_edges.repartitionByRange("lot", "a", "b")
        .sortWithinPartitions("lot")
        .select("a", "b")
    )


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = lookup(
        earlier, later.toDF("component", "final"), ["component"], spread_by=["node"]
    )
    return materialized(
        joined.selectExpr("node", "coalesce(final, component) AS component")
    )
