"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node it is known to be connected to. The graph
shrinks by a constant factor regardless of its shape, so a chain of n nodes takes about log n iterations.
Edges are partitioned by both endpoints, so no single task holds all the edges of a high-degree node.
"""

import math
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from rollbook.operators.dedup import first_per_key
from rollbook.operators.skew import salted_join
from rollbook.runtime import write_scratch_table
from rollbook.schemas import LONG, schema

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits task memory to this many Arrow batches of edges, regardless of partition size.
_BATCHES_PER_MERGE = 16
# With fewer edges, each task would see too little of the graph and more iterations would be needed.
_EDGES_PER_TASK = 100_000


def _find_root(parents: dict, node: tuple) -> tuple:
    """Find a node's root in a union-find forest, using path halving."""
    while parents.setdefault(node, node) != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest ``(hash, leader)`` reachable within its chunk of edges.

    This is an iteration's partial aggregation. Following transitive connections reduces the number of iterations.
    """
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        edges, parents = pa.Table.from_batches(chunk), {}
        for a, b, a_hash, b_hash in zip(*edges.to_pydict().values()):
            min_root, max_root = sorted(
                (_find_root(parents, (a_hash, a)), _find_root(parents, (b_hash, b)))
            )
            parents[max_root] = min_root
        rows = ((node[1], *_find_root(parents, node)) for node in parents)
        types = {"node": edges["a"].type, "hash": pa.int64(), "leader": edges["a"].type}
        yield pa.record_batch(list(zip(*rows)), schema=pa.schema(types))


def _distinct_edges(pairs: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = pairs.filter(src != dst).select(
        least(src, dst).alias("a"), greatest(src, dst).alias("b")
    )
    return write_scratch_table(edges.distinct())


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType
    hashed = edges.select(
        "a",
        "b",
        *(xxhash64(lit(seed), endpoint).alias(f"{endpoint}_hash") for endpoint in "ab"),
    )
    candidates = hashed.mapInArrow(
        _find_local_representatives, schema(node=node_type, hash=LONG, leader=node_type)
    )
    return write_scratch_table(
        first_per_key(candidates, ["node"], ["hash", "leader"]).drop("hash")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = salted_join(
            edges, representatives.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    return _distinct_edges(edges, col("a_leader"), col("b_leader"))


def connected_components(
    pairs: DataFrame, src: Column, dst: Column, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every node with a neighbour. The component ID is one of its node IDs."""
    edges = _distinct_edges(pairs, src, dst)
    mappings = []
    while n_edges := edges.count():
        mappings.append(
            _find_representatives(
                edges.coalesce(math.ceil(n_edges / edges_per_task)), seed=len(mappings)
            )
        )
        edges = _contract_edges(edges, mappings[-1])

    labels = edges.limit(0).toDF("node", "component")
    for representatives in reversed(mappings):
        labelled = salted_join(
            representatives, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = labelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels
