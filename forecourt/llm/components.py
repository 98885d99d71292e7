"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration ranks the nodes randomly, and tasks contract their local neighbourhoods into the lowest-ranked node.
The graph shrinks by a constant factor on average, so even a long chain converges in a few iterations.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import mix64
from forecourt.llm.frames import stored

EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node in ``edges``, which must have two non-null bigint columns.

    The label is an arbitrary node of the component. Each iteration runs one task per ``edges_per_task`` remaining
    edges, up to the number of shuffle partitions, and a task never merges many more than that at once. High-degree
    nodes are split across tasks. ``edges`` is read twice, and every iteration is materialized to the shared folder.
    """
    edges, iterations = edges.toDF("a", "b"), []
    while (n_edges := edges.count()) or not iterations:
        symmetric_df = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        partitioned_df = symmetric_df.hint("rebalance", "a").coalesce(
            n_edges // edges_per_task + 1
        )
        merge_fn = partial(
            _merge_locally, seed=len(iterations), limit=4 * edges_per_task
        )
        stars_df = partitioned_df.sortWithinPartitions("a").mapInArrow(
            merge_fn, "node bigint, root bigint, rank bigint"
        )
        agg_exprs = [
            F.min_by("root", "rank").alias("component"),
            F.collect_set("root").alias("roots"),
        ]
        iterations.append(stored(stars_df.groupBy("node").agg(*agg_exprs)))
        edges = (
            iterations[-1]
            .selectExpr("component AS a", "explode(roots) AS b")
            .filter("a != b")
        )
    labels_df = iterations.pop().drop("roots")
    for previous_df in reversed(iterations):
        joined_df = previous_df.join(
            labels_df.toDF("component", "merged"), "component", "left"
        )
        labels_df = joined_df.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels_df


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes 0 to ``n_nodes`` - 1."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _merge_locally(
    batches: Iterable[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _contract_to_stars(pa.Table.from_batches(buffer), seed)
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.Table.from_batches(buffer), seed)


def _contract_to_stars(edges: pa.Table, seed: int) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks, first_indices, node_indices = np.unique(
        mix64(mix64(endpoints) + seed).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    root = find_component_roots(len(ranks), *np.split(node_indices, 2))
    return pa.record_batch({"node": nodes, "root": nodes[root], "rank": ranks[root]})
