"""Resolve root nodes in parent-child hierarchies of any depth, including those with cycles."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.operators.joins import join_lookup
from forecourt.session import materialize


def find_roots(df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return each key's ``root`` and ``depth``, the number of edges to that root. Keys must be unique.

    A row is a root if its parent is null or unknown, or if it has the smallest key in a cycle.
    """
    edges_df = df.select(F.col(key).alias("node"), F.col(parent_col).alias("ancestor"))
    paths_df, unresolved_count = _extend_paths(_init_paths(edges_df))
    if unresolved_count:
        # Only the smallest node in a cycle is its own minimum ancestor. Drop its parent edge to break the cycle and rerun.
        acyclic_edges_df = paths_df.filter("NOT at_root").selectExpr(
            "node", "IF(lowest = node, NULL, parent) AS ancestor"
        )
        paths_df = paths_df.filter("at_root").unionByName(
            _extend_paths(_init_paths(acyclic_edges_df))[0]
        )
    return paths_df.selectExpr(
        f"node AS {key}", "ancestor AS root", "CAST(distance AS int) AS depth"
    )


def _init_paths(edges_df: DataFrame) -> DataFrame:
    """Initialize each node's path with the edge to its parent. Roots get a zero-length path."""
    parents_df = edges_df.selectExpr(
        "node AS ancestor", "ancestor IS NULL AS parent_is_root"
    )
    return join_lookup(edges_df, parents_df, "ancestor", "left").selectExpr(
        "node",
        "ancestor AS parent",
        "IF(parent_is_root IS NULL, node, ancestor) AS ancestor",
        "IF(parent_is_root IS NULL, 0L, 1L) AS distance",
        "ancestor AS lowest",
        "coalesce(parent_is_root, true) AS at_root",
    )


def _extend_paths(paths_df: DataFrame) -> tuple[DataFrame, int]:
    """Extend each path until it reaches a root or traverses a cycle. Return the paths and the number of cyclic ones.

    Uses pointer jumping: each iteration extends every unresolved path with the path of its end node. This
    doubles its length, so a chain of a million edges takes twenty iterations. Once an iteration neither
    resolves a path nor finds a smaller ancestor, the result has converged.
    """
    paths_df = materialize(paths_df)
    while True:
        ancestor_paths_df = paths_df.selectExpr(
            "node AS ancestor",
            "ancestor AS next",
            "distance AS more",
            "lowest AS next_lowest",
            "at_root AS ends",
        )
        progress = Observation()
        extended_df = join_lookup(
            paths_df.filter("NOT at_root"), ancestor_paths_df, "ancestor", "inner"
        ).selectExpr(
            "node",
            "parent",
            "next AS ancestor",
            "distance + more AS distance",
            "least(lowest, next_lowest) AS lowest",
            "ends AS at_root",
            "ends OR next_lowest < lowest AS advanced",
        )
        paths_df = materialize(
            extended_df.unionByName(
                paths_df.filter("at_root"), allowMissingColumns=True
            )
            .observe(
                progress,
                F.expr("count_if(NOT at_root) AS open"),
                F.expr("count_if(advanced) AS advanced"),
            )
            .drop("advanced")
        )
        if not progress.get["open"] or not progress.get["advanced"]:
            return paths_df, progress.get["open"]
