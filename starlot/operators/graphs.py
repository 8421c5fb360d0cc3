"""Graph algorithms for connected components and hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
)

from starlot.operators.joins import lookup_join
from starlot.sources.scratch import stage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected non-root `node` to its `root`, the minimum node of its component.

    `input_edges` has two node columns. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    grows, and long chains collapse in a logarithmic number of iterations.
    """
    endpoints = input_edges.columns
    oriented = input_edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = stage(oriented.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.toDF("node", "root")


def find_hierarchy_roots(parents: DataFrame) -> DataFrame:
    """Return each `node` with its root (`top`) and `depth`, given (unique node, parent) rows.

    A node is a root if its parent is null or unknown. `top` and `depth` are null for paths that
    lead into a cycle. Uses pointer jumping, so a chain of n nodes takes log2(n) iterations.
    Once an iteration resolves no more nodes, all remaining paths lead into cycles.
    """
    parents = parents.toDF("node", "parent")
    nodes = parents.select(col("node").alias("parent"), col("node").alias("ancestor"))
    ancestors = stage(
        lookup_join(parents, nodes, "parent", skewed_like=parents).select(
            "node",
            coalesce("ancestor", "node").alias("ancestor"),
            isnotnull("ancestor").cast("bigint").alias("steps"),
            isnull("ancestor").alias("at_top"),
        )
    )
    previous_count = None
    unresolved_count = _count_unresolved(ancestors)
    while unresolved_count not in (0, previous_count):
        ancestors = stage(_jump_pointers(ancestors))
        previous_count = unresolved_count
        unresolved_count = _count_unresolved(ancestors)
    return ancestors.select(
        "node",
        when(col("at_top"), col("ancestor")).alias("top"),
        when(col("at_top"), col("steps")).alias("depth"),
    )


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low", skewed_like=edges)
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _min_neighbours(edges, "high"), "high", skewed_like=edges
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("end") == "high").alias("has_lesser"),
        )
    )
    return degrees.filter(col("has_lesser") & (col("degree") > 1)).isEmpty()


def _jump_pointers(ancestors: DataFrame) -> DataFrame:
    next_ancestors = ancestors.toDF(
        "ancestor", "next_ancestor", "next_steps", "next_at_top"
    )
    unresolved = ancestors.filter(~col("at_top"))
    updated = lookup_join(
        unresolved, next_ancestors, "ancestor", skewed_like=unresolved
    ).select(
        "node",
        col("next_ancestor").alias("ancestor"),
        (col("steps") + col("next_steps")).alias("steps"),
        col("next_at_top").alias("at_top"),
    )
    return ancestors.filter("at_top").unionByName(updated)


def _count_unresolved(ancestors: DataFrame) -> int:
    return ancestors.filter(~col("at_top")).count()
