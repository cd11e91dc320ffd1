"""Connected components in a logarithmic number of iterations.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Neither step increases the edge count, and high-degree
nodes are spread across tasks, so both long chains and very large components are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import with_group_minimum
from starloom.sources.scratch import ScratchDir


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each `node` to its `root`, the minimum node of its component. Roots get no row.

    `edges` has two non-null node columns. Direction, duplicates and self-loops are ignored.
    """
    src, dst = (F.col(name) for name in edges.columns)
    oriented_edges = edges.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    current_edges = scratch.hold(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = scratch.hold(
            _small_star(scratch.hold(_large_star(current_edges)))
        )
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    symmetric_edges = edges.toDF("centre", "neighbour").union(
        edges.select("root", "node")
    )
    centre = F.col("centre")
    neighbour = F.col("neighbour")
    edges_with_min = with_group_minimum(
        symmetric_edges, ["centre"], "neighbour", "least"
    )
    return edges_with_min.where(neighbour > centre).select(
        neighbour.alias("node"), F.least(centre, "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    edges_with_min = with_group_minimum(edges, ["node"], "root", "least")
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges_with_min.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no root has a parent."""
    node_roles = (
        edges.unpivot([], ["node", "root"], "role", "member")
        .groupBy("member")
        .agg(
            F.count_if(F.col("role") == "node").alias("parents"),
            F.max((F.col("role") == "root").cast("int")).alias("is_root"),
        )
    )
    return node_roles.where(F.col("parents") + F.col("is_root") > 1).count() == 0
