"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter,
and the number of edges never grows. Adjacency lists are never collected: each node's minimum
neighbour is computed as an aggregate and joined back to its edges.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tenderfx.operators.joins import lookup_join
from tenderfx.sources.storage import materialize, materialize_step, release_materialized


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node of its component.

    Roots themselves have no row. Nodes may be of any orderable type, including structs.
    """
    oriented_edges = input_edges.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        prev_edges = edges
        edges = materialize_step(
            input_edges.sparkSession, partial(_contract_edges, edges)
        )
        release_materialized(prev_edges)
    return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.where((col("side") == 0) & (col("degree") > 1)).isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_roots, ["root"])
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and its other smaller neighbours, to its minimum neighbour."""
    joined = lookup_join(edges, _min_root_per_node(edges), ["node"], "inner")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()
