"""Graph algorithms that traverse paths of any length in a logarithmic number of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tapewatch.operators.rows import join_null_safe
from tapewatch.sources.storage import IterationCheckpointer


def resolve_roots(links: DataFrame, inherited: Sequence[str] = ()) -> DataFrame:
    """Resolve each node of a forest to its root using pointer doubling.

    `links` has one row per `node`, with an `ancestor`, the `depth` between them, and `at_root`,
    true if that ancestor is known to be a root. Any other ancestor must have its own row.
    The `inherited` columns describe the ancestor and are propagated with it. The graph must be
    acyclic.
    """
    ancestor_cols = ["ancestor", "at_root", *inherited]
    node_cols = [
        name for name in links.columns if name not in ("depth", *ancestor_cols)
    ]
    checkpointer = IterationCheckpointer(links.sparkSession)
    links = checkpointer.store(links)
    while not (unresolved_df := links.filter(~col("at_root"))).isEmpty():
        updated_df = (
            unresolved_df.alias("below")
            .join(links.alias("above"), col("below.ancestor") == col("above.node"))
            .select(
                *(f"below.{name}" for name in node_cols),
                (col("below.depth") + col("above.depth")).alias("depth"),
                *(f"above.{name}" for name in ancestor_cols),
            )
        )
        links = checkpointer.store(links.filter("at_root").unionByName(updated_df))
    return links


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component.

    `edges` has two node columns. The result has `node` and `component`, and excludes the
    smallest node of each component.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The edge count never grows, and a node's
    neighbours are only aggregated to their minimum, never collected into a list.
    """
    node_cols = edges.columns
    checkpointer = IterationCheckpointer(edges.sparkSession)
    edges = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = checkpointer.store(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined_df = join_null_safe(edges, min_neighbours, ["low"], "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = join_null_safe(edges, min_neighbours, ["high"])
    return joined_df.select(source_node, "least").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("has_lesser")
    )
    return degrees.filter(col("has_lesser") & (col("degree") > 1)).isEmpty()
