"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of one orderable type, in any order and with repeats; links from a
    node to itself and links with a null end are ignored. Returns ``node`` and ``component``, the
    smallest node of its component. Nodes without links are absent.

    Alternates two steps until nothing changes: every node's larger neighbours are tied to its
    smallest one, then its smaller neighbours are. Each step aggregates a minimum and joins it
    back, so a node with very many links is split over tasks like any skewed join key. The number
    of rounds grows with the logarithm of the longest chain.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            roots = edges.select(F.col("component").alias("node"), "component").distinct()
            return edges.unionByName(roots)
        before = state
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        larger = _tied(_least(both), both.where("component > node"))
        least = _least(larger)
        edges = _tied(least, larger).unionByName(least.withColumnRenamed("least", "component")).distinct().checkpoint()


def _least(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or the node itself if that is smaller."""
    return edges.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))


def _tied(least: DataFrame, edges: DataFrame) -> DataFrame:
    """Links the far end of each edge to the smallest neighbour of its near end."""
    moved = edges.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.where("node > component").distinct()
