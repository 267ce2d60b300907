"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.session import reliable_checkpoint


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger id ``u`` to the smaller id ``v``."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node: ``node``, ``component_id``.

    ``edges`` has id columns ``u`` and ``v``; rows with a NULL or equal ids are ignored.
    In turn, every node's larger neighbours and then its smaller ones are tied to the
    smallest id it sees, until nothing changes and every component is a star around its
    smallest id. The number of edges never grows, and a node with very many neighbours
    is aggregated before it is shuffled and split in joins.
    """
    stars = reliable_checkpoint(_downward(edges))
    before = None
    while True:
        state = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.col("v").cast("decimal(38,0)"))).first())
        if state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(stars.select("v", "v").distinct())
        before = state
        # Larger neighbours of a node move to the smallest id that the node sees.
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        moved = stars.join(least.withColumnRenamed("u", "v"), "v", "left").select("u", F.coalesce("m", "v").alias("v"))
        # Smaller neighbours of a node, and the node itself, move to the smallest of them.
        moved = moved.distinct()
        least = moved.groupBy("u").agg(F.min("v").alias("m"))
        stars = reliable_checkpoint(_downward(moved.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))))
