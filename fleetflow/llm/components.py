"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.storage import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Every edge ``(u, v)`` with ``m``, the least of ``u`` and its neighbours.

    A minimum per node and a join, rather than a list per node: partial sums
    and skew splitting carry a node of any degree.
    """
    least = edges.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("least"))
    return edges.join(least, F.col("u") == F.col("w")).select("u", "v", F.least("u", "least").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Expects every edge to lead from the larger to the smaller node."""
    near = _nearest(edges)
    return near.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
        .unionByName(near.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links`` (columns ``u``, ``v``)
    whose component has a smaller node; ``component`` is its smallest node.

    Nodes left out are the smallest of their component.  Links to or from null
    are ignored, repeated links and self-links change nothing.  Each round
    ends in a written table, so the plan stays short and a lost executor costs
    one round at most.
    """
    edges = stored(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        edges = stored(_small_star(_large_star(edges)).where("u != v").distinct(), "links")
