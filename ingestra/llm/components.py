"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(links: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours; combined before the shuffle."""
    return links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (both.join(_nearest(both), "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    least = _nearest(down)
    return (down.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(least.select("node", F.col("least").alias("other")))
            .where("node <> other").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as ``(node, root)`` with the component's smallest node as root.

    ``links`` has two columns, ``node`` and ``other``, in any direction and with
    repeats.  Alternates large-star and small-star steps until nothing changes;
    each step's links are checkpointed, so a lost executor costs one step.  Only
    a count and a checksum reach the driver.  The roots themselves are left out.
    """
    links = links.where("node <> other").distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("other").alias("root"))
        seen = state
        links = _small_star(_large_star(links)).checkpoint()
