"""Connected groups of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyaudit.llm.stored import stored


def connected(links: DataFrame) -> DataFrame:
    """Map every end of ``links`` (a, b) to one common ``root`` per connected group.

    Each round points every node at its smallest neighbour's own smallest
    neighbour and merges the nodes that point at the same one, until no link
    is left between different ones. Nothing but a yes or no reaches the driver.
    """
    links = stored(links.where("a <> b"), "links")
    members = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        second = first.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = stored(first.join(second, "to").select("node", F.col("next").alias("root")), "roots")
        if members is None:
            members = step
        else:
            moved = step.select(F.col("node").alias("root"), F.col("root").alias("moved"))
            members = stored(members.join(moved, "root", "left").select(
                "node", F.coalesce("moved", "root").alias("root")), "members")
        a, b = step.select(F.col("node").alias("a"), F.col("root").alias("ra")), \
            step.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        links = stored(links.join(a, "a").join(b, "b").where("ra <> rb")
                       .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
        if links.isEmpty():
            return members
