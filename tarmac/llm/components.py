"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has BIGINT columns ``a`` and ``b``, in either direction and with
    repeats. Returns one row (node, root) per node that has a link to another
    one. Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour. The number of
    passes grows with the logarithm of a component's width, and each pass writes
    its links to the shared folder.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        links = stored(links.distinct(), "links")
        lowest = stored(links.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        moved = links.join(lowest, "a")
        links = moved.select("b", "low").union(lowest.select("a", "low")).toDF("a", "b").where("a != b")
        links = stored(links.distinct(), "links")
