"""Connected components of a large graph, as alternating star rounds.

Each round replaces links by links to smaller neighbours (large-star, then
small-star) until every node hangs directly on the smallest node of its
component.  Links live in Spark tables throughout; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    joined = down.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return joined.union(least).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of ids) that is
    not itself the smallest node of its component."""
    links = stored(links.toDF("a", "b").where("a != b").distinct(), "links")
    mark = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        # A changed link changes the sum of the hashes; sums wrap instead of overflowing.
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a", "a"))).first()
        if now == mark:
            return links.toDF("node", "component")
        mark = now
