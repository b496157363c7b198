"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring, and a document belongs to the first point
clockwise of the hash of its text.  No shard takes more than its share: what does not fit
continues clockwise to the next shard with room.  Balance is guaranteed, and a change in the
number of shards moves few documents.

The ring is cut into a fixed number of slices.  Only the documents per slice are counted centrally;
which part of a slice goes where follows from these counts, and each document finds its place
from its number within its slice.  Numbers are given per slice and input partition, so no
task sees all copies of a hot text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.storage import stored

SLICES = 1 << 16  # of the ring; their counts are the most that Spark's driver sees
NODES = 128  # points of the ring per shard
ROW_BYTES = 16  # what a document takes besides its text


def ring_nodes(shards: int, nodes: int = NODES) -> list[tuple[int, int]]:
    """``(slice, shard)`` of every point on the ring, clockwise."""
    def place(shard: int, i: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}:{i}".encode(), digest_size=8).digest(), "big") % SLICES

    return sorted((place(shard, i), shard) for shard in range(shards) for i in range(nodes))


def ring_cuts(counts: dict[int, int], shards: int, slack: float = 0.0,
              nodes: int = NODES) -> list[tuple[int, int, int, int, int]]:
    """Who takes what of each slice: ``(slice, start, end, shard, slot)``, the documents ``start`` to ``end`` of it.

    Shards first fill with documents of their own; the rest then moves on clockwise.  A shard takes at most
    ``1 + slack`` times the mean, and without slack the counts of all shards are at most one apart.
    """
    total = sum(counts.values())
    if slack:
        room = [-int(-(1 + slack) * total // shards)] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    ring = ring_nodes(shards, nodes)
    used, cuts, homeless, at = [0] * shards, [], [], 0

    def take(piece: int, start: int, end: int, shard: int) -> int:
        end = min(end, start + room[shard] - used[shard])
        if end > start:
            cuts.append((piece, start, end, shard, used[shard]))
            used[shard] += end - start
        return end

    for piece, n in sorted(counts.items()):
        while at < len(ring) and ring[at][0] < piece:
            at += 1
        done = take(piece, 0, n, ring[at % len(ring)][1])
        if done < n:
            homeless.append((piece, done, n, at % len(ring)))

    following = list(range(len(ring)))  # of each point, the next one that may have room
    for piece, start, end, node in homeless:
        while start < end:
            passed = []
            while used[ring[node][1]] == room[ring[node][1]]:
                passed.append(node)
                node = following[node] if following[node] != node else (node + 1) % len(ring)
            for other in passed:
                following[other] = node
            start = take(piece, start, end, ring[node][1])
    return cuts


def shard_documents(docs: DataFrame, shards: int = 40, slack: float = 0.0, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's length in UTF-8 with a fixed share for the rest of the row, and ``slot`` numbers the rows of a shard from 0 without gaps.
    Copies of a text share a place on the ring, so they stay together as far as the bound on a shard
    allows.  NULL text counts as empty; rows without an identifier, and repeated rows, are placed like any other.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(SLICES)).cast("int").alias("slice"),
        F.spark_partition_id().alias("part")), "ring_places")
    cells = rows.groupBy("slice", "part").agg(F.count("*").alias("n"))
    counts = {r["slice"]: r["n"] for r in cells.groupBy("slice").agg(F.sum("n").alias("n")).collect()}
    cuts = spark.createDataFrame(ring_cuts(counts, shards, slack), "slice int, start long, end long, shard int, slot long")

    earlier = Window.partitionBy("slice").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.select("slice", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("slice", "part").orderBy("text_crc32", "doc_id")) - 1
    numbered = rows.withColumn("own", own).join(before, ["slice", "part"]).withColumn("number", F.col("before") + F.col("own"))
    return (numbered.join(F.broadcast(cuts), "slice").where("number >= start and number < end")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("number") - F.col("start")).alias("slot")))
