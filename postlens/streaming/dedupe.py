"""First-arrival de-duplication of a post stream, with seen ids kept for ever.

The running state holds, per post, the earliest delivery and the times of the
first and the latest micro-batch it came in.  A post is passed on in the batch
where both times are the same: its first.  There is no watermark, so nothing is ever
dropped as late, whatever the clock did between two runs.

With files landing in arrival order this emits every post once, as its
earliest delivery, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def running_first_arrivals(stream: DataFrame, key: str = "post_id", arrival: str = "received_at") -> DataFrame:
    """Per ``key`` the first delivery and the batches it was seen in (for update mode)."""
    others = [c for c in stream.columns if c not in (key, arrival)]
    return (stream.withColumn("_batch_time", F.current_timestamp()).groupBy(key)
            .agg(F.min("_batch_time").alias("_since"), F.max("_batch_time").alias("_latest"),
                 F.min(F.struct(arrival, *others)).alias("_first")))


def new_arrivals(updates: DataFrame, columns: list[str], key: str = "post_id") -> DataFrame:
    """Of one batch's updates, the posts never seen before."""
    return updates.where("_since = _latest").select(
        *[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in columns])
