"""Post-level operators: re-delivery collapsing, deletion notices and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.schemas import STATUSES

STATUS_COLUMNS = tuple(STATUSES.fieldNames())


def first_arrivals(posts: DataFrame, key: str = "post_id", arrival: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the earliest ``arrival``, columns unchanged.

    Ties (exact copies) are broken by the remaining columns, so the choice is
    deterministic.  This is an aggregate rather than a window: copies of the
    same post inside one partition collapse before the shuffle, so a post
    delivered very many times never lands whole in one task.
    """
    others = [c for c in posts.columns if c not in (key, arrival)]
    first = posts.groupBy(key).agg(F.min(F.struct(arrival, *others)).alias("_first"))
    return first.select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in posts.columns])


def distinct_posts(posts: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per post (its first arrival) with ``post_id`` and ``columns``."""
    slim = posts.select("post_id", "received_at", *columns)
    return first_arrivals(slim).select("post_id", *columns)


def quarantine_reasons(posts: DataFrame) -> DataFrame:
    """Adds ``reasons``: the validation rules a status row fails (possibly empty).

    * ``null_text``           the text is NULL;
    * ``half_point``          exactly one of latitude and longitude is NULL;
    * ``point_out_of_range``  latitude outside [-90, 90] or longitude outside [-180, 180].
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    rules = [
        F.when(F.col("text").isNull(), F.lit("null_text")),
        F.when(lat.isNull() != lon.isNull(), F.lit("half_point")),
        F.when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("point_out_of_range")),
    ]
    return posts.withColumn("reasons", F.filter(F.array(*rules), lambda r: r.isNotNull()))
