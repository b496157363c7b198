"""Raw feed lines: classify, parse statuses with a declared schema, find notices.

A line is
* ``blank``   -- empty or only white space (skipped);
* ``notice``  -- a JSON object with a ``delete`` or ``limit`` member (skipped);
* ``status``  -- a JSON object with an integer ``id`` and an object ``user``;
* ``junk``    -- anything else (quarantined).

Everything is a column expression, so the same code parses a batch table and
a stream of landed files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.functions.json import whole_document
from postlens.schemas import STATUS_DOCUMENT, STATUS_JSON

# Creation time in the feed, e.g. "Wed Mar 04 10:12:33 +0000 2026"; the weekday
# is dropped before parsing because it adds nothing and Spark cannot parse it.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def line_kind(value: Column, doc: Column) -> Column:
    """``blank``, ``notice``, ``status`` or ``junk`` for a raw line and its parsed document."""
    keys = F.when(doc.isNotNull(), F.json_object_keys(value))
    is_notice = F.array_contains(keys, "delete") | F.array_contains(keys, "limit")
    is_status = keys.isNotNull() & doc["id"].isNotNull() & doc["user"].isNotNull()
    return (F.when(value.isNull() | value.rlike(r"^\s*$"), "blank")
            .when(keys.isNotNull() & is_notice, "notice")
            .when(is_status, "status")
            .otherwise("junk"))


def parse_created_at(text: Column) -> Column:
    """Feed creation time as a UTC timestamp; NULL when missing or unparsable."""
    no_weekday = F.regexp_extract(text, r"^\S+\s+(.*)$", 1)
    return F.try_to_timestamp(no_weekday, F.lit(CREATED_AT_FORMAT))


def classify_lines(lines: DataFrame, schema: StructType = STATUS_DOCUMENT) -> DataFrame:
    """Adds ``doc`` (the status document, parsed by ``schema``) and ``kind`` to raw lines."""
    doc = whole_document(F.col("value"), schema)
    return lines.withColumn("doc", doc).withColumn("kind", line_kind(F.col("value"), F.col("doc")))


STATUS_COLUMNS = ("line_id", "received_at", "post_id", "user_id", "created_at", "lang", "text",
                  "place_name", "country", "latitude", "longitude")
QUARANTINE_COLUMNS = ("line_id", "received_at", "value")


def _flat_fields() -> list[Column]:
    d = F.col("doc")
    return [
        d["id"].alias("post_id"),
        d["user"]["id"].alias("user_id"),
        parse_created_at(d["created_at"]).alias("created_at"),
        d["lang"].alias("lang"),
        d["text"].alias("text"),
        d["place"]["full_name"].alias("place_name"),
        d["place"]["country"].alias("country"),
        F.try_element_at(d["geo"]["coordinates"], F.lit(1)).alias("latitude"),
        F.try_element_at(d["geo"]["coordinates"], F.lit(2)).alias("longitude"),
    ]


def flat_statuses(classified: DataFrame) -> DataFrame:
    """Status lines in the flat post layout, keyed by ``line_id``."""
    return classified.where(F.col("kind") == "status").select("line_id", "received_at", *_flat_fields())


def ingest_rows(classified: DataFrame, *more: str) -> DataFrame:
    """Every line in one layout: flat status fields, the raw ``value`` (kept for
    junk and notices) and ``kind``.

    Nothing is filtered here: writers partition by ``kind`` and readers prune,
    which keeps the JSON parse to a single pass (a filter on ``kind`` would be
    pushed below the parse and repeat it).
    """
    raw = F.when(F.col("kind").isin("junk", "notice"), F.col("value"))
    return classified.select("line_id", "received_at", *_flat_fields(), raw.alias("value"), "kind", *more)


def change_rows(classified: DataFrame) -> DataFrame:
    """``ingest_rows`` with ``deleted_id``: the post that a delete notice names."""
    deleted = F.when(F.col("kind") == "notice", F.col("doc.delete.status.id"))
    return ingest_rows(classified.withColumn("deleted_id", deleted), "deleted_id")


def junk_lines(classified: DataFrame) -> DataFrame:
    """Non-blank lines that are neither statuses nor notices."""
    return classified.where(F.col("kind") == "junk").select("line_id", "received_at", "value")


def undeleted_first_lines(classified: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per post id that a status line carries and no delete notice names:
    ``post_id`` and ``columns`` from its status line with the smallest ``line_id``.

    Status lines and delete notices are grouped together by post id in one
    aggregate -- one scan, one parse, one shuffle, no join -- wherever a
    notice falls in arrival order.
    """
    d = F.col("doc")
    kind = F.col("kind")
    key = F.when(kind == "status", d["id"]).when(kind == "notice", d["delete"]["status"]["id"])
    fields = {"user_id": d["user"]["id"], "created_at": parse_created_at(d["created_at"]), "lang": d["lang"],
              "text": d["text"]}
    status = F.when(kind == "status", F.struct(F.col("line_id"), *[fields[c].alias(c) for c in columns]))
    per_post = classified.groupBy(key.alias("post_id")).agg(
        F.max(kind == "notice").alias("_deleted"), F.min(status).alias("_first"))
    kept = per_post.where(~F.col("_deleted") & F.col("_first").isNotNull())
    return kept.select("post_id", *[F.col(f"_first.{c}").alias(c) for c in columns])


def ingest_schema(spark: SparkSession) -> StructType:
    """The columns of ``ingest_rows``, to read them back also where there are no rows."""
    return ingest_rows(classify_lines(spark.createDataFrame([], STATUS_JSON))).schema
