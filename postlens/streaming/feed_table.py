"""A table of enriched posts kept up to date from the raw feed.

Every batch of feed lines adds one row per post it mentions: the enriched post from its earliest line, or
the mark that the post was deleted.  Rows of one post combine by two rules that hold in any order and any number of
times: the smallest line id wins, and a deletion wins over everything.  So the table does not depend on
how lines are cut into files and batches or in which order they land, a replayed batch changes nothing, and a
deleted post stays out when it is delivered again.  Merges keep the table small; see ``postlens.sinks.batches``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from postlens import schemas
from postlens.operators.enrich import ENRICHED_COLUMNS, enrich_posts
from postlens.sinks.batches import BatchTable, read_batches, segments
from postlens.sources import feed
from postlens.sources.wordlists import Lexicon, StopList
from postlens.streaming import jobs

CHANGES = StructType([*schemas.ENRICHED.fields, StructField("line_id", LongType()), StructField("deleted", BooleanType())])


def combined(changes: DataFrame) -> DataFrame:
    """One row per post: deleted, or as its line with the smallest ``line_id`` has it."""
    posts = changes.groupBy("post_id").agg(
        F.bool_or("deleted").alias("deleted"),
        F.min(F.when(~F.col("deleted"), F.struct("line_id", *ENRICHED_COLUMNS[1:]))).alias("post"))
    fields = [F.when(~F.col("deleted"), F.col(f"post.{c}")).alias(c) for c in (*ENRICHED_COLUMNS[1:], "line_id")]
    return posts.select("post_id", *fields, "deleted")


def post_changes(rows: DataFrame, stop: StopList, lexicon: Lexicon) -> DataFrame:
    """What classified feed ``rows`` (see ``feed.change_rows``) say about English posts and deletions."""
    posts = enrich_posts(rows.where(F.col("kind") == "status"), stop, lexicon, keep=("line_id",)).withColumn("deleted", F.lit(False))
    deleted = rows.where(F.col("deleted_id").isNotNull()).select(F.col("deleted_id").alias("post_id"), F.lit(True).alias("deleted"))
    return combined(posts.unionByName(deleted, allowMissingColumns=True))


def start_feed_table(spark: SparkSession, source: str | DataFrame, stop: StopList, lexicon: Lexicon, table_dir: str,
                     checkpoint_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = None,
                     merge_every: int = 100) -> StreamingQuery:
    """Keep the table in ``table_dir`` up to date with the feed lines that land in ``source``.

    ``source`` is a folder of Parquet files with ``line_id, received_at, value``, or a stream such as
    ``jobs.read_feed_lines`` gives for text files with one JSON document per line.  Lines that are not blank
    and cannot be read go to a quarantine (``read_quarantine``).  Read the posts with ``read_feed_table``.
    """
    stream = source if isinstance(source, DataFrame) else jobs.read_landed(
        spark, source, schemas.STATUS_JSON, max_files_per_trigger=max_files_per_trigger)
    posts = BatchTable(f"{table_dir}/posts", merge_every=merge_every, combine=combined)
    junk = BatchTable(f"{table_dir}/quarantine", merge_every=merge_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = feed.change_rows(feed.classify_lines(batch)).persist()  # parsed once for both tables
        try:
            junk.write(rows.where(F.col("kind") == "junk").select(*feed.QUARANTINE_COLUMNS), batch_id)
            posts.write(post_changes(rows, stop, lexicon), batch_id)
        finally:
            rows.unpersist()

    return jobs.per_batch(stream, write, checkpoint_dir, trigger)


def read_feed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The enriched English posts that no notice has deleted, one row each."""
    changes = read_batches(spark, f"{table_dir}/posts", CHANGES)
    if len(segments(spark, f"{table_dir}/posts")) > 1:
        changes = combined(changes)
    return changes.where(~F.col("deleted")).select(*ENRICHED_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feed lines that were neither blank nor readable: ``line_id, received_at, value``."""
    return read_batches(spark, f"{table_dir}/quarantine", StructType(schemas.STATUS_JSON.fields))
