"""Structured Streaming jobs over landed files.

Every job reads a folder of landed files with a declared schema, keeps its
progress (and any running totals) in a checkpoint folder, and writes to a
sink folder.  A stopped job restarted with the same checkpoint resumes after
the last committed micro-batch, so no batch is lost or repeated.  Sinks that
``foreachBatch`` writes are keyed by batch id and overwritten on a replay,
which makes them idempotent.

A job's ``source`` is a folder of landed Parquet files, or any stream with the
same columns: ``read_landed(..., fmt="json")`` for JSON lines, say.

``trigger`` is a ``DataStreamWriter.trigger`` keyword dict: the default runs
5-second micro-batches of arrival time; ``{"availableNow": True}`` processes
what has landed and stops (backfills, replays, tests).

Totals kept in state grow with the number of distinct keys (words, languages)
and never expire, as the running count requires; a RocksDB state store keeps
them off the JVM heap at scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postlens import schemas
from postlens.operators.enrich import enrich_posts, record_line, report_line, scored
from postlens.operators.words import count_words, word_occurrences
from postlens.plans import _duckdb as D
from postlens.sinks.batches import TARGET_BYTES, BatchTable, batch_folder, file_system, read_batches
from postlens.sources import feed
from postlens.sources.wordlists import Lexicon, StopList
from postlens.streaming.dedupe import new_arrivals, running_first_arrivals
from postlens.streaming.rescale import carried, not_counted

LIVE_TRIGGER = {"processingTime": "5 seconds"}
REPLAY_TRIGGER = {"availableNow": True}


def read_landed(spark: SparkSession, source_dir: str, schema: StructType = schemas.STATUSES,
                fmt: str = "parquet", max_files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """A stream of the files landing in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(source_dir)


def _posts(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    """The stream of posts a job reads: a folder's, or ``source`` itself."""
    if isinstance(source, DataFrame):
        return source
    return read_landed(spark, source, max_files_per_trigger=max_files_per_trigger)


def _writer(df: DataFrame, checkpoint_dir: str, trigger: dict | None, mode: str = "append"):
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or LIVE_TRIGGER)))


def append_to_files(df: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                    fmt: str = "parquet", name: str | None = None) -> StreamingQuery:
    """Append a stream to a file sink (exactly once through its own commit log)."""
    writer = _writer(df, checkpoint_dir, trigger).format(fmt).option("path", sink_dir)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def per_batch(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str,
              trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """Run ``write(batch, batch_id)`` for every micro-batch."""
    return _writer(df, checkpoint_dir, trigger, mode).foreachBatch(write).start()


def _english(stream: DataFrame) -> DataFrame:
    """English posts without the columns that enrichment does not read."""
    return stream.where(F.col("lang") == "en").drop("received_at", "user_id")


def start_enrich(spark: SparkSession, source: str | DataFrame, stop: StopList, lexicon: Lexicon, sink_dir: str,
                 checkpoint_dir: str, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet", merge_every: int | None = None,
                 target_bytes: int = TARGET_BYTES) -> StreamingQuery:
    """Enrich posts continuously, into one folder per batch (see ``read_batches``).

    With ``merge_every``, the small files of that many batches are merged into files of about ``target_bytes``
    each time; ``sinks.batches.merge_batches`` does the same for a stream that has stopped.

    ``fmt`` is ``parquet`` (default), ``json`` or ``orc`` for the records, or
    ``text`` for one ``Extract(...)`` line per record.  Each batch is enriched as
    a table, so word lists of any length can be joined to it.
    """

    table = BatchTable(sink_dir, fmt, merge_every, target_bytes)

    def write(batch: DataFrame, batch_id: int) -> None:
        records = enrich_posts(batch, stop, lexicon)
        table.write(records.select(record_line().alias("value")) if fmt == "text" else records, batch_id)

    return per_batch(_english(_posts(spark, source, max_files_per_trigger)), write, checkpoint_dir, trigger)


def start_fan_out(spark: SparkSession, source: str | DataFrame, stop: StopList, lexicon: Lexicon, records_dir: str,
                  reports_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Enrich each micro-batch once and write it twice: records and report lines.

    The batch is persisted so both outputs share one evaluation (and one
    sentiment score per row); both are written under the batch id and
    replaced on a replay.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_fan_out_batch(enrich_posts(batch, stop, lexicon), batch_id, records_dir, reports_dir)

    return per_batch(_english(_posts(spark, source, max_files_per_trigger)), write, checkpoint_dir, trigger)


def write_fan_out_batch(batch: DataFrame, batch_id: int, records_dir: str, reports_dir: str) -> None:
    """Write one enriched batch as records and as report lines, both under its
    batch id; writing the same batch again replaces both with the same rows."""
    batch.persist()
    try:
        batch.write.mode("overwrite").parquet(batch_folder(records_dir, batch_id))
        (batch.select("post_id", report_line().alias("report"))
         .write.mode("overwrite").parquet(batch_folder(reports_dir, batch_id)))
    finally:
        batch.unpersist()


def running_word_counts(stream: DataFrame, stop: StopList) -> DataFrame:
    """Running all-time word totals (stateful, no watermark: state never expires)."""
    return count_words(word_occurrences(stream, stop))


def snapshot_folder(root: str, batch_id: int, keep: int | None) -> str:
    """Where a batch's snapshot goes: a folder of its own or, if only some are kept, the next of ``keep`` + 1 slots."""
    return batch_folder(root, batch_id) if keep is None else f"{root.rstrip('/')}/slot={batch_id % (keep + 1)}"


def start_snapshots(totals: DataFrame, snapshot_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                    line: Callable | None = None, keep: int | None = None) -> StreamingQuery:
    """Write the complete table of running totals after every batch as its own snapshot.

    With ``keep`` only the latest snapshots stay (see ``read_snapshots``).  A new one takes the place of the one that
    expired a batch ago, so storage stays the same, also across restarts, and readers have a batch's time to finish.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("line", line()) if line else batch
        if keep is None:
            out.write.mode("overwrite").parquet(batch_folder(snapshot_dir, batch_id))
        else:
            (out.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch_id")
             .option("partitionOverwriteMode", "static").parquet(snapshot_folder(snapshot_dir, batch_id, keep)))

    return per_batch(totals, write, checkpoint_dir, trigger, mode="complete")


def start_updates(totals: DataFrame, updates_dir: str, checkpoint_dir: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Write, per batch, only the totals that changed in that batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(updates_dir, batch_id))

    return per_batch(totals, write, checkpoint_dir, trigger, mode="update")


def count_line() -> "F.Column":
    """``word : n`` report line of a running count."""
    return F.concat(F.col("word"), F.lit(" : "), F.col("n").cast("string"))


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Streams started inside spread their state over ``n`` partitions (None: as the session says)."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n or before))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def start_word_counts(spark: SparkSession, source: str | DataFrame, stop: StopList, snapshot_dir: str,
                      checkpoint_dir: str, trigger: dict | None = None, with_lines: bool = False,
                      max_files_per_trigger: int | None = None, keep: int | None = None,
                      partitions: int | None = None) -> StreamingQuery:
    """Running word counts over landed statuses, a complete snapshot per batch (the latest ``keep``, or all).

    ``partitions`` is how many the totals are spread over, from the first batch on.  To change it later, carry
    the totals over to a new checkpoint with ``rescale.carry_word_counts``: a run there adds to them.
    """
    stream, before = _posts(spark, source, max_files_per_trigger), carried(spark, checkpoint_dir)
    if before is None:
        totals = running_word_counts(stream, stop)
    else:
        rest = word_occurrences(stream.where(not_counted(before[1])), stop).withColumn("n", F.lit(1).cast("long"))
        saved = read_landed(spark, f"{checkpoint_dir}/carried/totals", schemas.WORD_COUNTS)
        totals = saved.unionByName(rest).groupBy("word").agg(F.sum("n").alias("n"))
    with state_partitions(spark, partitions):
        return start_snapshots(totals, snapshot_dir, checkpoint_dir, trigger, count_line if with_lines else None, keep)


def start_word_count_updates(spark: SparkSession, source: str | DataFrame, stop: StopList, updates_dir: str,
                             checkpoint_dir: str, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running word counts emitting only changed words per batch."""
    stream = _posts(spark, source, max_files_per_trigger)
    return start_updates(running_word_counts(stream, stop), updates_dir, checkpoint_dir, trigger)


def snapshots(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of every finished snapshot under ``root`` by batch id, oldest first (a listing, no scan)."""
    fs, path = file_system(spark, root)
    found = {}
    for folder in fs.listStatus(path) if fs.exists(path) else []:
        place = folder.getPath()
        if not folder.isDirectory() or not fs.exists(file_system(spark, f"{place}/_SUCCESS")[1]):
            continue
        inside = [f.getPath() for f in fs.listStatus(place)] if place.getName().startswith("slot=") else [place]
        found |= {int(p.getName()[len("batch_id="):]): str(p) for p in inside if p.getName().startswith("batch_id=")}
    return dict(sorted(found.items()))


def last_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The snapshot of the highest batch id; only that batch's files are read."""
    found = snapshots(spark, snapshot_dir)
    if not found:
        raise ValueError(f"no batch has written a snapshot to {snapshot_dir} yet")
    return spark.read.parquet(found[max(found)])


def read_snapshots(spark: SparkSession, snapshot_dir: str, keep: int) -> DataFrame:
    """The latest ``keep`` snapshots, each row with its ``batch_id``."""
    found = list(snapshots(spark, snapshot_dir).items())[-keep:]
    if not found:
        raise ValueError(f"no batch has written a snapshot to {snapshot_dir} yet")
    return reduce(DataFrame.unionByName, [spark.read.parquet(path).withColumn("batch_id", F.lit(b).cast("long"))
                                          for b, path in found])


def latest_updates(spark: SparkSession, updates_dir: str, key: str = "word") -> DataFrame:
    """For every key, the total of the last batch that emitted it."""
    ups = spark.read.parquet(updates_dir)
    value_cols = [c for c in ups.columns if c not in (key, "batch_id")]
    last = ups.groupBy(key).agg(F.max(F.struct("batch_id", *value_cols)).alias("_l"))
    return last.select(key, *[F.col(f"_l.{c}").alias(c) for c in value_cols])


def start_language_counts(spark: SparkSession, source: str | DataFrame, snapshot_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running rows per language tag, a complete snapshot per batch."""
    stream = _posts(spark, source, max_files_per_trigger)
    totals = stream.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    return start_snapshots(totals, snapshot_dir, checkpoint_dir, trigger)


def start_sentiment_counts(spark: SparkSession, source: str | DataFrame, lexicon: Lexicon, snapshot_dir: str,
                           checkpoint_dir: str, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running lexicon-sentiment counts of English rows, a complete snapshot per batch.

    The totals are kept in the checkpoint: in the stream's state or, for a lexicon too long to inline, which has to
    be joined to each batch as a table, in a folder of totals beside it.
    """
    english = _posts(spark, source, max_files_per_trigger).where(F.col("lang") == "en").select("text")
    if lexicon.inline:
        totals = scored(english, lexicon).groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
        return start_snapshots(totals, snapshot_dir, checkpoint_dir, trigger)
    totals_dir = f"{checkpoint_dir}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = scored(batch, lexicon).groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
        earlier = [path for b, path in snapshots(spark, totals_dir).items() if b < batch_id]
        if earlier:
            before = batch.sparkSession.read.parquet(earlier[-1])
            totals = totals.unionByName(before).groupBy("sentiment").agg(F.sum("n").alias("n"))
        totals.write.mode("overwrite").parquet(batch_folder(totals_dir, batch_id))
        batch.sparkSession.read.parquet(batch_folder(totals_dir, batch_id)).write.mode("overwrite").parquet(
            batch_folder(snapshot_dir, batch_id))

    return per_batch(english, write, checkpoint_dir, trigger)


def hourly_word_counts(stream: DataFrame, stop: StopList, lateness: str = "6 hours") -> DataFrame:
    """Word counts per hour of creation; an hour is closed, and later rows for it
    dropped, once the newest creation time seen passes its end by ``lateness``."""
    timed = stream.withWatermark("created_at", lateness)
    words = word_occurrences(timed, stop, keep=("created_at",))
    counts = words.groupBy(F.window("created_at", "1 hour").alias("hour"), "word").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("hour.start").alias("hour_start"), "word", "n")


def start_hourly_word_counts(spark: SparkSession, source: str | DataFrame, stop: StopList, sink_dir: str,
                             checkpoint_dir: str, trigger: dict | None = None, lateness: str = "6 hours",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append closed hourly word counts to a Parquet sink."""
    stream = _posts(spark, source, max_files_per_trigger)
    return append_to_files(hourly_word_counts(stream, stop, lateness), sink_dir, checkpoint_dir, trigger)


def start_dedupe(spark: SparkSession, source: str | DataFrame, sink_dir: str, checkpoint_dir: str,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass on each post's first arrival only, into one Parquet folder per batch (see ``read_batches``)."""
    stream = _posts(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        new_arrivals(batch, stream.columns).write.mode("overwrite").parquet(batch_folder(sink_dir, batch_id))

    return per_batch(running_first_arrivals(stream), write, checkpoint_dir, trigger, "update")


def read_feed_lines(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw feed lines from plain text files, one JSON document per line.

    A line's id is a hash of its text and its arrival the time its file was written.
    """
    lines = read_landed(spark, source_dir, StructType().add("value", "string"), "text", max_files_per_trigger)
    return lines.select(F.xxhash64("value").alias("line_id"),
                        F.col("_metadata.file_modification_time").alias("received_at"), "value")


def start_status_ingest(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse landed raw feed lines per batch into statuses and quarantined lines.

    ``source`` is a folder of Parquet files with ``line_id, received_at, value``, or
    a stream such as ``read_feed_lines`` gives for plain text files.  Each batch
    writes one folder partitioned by ``kind`` (``status``, ``junk``,
    ``notice`` or ``blank``), replaced if the batch is replayed.
    """
    stream = source if isinstance(source, DataFrame) else read_landed(
        spark, source, schemas.STATUS_JSON, max_files_per_trigger=max_files_per_trigger)
    rows = feed.ingest_rows(feed.classify_lines(stream))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("kind").parquet(batch_folder(out_dir, batch_id))

    return per_batch(rows, write, checkpoint_dir, trigger)


def read_ingested_stream(spark: SparkSession, out_dir: str, kind: str = "status") -> DataFrame:
    """Statuses (``kind="status"``) or quarantined lines (``"junk"``) of a streaming ingest."""
    rows = spark.read.schema(feed.ingest_schema(spark)).parquet(out_dir).where(F.col("kind") == kind)
    return rows.select(*(feed.STATUS_COLUMNS if kind == "status" else feed.QUARANTINE_COLUMNS))


def start_intents(spark: SparkSession, source: str | DataFrame, model, sink_dir: str,
                  checkpoint_dir: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Tag each English post with the model's intent into a Parquet sink.

    The model is loaded once by the caller and joined to each micro-batch, which
    is written to a folder of its own (see ``read_batches``).
    """
    from postlens.plans.intents import tag_intents

    def write(batch: DataFrame, batch_id: int) -> None:
        (tag_intents(model, batch).select("post_id", "intent")
         .write.mode("overwrite").parquet(batch_folder(sink_dir, batch_id)))

    english = _posts(spark, source, max_files_per_trigger).where(F.col("lang") == "en").select("post_id", "text")
    return per_batch(english, write, checkpoint_dir, trigger)


def run_until_idle(query: StreamingQuery) -> StreamingQuery:
    """Block until everything landed so far is processed and committed, then stop.

    For an ``availableNow`` query this is simply its end; a live query is
    stopped between batches, and a restart with the same checkpoint resumes.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


# Reference SQL (DuckDB) for the final results of the running jobs, which
# equal batch queries over the whole table.
LANGUAGE_TOTALS_SQL = "SELECT lang, count(*) AS n FROM statuses GROUP BY lang"

SENTIMENT_TOTALS_SQL = f"""
WITH {D.LEXICON_MAP}
SELECT {D.polarity_name(D.polarity(D.score('text')))} AS sentiment, count(*) AS n
FROM statuses, lex WHERE lang = 'en' GROUP BY 1
"""

WORD_COUNT_LINES_SQL = f"""
WITH {D.STOP_LIST},
words AS (SELECT unnest({D.without_stop(D.tokens(D.clean('s.text')))}) AS word FROM statuses s, stop)
SELECT word, count(*) AS n, word || ' : ' || CAST(count(*) AS VARCHAR) AS line FROM words GROUP BY word
"""

INTENT_TAGS_SQL = D.intents_of(
    "(SELECT row_number() OVER () AS id, post_id, text FROM statuses WHERE lang = 'en')"
) + "\nSELECT p.post_id, tagged.intent FROM p JOIN tagged USING (id)"

# The latest seven daily snapshots of the running word count, where each batch is one UTC day of arrival.
DAILY_SNAPSHOTS_SQL = f"""
WITH {D.STOP_LIST},
words AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, unnest({D.without_stop(D.tokens(D.clean('s.text')))}) AS word
          FROM statuses s, stop),
days AS (SELECT DISTINCT CAST(timezone('UTC', received_at) AS DATE) AS day FROM statuses ORDER BY day DESC LIMIT 7)
SELECT days.day, word, count(*) AS n FROM days JOIN words ON words.day <= days.day GROUP BY ALL
"""
