"""Feed hygiene jobs: raw-line ingest, deletion notices, re-delivery collapsing
and validation with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.enrich import scored
from postlens.operators.posts import STATUS_COLUMNS, first_arrivals, quarantine_reasons
from postlens.plans import _duckdb as D
from postlens.schemas import TAGGED_STATUS_DOCUMENT
from postlens.session import output_path
from postlens.sinks.writers import replace_table
from postlens.sources import feed
from postlens.sources.tables import read_status_json, read_statuses
from postlens.sources.wordlists import read_lexicon


def ingest_status_json(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Parse raw feed lines into flat statuses and quarantine unparsable lines.

    One pass over the lines writes one table partitioned by ``kind``:
    ``status`` holds the parsed statuses, ``junk`` the quarantined lines,
    ``notice`` the delete and limit notices and ``blank`` the keep-alive lines
    (see ``read_ingested``).  Returns the statuses.
    """
    out_path = out_path or output_path(spark, "ingested_lines", root)
    classified = feed.classify_lines(read_status_json(spark, root))
    replace_table(feed.ingest_rows(classified), out_path, partition_by=("kind",))
    return read_ingested(spark, out_path)


def read_ingested(spark: SparkSession, path: str, kind: str = "status") -> DataFrame:
    """The parsed statuses (``kind="status"``) or the quarantine (``"junk"``) of an ingest."""
    rows = spark.read.schema(feed.ingest_schema(spark)).parquet(path).where(F.col("kind") == kind)
    cols = feed.STATUS_COLUMNS if kind == "status" else feed.QUARANTINE_COLUMNS
    return rows.select(*cols)


def apply_delete_notices(spark: SparkSession, root: str) -> DataFrame:
    """Parsed posts that no delete notice names, one row per post (its first line)."""
    classified = feed.classify_lines(read_status_json(spark, root))
    return feed.undeleted_first_lines(classified, ("user_id", "created_at", "lang", "text"))


def sentiment_by_hashtag(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of English posts per hashtag: ``hashtag, n_posts, n_positive, n_neutral, n_negative``.

    Hashtags are those the feed lists for a post, in lower case.  A post counts once per hashtag, as its line with
    the smallest ``line_id`` has it.  Lines are scored before they are grouped, so no text is shuffled.
    """
    lines = feed.classify_lines(read_status_json(spark, root), TAGGED_STATUS_DOCUMENT).where(F.col("kind") == "status")
    d = F.col("doc")
    tags = F.array_distinct(F.filter(F.transform(d["entities"]["hashtags"], lambda h: F.lower(h["text"])), lambda t: t != ""))
    posts = lines.select("line_id", d["id"].alias("post_id"), d["text"].alias("text"), tags.alias("tags"),
                         ((d["lang"] == "en") & d["text"].isNotNull()).alias("counts"))
    line = F.struct("line_id", "counts", "sentiment", F.when(F.col("counts"), F.col("tags")).alias("tags"))
    first = scored(posts, read_lexicon(spark, root)).groupBy("post_id").agg(F.min(line).alias("line"))
    tagged = first.where("line.counts").select("line.sentiment", F.explode("line.tags").alias("hashtag"))
    return tagged.groupBy("hashtag").agg(F.count("*").alias("n_posts"), *[
        F.count_if(F.col("sentiment") == name).cast("long").alias(f"n_{name}") for name in ("positive", "neutral", "negative")])


def dedupe_statuses(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """One row per post, its first arrival, written as a table.  Returns the table."""
    out_path = out_path or output_path(spark, "deduplicated_statuses", root)
    return replace_table(first_arrivals(read_statuses(spark, root)), out_path)


def quarantine_statuses(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Validate status rows and set aside the ones enrichment cannot treat faithfully.

    One pass writes one table partitioned by ``outcome``: ``valid`` rows go on
    unchanged, ``quarantined`` rows carry one row per failed rule with its
    ``reason``.  Returns the quarantine rows ``post_id, received_at, reason``.
    """
    out_path = out_path or output_path(spark, "validated_statuses", root)
    checked = quarantine_reasons(read_statuses(spark, root))
    rows = checked.select(*[c for c in checked.columns if c != "reasons"],
                          F.explode_outer(F.when(F.size("reasons") > 0, F.col("reasons"))).alias("reason"))
    rows = rows.withColumn("outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
    replace_table(rows, out_path, partition_by=("outcome",))
    return read_validated(spark, out_path, "quarantined")


def read_validated(spark: SparkSession, path: str, outcome: str = "valid") -> DataFrame:
    """The clean statuses (``outcome="valid"``, the statuses columns unchanged) or
    the quarantine (``"quarantined"``: post_id, received_at, reason) of a validation."""
    rows = spark.read.parquet(path).where(F.col("outcome") == outcome)
    if outcome == "valid":
        return rows.select(*STATUS_COLUMNS)
    return rows.select("post_id", "received_at", "reason")


# Reference SQL (DuckDB) over views named after the tables.
_ALL_STATUS_COLUMNS = "created_at, received_at, user_id, lang, text, place_name, country, latitude, longitude"

DEDUPE_STATUSES_SQL = f"""
SELECT post_id, {_ALL_STATUS_COLUMNS}
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at,
        created_at NULLS FIRST, user_id NULLS FIRST, lang NULLS FIRST, text NULLS FIRST, place_name NULLS FIRST,
        country NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS rn FROM statuses)
WHERE rn = 1
"""

QUARANTINE_STATUSES_SQL = """
SELECT post_id, received_at, reason FROM (
  SELECT post_id, received_at, 'null_text' AS reason FROM statuses WHERE text IS NULL
  UNION ALL
  SELECT post_id, received_at, 'half_point' FROM statuses WHERE (latitude IS NULL) <> (longitude IS NULL)
  UNION ALL
  SELECT post_id, received_at, 'point_out_of_range' FROM statuses
  WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180)
"""

_CLASSIFIED_LINES = r"""
l AS (SELECT line_id, received_at, value, CASE WHEN json_valid(value) THEN value END AS v FROM status_json),
k AS (SELECT *, CASE
        WHEN value IS NULL OR regexp_full_match(value, '[ \t\n\x0B\f\r]*') THEN 'blank'
        WHEN json_type(v) = 'OBJECT' AND (json_exists(v, '$.delete') OR json_exists(v, '$.limit')) THEN 'notice'
        WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')
             AND json_type(v, '$.user') = 'OBJECT' THEN 'status'
        ELSE 'junk' END AS kind
      FROM l),
st AS (SELECT line_id, received_at, json_extract(v, '$.id')::BIGINT AS post_id,
         CASE WHEN json_type(v, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.user.id')::BIGINT END
           AS user_id,
         try_strptime(regexp_extract(json_extract_string(v, '$.created_at'), '^\S+\s+(.*)$', 1),
                      '%b %d %H:%M:%S %z %Y') AS created_at,
         json_extract_string(v, '$.lang') AS lang, json_extract_string(v, '$.text') AS text,
         json_extract_string(v, '$.place.full_name') AS place_name,
         json_extract_string(v, '$.place.country') AS country,
         json_extract(v, '$.geo.coordinates[0]')::DOUBLE AS latitude,
         json_extract(v, '$.geo.coordinates[1]')::DOUBLE AS longitude
       FROM k WHERE kind = 'status')"""

INGEST_STATUS_JSON_SQL = f"WITH {_CLASSIFIED_LINES}\nSELECT * FROM st"

APPLY_DELETE_NOTICES_SQL = f"""WITH {_CLASSIFIED_LINES},
deleted AS (SELECT DISTINCT json_extract(v, '$.delete.status.id')::BIGINT AS post_id FROM l
            WHERE json_type(v, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))
SELECT post_id, user_id, created_at, lang, text
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY line_id) AS rn FROM st
      WHERE post_id NOT IN (SELECT post_id FROM deleted))
WHERE rn = 1
"""

SENTIMENT_BY_HASHTAG_SQL = f"""WITH {_CLASSIFIED_LINES}, {D.LEXICON_MAP},
p AS (SELECT line_id, post_id, lang, text FROM st QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY line_id) = 1),
t AS (SELECT DISTINCT p.post_id, p.text, lower(json_extract_string(h.tag, '$.text')) AS hashtag
      FROM p JOIN k USING (line_id), unnest(json_extract(k.v, '$.entities.hashtags[*]')) AS h(tag)
      WHERE p.lang = 'en' AND p.text IS NOT NULL),
s AS (SELECT hashtag, {D.polarity(D.score('text'))} AS polarity FROM t, lex WHERE hashtag <> '')
SELECT hashtag, count(*) AS n_posts, count(*) FILTER (WHERE polarity = 4) AS n_positive,
       count(*) FILTER (WHERE polarity = 2) AS n_neutral, count(*) FILTER (WHERE polarity = 0) AS n_negative
FROM s GROUP BY hashtag"""

# The feed table after all lines: English posts by their first English line, without deleted ones.
FEED_TABLE_SQL = f"""WITH {_CLASSIFIED_LINES}, {D.STOP_LIST}, {D.LEXICON_MAP},
deleted AS (SELECT DISTINCT json_extract(v, '$.delete.status.id')::BIGINT AS post_id FROM l
            WHERE json_type(v, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')),
s AS (SELECT * FROM st WHERE lang = 'en' AND post_id NOT IN (SELECT post_id FROM deleted)
      QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY line_id) = 1)
SELECT {D.enriched_columns('s')} FROM s, stop, lex"""
