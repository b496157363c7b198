"""Batch enrichment jobs: backfill table, text export and keyed upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.enrich import enrich_posts, record_line
from postlens.plans import _duckdb as D
from postlens.session import output_path, work_path
from postlens.sinks.writers import replace_table, upsert_by_key, write_text_lines
from postlens.sources.tables import read_statuses
from postlens.sources.wordlists import read_lexicon, read_stop_list


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """The enriched record of every English status row (not written)."""
    return enrich_posts(read_statuses(spark, root), read_stop_list(spark, root), read_lexicon(spark, root))


def enrich_with_intents(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The enriched record of every English status row with ``intents`` from the
    intent model (a saved model at ``model_path``, or one fitted on the
    labelled lines) instead of the placeholder; NULL text gives NULL intents."""
    from postlens.models.naive_bayes import load_model
    from postlens.plans.intents import fit_intent_model, tag_intents

    model = load_model(model_path) if model_path else fit_intent_model(spark, root)[0]
    english = read_statuses(spark, root).where(F.col("lang") == "en")
    tagged = tag_intents(model, english)
    return enrich_posts(tagged, read_stop_list(spark, root), read_lexicon(spark, root), lang=None,
                        intents=F.col("intent"))


def enrich_backfill(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Enrich every English status row and write the records as a Parquet table.

    A rerun replaces the table.  Returns the written table.
    """
    out_path = out_path or output_path(spark, "enriched_posts", root)
    return replace_table(enriched(spark, root), out_path)


def enriched_text_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Enriched records as ``Extract(...)`` text lines, written to a folder of text files.

    Returns ``post_id, line`` for the exported rows.
    """
    out_path = out_path or output_path(spark, "enriched_text", root)
    table = enrich_backfill(spark, root, output_path(spark, "enriched_posts_for_text", root))
    lines = table.select("post_id", record_line().alias("line"))
    write_text_lines(lines, out_path)
    return lines


def enriched_upsert(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    """Merge the enriched English posts into a table keyed by ``post_id``.

    The target is partitioned by creation day, so a merge rewrites only the
    days its posts fall on (re-deliveries and new posts are mostly recent).
    It starts empty for a fresh ``target_path``; merging the same input again
    leaves it unchanged.  Returns the merged target.
    """
    target_path = target_path or work_path(spark, "enriched_target", fresh=True)
    updates = enriched(spark, root).withColumn("day", F.substring("created_at", 1, 10))
    return upsert_by_key(spark, updates, target_path, "post_id", partition_col="day").drop("day")



# Reference SQL (DuckDB) over views named after the tables.
_ENRICHED_ROWS = f"""
WITH {D.STOP_LIST}, {D.LEXICON_MAP},
e AS (
  SELECT {D.enriched_columns('s')}
  FROM statuses s, stop, lex
  WHERE s.lang = 'en')"""

ENRICH_BACKFILL_SQL = _ENRICHED_ROWS + "\nSELECT * FROM e"

ENRICHED_TEXT_EXPORT_SQL = _ENRICHED_ROWS + """
SELECT post_id, 'Extract(' || coalesce(created_at, 'null') || ',' || coalesce(geo_info, 'null') || ','
       || coalesce(text, 'null') || ',' || coalesce(stop_word_removed_text, 'null') || ','
       || coalesce(intents, 'null') || ',' || coalesce(sentiment, 'null') || ')' AS line
FROM e"""

ENRICHED_UPSERT_SQL = _ENRICHED_ROWS + """
SELECT post_id, created_at, geo_info, text, stop_word_removed_text, intents, sentiment
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY created_at DESC NULLS LAST,
                 geo_info DESC NULLS LAST, text DESC NULLS LAST, stop_word_removed_text DESC NULLS LAST,
                 intents DESC NULLS LAST, sentiment DESC NULLS LAST) AS rn FROM e)
WHERE rn = 1"""

STREAM_FAN_OUT_REPORT_SQL = _ENRICHED_ROWS + """
SELECT post_id, 'Date: ' || coalesce(created_at, 'null') || ' | Text: ' || coalesce(text, 'null')
       || ' | GeoInfo: ' || coalesce(geo_info, 'null') || ' | StopWordRemoved: ' || coalesce(stop_word_removed_text, 'null')
       || ' | Intents: ' || coalesce(intents, 'null') || ' | sentiment: ' || coalesce(sentiment, 'null') AS report
FROM e"""

ENRICH_WITH_INTENTS_SQL = D.intents_of(
    "(SELECT row_number() OVER () AS id, * FROM statuses WHERE lang = 'en')"
) + f""",
{D.STOP_LIST}, {D.LEXICON_MAP}
SELECT p.post_id,
       strftime(timezone('UTC', p.created_at), '%Y-%m-%dT%H:%M:%SZ') AS created_at,
       'Place: ' || coalesce(p.place_name, 'PLACE NAME NOT FOUND')
       || '; Country: ' || coalesce(p.country, 'COUNTRY NAME NOT FOUND')
       || '; latlon: ' || CASE WHEN p.latitude IS NULL OR p.longitude IS NULL THEN 'COORDINATES NOT FOUND'
                               ELSE CAST(p.latitude AS VARCHAR) || ',' || CAST(p.longitude AS VARCHAR) END AS geo_info,
       {D.clean('p.text')} AS text,
       CASE WHEN p.text IS NULL THEN NULL
            ELSE array_to_string({D.without_stop(D.tokens(D.clean('p.text')))}, ' ') END AS stop_word_removed_text,
       tagged.intent AS intents,
       {D.polarity_name(D.polarity(D.score('p.text')))} AS sentiment
FROM p JOIN tagged USING (id), stop, lex
"""
