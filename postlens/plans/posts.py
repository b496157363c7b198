"""Per-row text jobs over the ``statuses`` table and the word lists.

Every job has the form ``job(spark, root) -> DataFrame`` where ``root`` is a
folder of Parquet tables (``statuses.parquet``, ``stop_words.parquet``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.geo import geo_info as geo_summary
from postlens.functions.text import clean_text as clean, form_encode, split_words
from postlens.operators.enrich import scored
from postlens.operators.posts import distinct_posts
from postlens.operators.textops import with_stop_words_removed
from postlens.plans import _duckdb as D
from postlens.sources.tables import read_statuses, read_table
from postlens.sources.wordlists import read_lexicon, read_stop_list


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of every status row: ``post_id, clean``."""
    return read_statuses(spark, root).select("post_id", clean(F.col("text")).alias("clean"))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text without stop words: ``post_id, stop_word_removed_text``."""
    stop = read_stop_list(spark, root)
    df = read_statuses(spark, root).select("post_id", clean(F.col("text")).alias("clean"))
    return with_stop_words_removed(df, "clean", stop).select("post_id", "stop_word_removed_text")


def geo_info(spark: SparkSession, root: str) -> DataFrame:
    """One-line location summary of every status row: ``post_id, geo_info``."""
    s = read_statuses(spark, root)
    return s.select("post_id", geo_summary(s.place_name, s.country, s.latitude, s.longitude).alias("geo_info"))


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of every status row: ``post_id, score, polarity, sentiment``."""
    df = scored(read_statuses(spark, root).select("post_id", "text"), read_lexicon(spark, root))
    return df.select("post_id", "score", "polarity", "sentiment")


def scorer_requests(spark: SparkSession, root: str) -> DataFrame:
    """Form-encoded cleaned text per English post, as sent to an outside scorer."""
    posts = read_statuses(spark, root).where((F.col("lang") == "en") & F.col("text").isNotNull())
    one = distinct_posts(posts, ("text",))
    return one.select("post_id", form_encode(clean(F.col("text"))).alias("encoded_text"))


def normalized_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """The stop list run through the post cleaning and tokenising: distinct ``word``."""
    entries = read_table(spark, root, "stop_words")
    words = entries.select(F.explode(split_words(clean(F.col("word")))).alias("word"))
    return words.distinct()


def unmatchable_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stop entry, whether it can ever equal a cleaned token, and its repeats."""
    entries = read_table(spark, root, "stop_words").where(F.col("word").isNotNull())
    return (entries.groupBy("word").agg(F.count(F.lit(1)).alias("n_entries"))
            .select("word", F.col("word").rlike(r"^[a-z]+\z").alias("can_match"), "n_entries"))



# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
CLEAN_TEXT_SQL = f"SELECT post_id, {D.clean('text')} AS clean FROM statuses"

REMOVE_STOP_WORDS_SQL = f"""
WITH {D.STOP_LIST}
SELECT post_id,
       CASE WHEN text IS NULL THEN NULL
            ELSE array_to_string({D.without_stop(D.tokens(D.clean('text')))}, ' ') END AS stop_word_removed_text
FROM statuses, stop
"""

GEO_INFO_SQL = """
SELECT post_id,
       'Place: ' || coalesce(place_name, 'PLACE NAME NOT FOUND')
       || '; Country: ' || coalesce(country, 'COUNTRY NAME NOT FOUND')
       || '; latlon: ' || CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'COORDINATES NOT FOUND'
                               ELSE CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) END AS geo_info
FROM statuses
"""

SCORE_SENTIMENT_SQL = f"""
WITH {D.LEXICON_MAP},
scored AS (SELECT post_id, {D.score('text')} AS score FROM statuses, lex)
SELECT post_id, score, {D.polarity('score')} AS polarity, {D.polarity_name(D.polarity('score'))} AS sentiment
FROM scored
"""

NORMALIZED_STOP_WORDS_SQL = f"""
SELECT DISTINCT unnest({D.tokens(D.clean('word'))}) AS word FROM stop_words
"""

UNMATCHABLE_STOP_WORDS_SQL = """
SELECT word, regexp_full_match(word, '[a-z]+') AS can_match, count(*) AS n_entries
FROM stop_words WHERE word IS NOT NULL GROUP BY word
"""

SCORER_REQUESTS_SQL = f"""
SELECT post_id, replace(url_encode({D.clean('text')}), '%20', '+') AS encoded_text
FROM {D.first_arrival('text', "lang = 'en' AND text IS NOT NULL")}
"""
