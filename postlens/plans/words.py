"""Word-count jobs over ``statuses`` with the ``stop_words`` list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import clean_text, split_words
from postlens.functions.time import utc_date
from postlens.operators import words as W
from postlens.operators.posts import distinct_posts
from postlens.operators.sketches import heavy_hitters
from postlens.plans import _duckdb as D
from postlens.session import work_path
from postlens.sources.tables import read_statuses, read_table
from postlens.sources.wordlists import read_stop_list

# Relative standard deviation asked of HyperLogLog++ (5% bound is five sigmas).
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Heavy hitters: words reaching this share of all words, with k counters per task.
HEAVY_SUPPORT = 0.005
HEAVY_COUNTERS = 999


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time count of every non-stop word over all rows and languages: ``word, n``."""
    return W.word_counts(read_statuses(spark, root), read_stop_list(spark, root))


def keep_empty_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """``word_counts`` plus the empty word, counting rows left with no word."""
    posts, stop = read_statuses(spark, root), read_stop_list(spark, root)
    return W.word_counts(posts, stop).unionByName(W.empty_post_counts(posts, stop))


def daily_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-stop word counts per UTC creation day: ``day, word, n``."""
    return W.daily_word_counts(read_statuses(spark, root), read_stop_list(spark, root))


def top_words(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` most used non-stop words: ``rank, word, n``."""
    return W.top_words(word_counts(spark, root), k)


def top_words_by_language(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most used non-stop words per language tag: ``lang, rank, word, n``."""
    return W.top_words_by(read_statuses(spark, root), read_stop_list(spark, root), "lang", k)


def stop_list_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many cleaned tokens each stop entry removes, entries that never fire included: ``word, n_removed``."""
    text = F.col("text")
    used = W.count_words(read_statuses(spark, root).select(F.explode(split_words(clean_text(text))).alias("word")))
    entries = read_table(spark, root, "stop_words").select("word").distinct()
    return entries.join(used, "word", "left").select("word", F.coalesce("n", F.lit(0)).cast("long").alias("n_removed"))


def trending_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words per day whose use rose most since the day before: ``day, rank, word, n, rise``.

    Days that follow a day without any words are left out.
    """
    counts = daily_word_counts(spark, root)
    # Each count also arrives at the next day with a minus sign, so one aggregate gives the rise.
    both = counts.select("day", "word", "n", F.col("n").alias("change")).unionByName(
        counts.select(F.date_add("day", 1).alias("day"), "word", F.lit(0).cast("long").alias("n"),
                      (-F.col("n")).alias("change")))
    rises = both.groupBy("day", "word").agg(F.sum("n").alias("n"), F.sum("change").alias("rise")).where("rise > 0")
    followed = counts.select(F.date_add("day", 1).alias("day")).distinct()
    order = Window.partitionBy("day").orderBy(F.desc("rise"), "word")
    return (rises.join(followed, "day", "left_semi").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("day", "rank", "word", "n", "rise"))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct non-stop words: ``n_distinct``."""
    occ = W.word_occurrences(read_statuses(spark, root), read_stop_list(spark, root))
    return occ.agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("long").alias("n_distinct"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter words with over-estimated counts: ``word, n_est``.

    Lists every word with at least 0.5% of all word occurrences; estimates
    exceed true counts by at most 0.1% of all occurrences.
    """
    occ = W.word_occurrences(read_statuses(spark, root), read_stop_list(spark, root))
    return heavy_hitters(occ, HEAVY_SUPPORT, HEAVY_COUNTERS, work_path(spark, "word_summaries", fresh=True))


def approx_distinct_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct posting accounts per UTC creation day."""
    s = read_statuses(spark, root)
    return (s.groupBy(utc_date(s.created_at).alias("day"))
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("long").alias("n_users")))


def approx_post_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of cleaned-token counts per language."""
    s = read_statuses(spark, root).where(F.col("text").isNotNull())
    tokens = distinct_posts(s.withColumn("tokens", F.size(split_words(clean_text(s.text)))), ("lang", "tokens"))
    q = F.percentile_approx("tokens", [0.5, 0.9], QUANTILE_ACCURACY)
    return (tokens.groupBy("lang").agg(q.alias("q"))
            .select("lang", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


# Reference SQL (DuckDB) over views named after the tables.
_WORDS = f"""
WITH {D.STOP_LIST},
words AS (SELECT s.*, unnest({D.without_stop(D.tokens(D.clean('s.text')))}) AS word FROM statuses s, stop)
"""

WORD_COUNTS_SQL = _WORDS + "SELECT word, count(*) AS n FROM words GROUP BY word"

KEEP_EMPTY_WORD_COUNTS_SQL = f"""
WITH {D.STOP_LIST},
words AS (SELECT unnest({D.without_stop(D.tokens(D.clean('s.text')))}) AS word FROM statuses s, stop),
empty AS (SELECT count(*) AS n FROM statuses s, stop
          WHERE s.text IS NOT NULL AND len({D.without_stop(D.tokens(D.clean('s.text')))}) = 0)
SELECT word, count(*) AS n FROM words GROUP BY word
UNION ALL
SELECT '' AS word, n FROM empty WHERE n > 0
"""

DAILY_WORD_COUNTS_SQL = _WORDS + "SELECT CAST(created_at AS DATE) AS day, word, count(*) AS n FROM words GROUP BY ALL"

TOP_WORDS_SQL = _WORDS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM words GROUP BY word)
QUALIFY rank <= 50
"""

TOP_WORDS_BY_LANGUAGE_SQL = _WORDS + """
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT lang, word, count(*) AS n FROM words GROUP BY lang, word)
QUALIFY rank <= 20
"""
