"""Word occurrences and counts.

Counting explodes the cleaned tokens first and filters stop words after, so
the filter is a plain predicate in generated code (not an interpreted array
lambda), and feeds a partial hash aggregate before the shuffle on the word.
Hot words -- a spam account repeating the same text -- are therefore summed
map-side and cross the shuffle once per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import clean_text, split_words
from postlens.functions.time import utc_date
from postlens.operators.textops import drop_stop_rows, with_stop_words_removed
from postlens.sources.wordlists import StopList


def word_occurrences(posts: DataFrame, stop: StopList, keep: tuple[str, ...] = (),
                     text_col: str = "text") -> DataFrame:
    """One row per non-stop token occurrence of the cleaned text, with ``keep`` columns."""
    words = posts.select(*keep, F.explode(split_words(clean_text(F.col(text_col)))).alias("word"))
    return drop_stop_rows(words, stop)


def count_words(words: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``n`` = occurrences per ``by`` + word."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(posts: DataFrame, stop: StopList) -> DataFrame:
    """All-time count of every non-stop word: ``word, n``."""
    return count_words(word_occurrences(posts, stop))


def empty_post_counts(posts: DataFrame, stop: StopList, text_col: str = "text") -> DataFrame:
    """Rows with non-NULL text and no word left after stop-word removal, counted
    under the empty word, as a running count that splits an empty text into one
    empty token reports them."""
    cleaned = posts.where(F.col(text_col).isNotNull()).select(clean_text(F.col(text_col)).alias("_clean"))
    rest = with_stop_words_removed(cleaned, "_clean", stop, "_rest")
    return (rest.where(F.col("_rest") == "").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 0).select(F.lit("").alias("word"), "n"))


def daily_word_counts(posts: DataFrame, stop: StopList) -> DataFrame:
    """Word counts per UTC day of creation: ``day, word, n``."""
    words = word_occurrences(posts.withColumn("day", utc_date(F.col("created_at"))), stop, keep=("day",))
    return count_words(words, by=("day",))


def ranked(df: DataFrame, k: int, order: list, by: tuple[str, ...] = (),
           rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per ``by`` group in ``order``, numbered from 1.

    With no group the top k is taken first (a bounded per-partition top-k), so
    only k rows are ever numbered in one place.  With groups, Spark's window
    group limit keeps at most k rows per group before the shuffle.
    """
    if not by:
        top = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def top_words(counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most used words: ``rank, word, n`` (ties broken by word)."""
    return ranked(counts, k, [F.desc("n"), F.asc("word")]).select("rank", "word", "n")


def top_words_by(posts: DataFrame, stop: StopList, by: str, k: int = 20) -> DataFrame:
    """The ``k`` most used words per value of ``by``: ``by, rank, word, n``."""
    counts = count_words(word_occurrences(posts, stop, keep=(by,)), by=(by,))
    return ranked(counts, k, [F.desc("n"), F.asc("word")], by=(by,)).select(by, "rank", "word", "n")
