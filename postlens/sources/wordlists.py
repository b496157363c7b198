"""Stop lists and sentiment lexicons.

A word list is read as a table.  When it holds at most ``inline_limit``
distinct entries (checked with a bounded action before anything is
collected) it is inlined into the plan as a literal set or map, which turns
membership into a hash-set probe inside generated code and needs no join.
Larger lists stay tables, and the operators fall back to joins on the word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import read_table

# Entries above which a list is joined instead of inlined.  A literal of this
# many short words is a few megabytes in every task's plan.
INLINE_LIMIT = 50_000


@dataclass(frozen=True)
class StopList:
    """Distinct stop entries, compared exactly (no trimming or case folding)."""

    table: DataFrame
    values: frozenset | None  # set when small enough to inline

    @property
    def inline(self) -> bool:
        return self.values is not None


@dataclass(frozen=True)
class Lexicon:
    """Sentiment word weights."""

    table: DataFrame  # word string, weight int
    weights: dict | None  # set when small enough to inline

    @property
    def inline(self) -> bool:
        return self.weights is not None


def stop_list_from(df: DataFrame, inline_limit: int = INLINE_LIMIT) -> StopList:
    """Stop list from a DataFrame with a ``word`` column.

    The probe reads at most ``inline_limit + 1`` raw rows (one stage, no
    shuffle); only a table with more rows than that is de-duplicated on the
    cluster before deciding.
    """
    words = df.select("word").where(F.col("word").isNotNull())
    table = words.distinct()
    probe = words.limit(inline_limit + 1).collect()
    if len(probe) > inline_limit:
        probe = table.limit(inline_limit + 1).collect()
    if len(probe) <= inline_limit:
        return StopList(table, frozenset(r.word for r in probe))
    return StopList(table, None)


def lexicon_from(df: DataFrame, inline_limit: int = INLINE_LIMIT) -> Lexicon:
    """Lexicon from a DataFrame with ``word`` and ``weight`` columns; of a repeated word the largest weight counts."""
    table = (df.where(F.col("word").isNotNull() & F.col("weight").isNotNull())
             .groupBy("word").agg(F.max(F.col("weight").cast("int")).alias("weight")))
    probe = table.limit(inline_limit + 1).collect()
    if len(probe) <= inline_limit:
        return Lexicon(table, {r.word: r.weight for r in probe})
    return Lexicon(table, None)


def read_stop_list(spark: SparkSession, root: str, inline_limit: int = INLINE_LIMIT) -> StopList:
    return stop_list_from(read_table(spark, root, "stop_words"), inline_limit)


def read_lexicon(spark: SparkSession, root: str, inline_limit: int = INLINE_LIMIT) -> Lexicon:
    return lexicon_from(read_table(spark, root, "lexicon"), inline_limit)


def read_stop_file(spark: SparkSession, path: str, inline_limit: int = INLINE_LIMIT) -> StopList:
    """Stop list from a text file, one entry per line, kept exactly as written."""
    return stop_list_from(spark.read.text(path).withColumnRenamed("value", "word"), inline_limit)


def stop_list_of(spark: SparkSession, words, inline_limit: int = INLINE_LIMIT) -> StopList:
    """Stop list from Python strings (for callers with their own list)."""
    df = spark.createDataFrame([(w,) for w in words], "word string")
    return stop_list_from(df, inline_limit)


def lexicon_of(spark: SparkSession, weights: dict, inline_limit: int = INLINE_LIMIT) -> Lexicon:
    df = spark.createDataFrame(list(weights.items()), "word string, weight int")
    return lexicon_from(df, inline_limit)
