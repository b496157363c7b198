"""Row-level text operators that need a word list.

With an inlined list each operator is a single projection.  With a list too
large to inline, the work runs once per distinct cleaned text: the texts are
split into (position, word) rows, joined to the list on the word, reassembled
per text, and joined back.  Repeated texts (spam, re-deliveries) are thus
processed once, and no list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.sentiment import lexicon_score
from postlens.functions.text import remove_stop_words, split_words
from postlens.sources.wordlists import Lexicon, StopList


def with_stop_words_removed(df: DataFrame, clean_col: str, stop: StopList,
                            out_col: str = "stop_word_removed_text") -> DataFrame:
    """Add ``out_col``: ``clean_col`` without stop words (NULL stays NULL)."""
    if stop.inline:
        return df.withColumn(out_col, remove_stop_words(F.col(clean_col), stop.values))
    texts = df.select(F.col(clean_col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    kept = (texts.select("_t", F.posexplode(split_words(F.col("_t"))).alias("_pos", "word"))
            .join(stop.table, "word", "left_anti"))
    rebuilt = (kept.groupBy("_t")
               .agg(F.sort_array(F.collect_list(F.struct("_pos", "word"))).alias("_ws"))
               .select("_t", F.array_join(F.col("_ws.word"), " ").alias("_out")))
    joined = df.join(rebuilt, df[clean_col] == rebuilt["_t"], "left")
    out = F.when(F.col(clean_col).isNull(), F.lit(None)).otherwise(F.coalesce("_out", F.lit("")))
    return joined.withColumn(out_col, out).drop("_t", "_out")


def with_lexicon_score(df: DataFrame, clean_col: str, lexicon: Lexicon,
                       out_col: str = "score") -> DataFrame:
    """Add ``out_col``: sum of lexicon weights over the tokens of ``clean_col``."""
    if lexicon.inline:
        return df.withColumn(out_col, lexicon_score(split_words(F.col(clean_col)), lexicon.weights))
    texts = df.select(F.col(clean_col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    scored = (texts.select("_t", F.explode(split_words(F.col("_t"))).alias("word"))
              .join(lexicon.table, "word")
              .groupBy("_t").agg(F.sum("weight").cast("int").alias("_s")))
    joined = df.join(scored, df[clean_col] == scored["_t"], "left")
    out = F.when(F.col(clean_col).isNull(), F.lit(None)).otherwise(F.coalesce("_s", F.lit(0)))
    return joined.withColumn(out_col, out.cast("int")).drop("_t", "_s")


def not_stop_word(word: Column, stop: StopList) -> Column:
    """Predicate for an inlined stop list."""
    return ~word.isin(sorted(stop.values)) if stop.values else F.lit(True)


def drop_stop_rows(words: DataFrame, stop: StopList, word_col: str = "word") -> DataFrame:
    """Rows of ``words`` whose ``word_col`` is not a stop entry."""
    if stop.inline:
        return words.where(not_stop_word(F.col(word_col), stop))
    return words.join(stop.table.withColumnRenamed("word", word_col), word_col, "left_anti")
