"""Enrichment of posts into the six-field record.

One stateless projection, shared by batch and streaming: the language filter
comes first so it reaches the Parquet scan, and every field is a built-in
expression, so the whole record is computed in one stage with no shuffle
(when the word lists are inlined).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.geo import geo_info
from postlens.functions.sentiment import polarity, polarity_name
from postlens.functions.text import clean_text
from postlens.functions.time import iso_utc
from postlens.operators.textops import with_lexicon_score, with_stop_words_removed
from postlens.sources.wordlists import Lexicon, StopList

# Intent given when no intent model is applied.
UNKNOWN_INTENT = "UnKnown"

ENRICHED_COLUMNS = ("post_id", "created_at", "geo_info", "text", "stop_word_removed_text",
                    "intents", "sentiment")


def scored(posts: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Adds ``clean``, ``score``, ``polarity`` and ``sentiment`` from the lexicon.

    The score reads the cleaned text with stop words still in it, so negations
    such as ``not`` that a stop list would remove are still seen.
    """
    df = posts.withColumn("clean", clean_text(F.col(text_col)))
    df = with_lexicon_score(df, "clean", lexicon, "score")
    return (df.withColumn("polarity", polarity(F.col("score")))
              .withColumn("sentiment", polarity_name(F.col("polarity"))))


def enrich_posts(posts: DataFrame, stop: StopList, lexicon: Lexicon, lang: str | None = "en",
                 intents: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The enriched record of every post whose ``lang`` equals ``lang`` exactly.

    ``intents`` defaults to the constant ``UnKnown``; pass a column (from a
    model's prediction) to tag real intents.  ``keep`` names further columns to pass on.
    """
    if lang is not None:
        posts = posts.where(F.col("lang") == lang)
    df = posts.select(
        "post_id",
        iso_utc(F.col("created_at")).alias("created_at"),
        geo_info(F.col("place_name"), F.col("country"), F.col("latitude"), F.col("longitude")).alias("geo_info"),
        clean_text(F.col("text")).alias("text"),
        (intents if intents is not None else F.lit(UNKNOWN_INTENT)).alias("intents"),
        *keep,
    )
    df = with_stop_words_removed(df, "text", stop)
    df = with_lexicon_score(df, "text", lexicon, "_score")
    df = df.withColumn("sentiment", polarity_name(polarity(F.col("_score"))))
    return df.select(*ENRICHED_COLUMNS, *keep)


def record_line() -> Column:
    """The record-print form ``Extract(f1,...,f6)``; NULL fields print as ``null``."""
    fields = [F.coalesce(F.col(c), F.lit("null")) for c in ENRICHED_COLUMNS[1:]]
    parts = [F.lit("Extract(")]
    for i, f in enumerate(fields):
        parts += ([F.lit(",")] if i else []) + [f]
    return F.concat(*parts, F.lit(")"))


def report_line() -> Column:
    """The six-label report line of an enriched record; NULL fields print as ``null``."""
    labels = [("Date: ", "created_at"), (" | Text: ", "text"), (" | GeoInfo: ", "geo_info"),
              (" | StopWordRemoved: ", "stop_word_removed_text"), (" | Intents: ", "intents"),
              (" | sentiment: ", "sentiment")]
    parts = []
    for label, c in labels:
        parts += [F.lit(label), F.coalesce(F.col(c), F.lit("null"))]
    return F.concat(*parts)
