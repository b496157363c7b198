"""Cleaning, tokenising, stop-word removal, location, time and sentiment on small
hand-made rows, including the odd ones (NULL, empty, link only, tabs, emoji)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.functions.geo import geo_info, plain_decimal
from postlens.functions.sentiment import lexicon_score, polarity, polarity_name
from postlens.functions.text import clean_text, remove_stop_words, split_chars, split_words
from postlens.functions.time import iso_utc, utc_date

STOP = ["a", "and", "i", "is", "not", "the", "this", "don't"]
LEXICON = {"love": 1, "great": 1, "good": 1, "awful": -1, "bad": -1, "junk": -1}

# (input, cleaned, without stop words)
CASES = [
    ("I LOVE this phone!!! https://t.co/x so much", "i love this phone", "love phone"),
    ("RT @Sam_99: don't buy #junk", "rt sam dont buy junk", "rt sam dont buy junk"),
    ("https://t.co/only", "", ""),
    ("This is the", "this is the", ""),
    ("see http://a.io/b1 HTTPS://X.Y", "see httpaiob httpsxy", "see httpaiob httpsxy"),
    ("Café 4 you 😀", "caf  you", "caf you"),
    ("\tgood good\nphone\n", "good good\nphone", "good good phone"),
    ("not good", "not good", "good"),
    ("Hola señor phone", "hola seor phone", "hola seor phone"),
    ("", "", ""),
    ("https", "", ""),
    ("\x0b\x0c  spaced\r\n", "spaced", "spaced"),
    (None, None, None),
]


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")


def test_clean_and_remove(cases):
    out = cases.select("i", clean_text(F.col("t")).alias("c")).select(
        "i", "c", remove_stop_words(F.col("c"), STOP).alias("r")).orderBy("i").collect()
    for row, (_, cleaned, removed) in zip(out, CASES):
        assert row.c == cleaned
        assert row.r == removed


def test_cleaning_laws(cases):
    once = cases.select("t", clean_text(F.col("t")).alias("c"))
    rows = once.select("t", "c", clean_text(F.col("c")).alias("cc")).collect()
    for r in rows:
        if r.c is None:
            continue
        if "https" in r.t.lower() and "https" not in r.t:
            # An upper-case HTTPS link is not cut, and lower-cases to "https".
            assert "https" in r.c
            continue
        assert r.cc == r.c  # idempotent
        assert "https" not in r.c
        assert r.c == r.c.strip(" \t\n\x0b\x0c\r")
        assert all(ch.isascii() and (ch.isalpha() or ch in " \t\n\x0b\x0c\r") for ch in r.c)


def test_split_words_and_chars(spark):
    df = spark.createDataFrame([("  a\tb  c ",), ("",), ("   ",), (None,), ("é😀 x",)], "t string")
    rows = df.select(split_words(F.col("t")).alias("w"), split_chars(F.col("t")).alias("c")).collect()
    assert rows[0].w == ["a", "b", "c"]
    assert rows[1].w == [] and rows[2].w == []
    assert rows[3].w is None
    assert rows[4].c == ["é", "😀", " ", "x"]


def test_geo_info_example_and_fallbacks(spark):
    df = spark.createDataFrame(
        [("Porto, Portugal", "Portugal", 41.25, -8.5), (None, "X", None, 1.0), ("P", None, 0.0, 0.0),
         (None, None, 0.000512, 12345678.0)],
        "p string, c string, lat double, lon double")
    rows = df.select(geo_info(F.col("p"), F.col("c"), F.col("lat"), F.col("lon")).alias("g")).collect()
    assert rows[0].g == "Place: Porto, Portugal; Country: Portugal; latlon: 41.25,-8.5"
    assert rows[1].g == "Place: PLACE NAME NOT FOUND; Country: X; latlon: COORDINATES NOT FOUND"
    assert rows[2].g == "Place: P; Country: COUNTRY NAME NOT FOUND; latlon: 0.0,0.0"
    assert rows[3].g.endswith("latlon: 0.000512,12345678.0")


@pytest.mark.parametrize("value", [41.25, -8.5, 0.0, 0.000512, -1.5e-5, 1e7, 12345678.9, 1e21, 1e-10, 90.0])
def test_plain_decimal_reads_back(spark, value):
    text = spark.createDataFrame([(value,)], "x double").select(plain_decimal(F.col("x"))).first()[0]
    assert "E" not in text and "." in text
    assert float(text) == value


def test_time_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = spark.sql("SELECT timestamp'2018-10-10 23:19:24 UTC' AS ts")
        row = ts.select(iso_utc(F.col("ts")).alias("s"), utc_date(F.col("ts")).alias("d")).first()
        assert row.s == "2018-10-10T23:19:24Z"
        assert row.d == dt.date(2018, 10, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_lexicon_score_reads_stop_words(spark):
    df = spark.createDataFrame([("not good",), ("awful, so bad",), ("love it, great",), ("",), (None,),
                                ("good good junk",)], "t string")
    words = split_words(clean_text(F.col("t")))
    rows = df.select(lexicon_score(words, LEXICON).alias("s")).select(
        "s", polarity(F.col("s")).alias("p"), polarity_name(polarity(F.col("s"))).alias("n")).collect()
    assert [r.s for r in rows] == [1, -2, 2, 0, None, 1]
    assert [r.n for r in rows] == ["positive", "negative", "positive", "neutral", None, "positive"]


def test_unmatchable_stop_words(spark, scratch_dir):
    import os

    from postlens.plans.posts import unmatchable_stop_words

    # A made-up stop-word table with raw-file oddities.
    entries = ["the", "the", "don't", "The", "you ", "in\tthe", "you\n", "x\r", "", "abc"]
    root = os.path.join(scratch_dir, "tables")
    spark.createDataFrame([(w,) for w in entries], "word string").write.parquet(os.path.join(root, "stop_words.parquet"))
    got = {r.word: (r.can_match, r.n_entries) for r in unmatchable_stop_words(spark, root).collect()}
    assert got == {"the": (True, 2), "don't": (False, 1), "The": (False, 1), "you ": (False, 1),
                   "in\tthe": (False, 1), "you\n": (False, 1), "x\r": (False, 1), "": (False, 1), "abc": (True, 1)}
