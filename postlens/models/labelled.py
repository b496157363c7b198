"""Labelled training lines, the seeded train/test split and long-form features."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import split_chars, split_words

# Intent codes: the four intent words of the training file and their codes;
# every other label word (chat, question, ...) is code 0.
INTENT_CODES = {"buying": 1, "suggestion": 2, "advice": 3, "help": 4}
# Names given to predicted intent codes; code 0 is the unknown intent.
INTENT_NAMES = {0: "UnKnown", 1: "buying", 2: "suggestion", 3: "advice", 4: "help"}

TRAIN_SHARE = 0.6
DEFAULT_SEED = 42
# Slots of the hashed word features.
HASH_SLOTS = 1 << 20


def intent_code(label_name: Column) -> Column:
    """Intent code of a lower-cased label word (0 for anything unknown)."""
    code = F.lit(0)
    for name, value in INTENT_CODES.items():
        code = F.when(label_name == name, value).otherwise(code)
    return code


def intent_name(code: Column) -> Column:
    """Intent name of a code; NULL stays NULL."""
    out = F.lit(None).cast("string")
    for value, name in INTENT_NAMES.items():
        out = F.when(code == value, name).otherwise(out)
    return out


def parse_lines(lines: DataFrame) -> DataFrame:
    """``line_id, label_name, text, label`` from raw ``line_id, value`` lines.

    The whole line is lower-cased and split on white-space runs (leading white
    space ignored); the first piece is the label word and the rest, joined by
    single spaces, the text.  Blank lines are dropped.
    """
    words = split_words(F.lower(F.col("value")))
    parsed = lines.select("line_id", words.alias("_w")).where(F.size("_w") > 0)
    return parsed.select(
        "line_id",
        F.col("_w")[0].alias("label_name"),
        F.array_join(F.slice("_w", 2, F.greatest(F.size("_w") - 1, F.lit(0))), " ").alias("text"),
        intent_code(F.col("_w")[0]).alias("label"),
    )


def split_hash(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """First 8 hex digits of MD5("<seed>:<key>") as a fraction of 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("long") / F.lit(float(1 << 32))


def split_of(key: Column, seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """``train`` or ``test`` for a row key; the same for every run and partitioning."""
    return F.when(split_hash(key, seed) < train_share, "train").otherwise("test")


def with_split(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return df.withColumn("split", split_of(F.col(key), seed))


def term_frequencies(rows: DataFrame, key: str = "line_id", text_col: str = "text") -> DataFrame:
    """``key, term, tf``: counts of white-space separated terms per row."""
    terms = rows.select(key, F.explode(split_words(F.col(text_col))).alias("term"))
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def char_frequencies(rows: DataFrame, key: str = "line_id", text_col: str = "text") -> DataFrame:
    """``key, ch, tf``: counts of Unicode code points per row, spaces included."""
    chars = rows.select(key, F.explode(split_chars(F.col(text_col))).alias("ch"))
    return chars.groupBy(key, "ch").agg(F.count(F.lit(1)).alias("tf"))


def hashed_frequencies(rows: DataFrame, key: str = "line_id", text_col: str = "text",
                       slots: int = HASH_SLOTS) -> DataFrame:
    """``key, slot, tf``: term counts hashed into ``slots`` (MurmurHash3, seed 42).

    Uses the same hashing transformer as the hashed model, so the slots agree
    with it; the sparse vector is unpacked into rows without leaving the JVM.
    """
    terms = rows.select(key, split_words(F.col(text_col)).alias("_terms"))
    vec = HashingTF(inputCol="_terms", outputCol="_v", numFeatures=slots).transform(terms)
    parts = F.from_json(F.to_json(F.struct("_v")), "_v struct<indices: array<int>, values: array<double>>")["_v"]
    unpacked = vec.select(key, parts.alias("_p"))
    pairs = unpacked.select(key, F.posexplode("_p.indices").alias("_i", "slot"), "_p")
    tf = F.element_at(F.col("_p.values"), F.col("_i") + 1).cast("long")
    return pairs.select(key, "slot", tf.alias("tf"))


def colliding_terms(known: DataFrame, terms: DataFrame, slots: int = HASH_SLOTS) -> DataFrame:
    """The distinct ``term`` of ``terms`` whose slot a different term of ``known`` fills.

    Each distinct term is hashed once, and a slot needs only its smallest and largest known term to decide.
    """
    def placed(df: DataFrame) -> DataFrame:
        return hashed_frequencies(df.select("term").distinct().withColumn("text", F.col("term")), "term", "text", slots)

    filled = placed(known).groupBy("slot").agg(F.min("term").alias("first"), F.max("term").alias("last"))
    return placed(terms).join(filled, "slot").where("term != first or term != last").select("term")
