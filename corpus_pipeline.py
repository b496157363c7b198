"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``, where
``sf_dir`` is the folder of Parquet tables the documents came from, and returns
the documents it keeps; the last one returns the packed pieces.  ``run``
writes every step's result to shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import exact_dedup, packing, personal_data, queries, simhash, toxicity
from postlens.llm.storage import stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents scored toxic by a model learnt from the ``labels`` table."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, queries.read(spark, sf_dir, "labels")))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask e-mail and IP addresses, card and phone numbers in the texts."""
    return personal_data.mask_personal_data(docs, personal_data.train_field(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences.

    The Python workers of the steps before still hold memory, so this one remembers fewer words.
    """
    path = queries.tokenizer_path("word_bpe_49k.json")
    return packing.pack_documents(docs, packing.read_tokenizer(path), memo_bytes=64 << 20)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
