"""Ready-made jobs over a folder of Parquet tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    exact_dedup,
    language_id,
    packing,
    personal_data,
    pieces,
    sharding,
    simhash,
    token_alignment,
    toxicity,
    vector_search,
    warc,
)
from postlens.session import work_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by SimHash over 4-word shingles within 4 bits."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=4, radius=4)


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of its equal texts: that with the largest identifier."""
    return exact_dedup.exact_duplicates(read(spark, root, "documents"), keep="largest")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and positions.

    The ``n_`` columns and ``base_sha256`` describe the pattern finds alone;
    ``spans`` also lists what the random field adds.
    """
    docs = read(spark, root, "documents")
    found = personal_data.personal_data(docs, personal_data.train_field(docs))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def packed_documents(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents as tokens in training sequences of 2048: every piece's place and a checksum of its ids."""
    tokenizer = packing.read_tokenizer(tokenizer_path("word_bpe_49k.json", tokenizer_folder))
    return packing.pack_documents(read(spark, root, "documents"), tokenizer).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones that are not held out."""
    docs = read(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, read(spark, root, "labels")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    path = work_path(spark, "llm/warc", fresh=True)
    warc.write_warc(read(spark, root, "pages"), path)
    # A response is measured by the payload that comes back; a revisit has its headers only.
    payload = F.col("payload").cast("binary")
    return warc.read_warc(spark, path).select(
        warc.page_of(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length(payload).cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(warc.base32_sha1(payload), "payload_digest").alias("payload_digest"), "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours, by inner product, of every twentieth embedding among all others."""
    return vector_search.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the tagged ones that are not held out."""
    docs = read(spark, root, "documents")
    return language_id.identify_languages(docs, language_id.train(docs))


def piece_encoded_documents(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document encoded with a SentencePiece model and decoded again.

    ``restored`` tells whether decoding gives the text back.
    """
    model = pieces.read_pieces(tokenizer_path("piece_bpe_32k.model", tokenizer_folder))
    return pieces.encode_documents(read(spark, root, "documents"), *model, verify=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32", "restored")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards whose numbers of rows are at most one apart.

    ``grown_shard`` is NULL: where balance is guaranteed, a row's shard depends on the other rows too.
    """
    return sharding.shard_documents(read(spark, root, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_documents(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a piece model line up in every document."""
    words = packing.read_tokenizer(tokenizer_path("byte_bpe_50k.json", tokenizer_folder))
    with open(tokenizer_path("piece_bpe_32k.model", tokenizer_folder), "rb") as file:
        return token_alignment.align_tokenizers(read(spark, root, "documents"), words, file.read())[0]
