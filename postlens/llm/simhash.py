"""Near-duplicate documents by SimHash fingerprints and covering hashing.

A fingerprint takes the majority, bit by bit, over the hashes of all word
shingles of a text.  To find all fingerprints within ``radius`` bits, each is
filed under 2^(radius+1) - 1 keys: the fingerprint under bit masks built so
that for any set of at most ``radius`` differing bits some mask hides them all.
Every close pair therefore shares a key; no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from postlens.llm.components import components
from postlens.llm.storage import keyed_rows, stored

HASH_SEED = 42
# Fingerprints compared within one task row; larger buckets are split into pairs of blocks.
BLOCK = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer.

    Words are runs of bytes other than ASCII white space, with A-Z lowered; a
    text shorter than a shingle is one shingle, one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(g, HASH_SEED) for g in grams], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def covering_masks(radius: int, seed: int = 1) -> list[int]:
    """Masks (signed 64-bit) such that any ``radius`` bit positions are all hidden by one of them.

    Bit i gets a random vector of radius + 1 bits; mask v shows the bits whose
    vector has an odd product with v.  Any ``radius`` vectors leave a common
    orthogonal v, whose mask hides those positions.
    """
    vectors = np.random.default_rng(seed).integers(1, 1 << (radius + 1), 64)
    masks = []
    for v in range(1, 1 << (radius + 1)):
        shown = sum(1 << i for i, m in enumerate(vectors) if bin(int(m) & v).count("1") % 2)
        masks.append(shown - (1 << 64) if shown >> 63 else shown)
    return masks


def near_stars(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links (smallest, member) that join the same fingerprints as all pairs within ``radius`` would."""
    left = np.sort(prints)
    while len(left) > 1:
        group, todo, left = [left[0]], [left[0]], left[1:]
        while todo and len(left):
            near = np.bitwise_count((left ^ todo.pop()).view(np.uint64)) <= radius
            found = left[near]
            group.extend(found)
            todo.extend(found)
            left = left[~near]
        first = min(group)
        yield from ((int(first), int(x)) for x in group if x != first)


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` connecting the distinct values of ``fp`` that lie within ``radius`` bits."""
    keys = [F.struct(F.lit(i).cast("byte").alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
            for i, m in enumerate(covering_masks(radius))]
    filed = prints.select("fp", F.explode(F.array(*keys)).alias("k")).select("fp", "k.mask", "k.key")
    buckets = stored(filed.groupBy("mask", "key").agg(
        F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1"), "buckets")
    pairs = buckets.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))

    # Larger buckets: split into blocks, and compare each pair of blocks on its own.
    large = buckets.where("n > 2").select("mask", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    blocks = (filed.join(large, ["mask", "key"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .groupBy("mask", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_list("fp").alias("fps")).select("fps"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = {link for fps in batch["fps"] for link in near_stars(np.asarray(fps, np.int64), radius)}
            yield pd.DataFrame(sorted(links), columns=["a", "b"], dtype="int64")

    return pairs.select("a", "b").union(blocks.mapInPandas(compare, "a long, b long"))


def grouped_rows(rows: DataFrame, shingle: int, radius: int) -> DataFrame:
    """For every row of ``rows`` (``row, doc_id, text``) its fingerprint ``fp`` and ``first``, the row its group is named by."""
    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    rows = stored(rows.select("row", "doc_id", simhash("text").alias("fp")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    prints = rows.groupBy("fp").agg(F.min(order).alias("first"))
    groups = components(close_links(prints, radius))
    labelled = prints.join(groups.toDF("fp", "component"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(labelled.drop("first").join(smallest, "component").select("fp", "first"), "fp")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: ``doc_id, fingerprint`` (16 hex digits) and
    ``component_id``, the smallest identifier reachable.  NULL and empty texts
    have fingerprint zero and are linked like any other.  Rows without an
    identifier keep their row; a group that has no identifier gets a NULL one.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"))
    return grouped_rows(rows, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest identifier.

    Rows count, not identifiers: a text stays if only another one under its identifier was a copy.
    All columns stay as they are, whatever their names.
    """
    rows = keyed_rows(docs, "documents")
    gone = (grouped_rows(rows.select("row", "doc.doc_id", "doc.text"), shingle, radius)
            .where("row != first.row").select("row"))
    return rows.join(gone, "row", "left_anti").select("doc.*")
