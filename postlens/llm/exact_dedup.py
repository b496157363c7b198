"""Exact de-duplication by a tree merge of sorted digest runs.

Every input partition forms a run, sorted by digest: one entry per distinct text, with the
row that stands for it and the number of copies.  Runs then merge in rounds, ``FAN_IN``
neighbours at a time, until one is left.  An entry's row is a struct, which Spark aggregates by
sorting, so each round sorts its runs by digest and merges them in that order.  A text with very many copies reaches
each merge as at most ``FAN_IN`` entries, and the outcome travels back to the
rows by (digest, run), so no task ever holds all copies of a hot text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import keyed_rows, stored

# Runs merged per round: three binary rounds of a binomial tree in one.
FAN_IN = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENTRY = ("digest", "n_bytes")  # entries are equal only if both agree


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def merge_runs(runs: DataFrame, n_runs: int) -> DataFrame:
    """One entry per distinct text over all runs: ``digest, n_bytes, best, group_size``, the smallest ``best`` kept."""
    while n_runs > 1:
        n_runs = -(-n_runs // FAN_IN)
        runs = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
                .groupBy("run", *ENTRY).agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
    return runs.drop("run")


def judged_rows(rows: DataFrame, keep: str) -> DataFrame:
    """For every row of ``rows`` (``row, doc_id, text``) its group: ``best``, the row that stays, and ``group_size``."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    normal = ascii_lower(F.col("text")).cast("binary")
    rows = stored(rows.select(
        "row", "doc_id", F.unhex(F.sha2(normal, 256)).alias("digest"), F.octet_length(normal).alias("n_bytes"),
        F.spark_partition_id().alias("run")), "digests")
    value = -F.col("doc_id") if keep == "largest" else F.col("doc_id")
    order = F.struct(F.col("doc_id").isNull(), value.alias("order"), "row", "doc_id")
    runs = rows.groupBy("run", *ENTRY).agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    verdicts = runs.select("run", *ENTRY).join(merge_runs(runs, n_runs), [*ENTRY])
    return rows.join(verdicts, ["run", *ENTRY])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Group the documents whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  ``keep`` chooses whether the smallest or the largest
    identifier (a number) of a group stays.  NULL text counts as empty.  ``kept`` is true for exactly
    one row of each group, also where an identifier repeats.  A row without an
    identifier stays only if no row of its group has one; ``keep_id`` is NULL then.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"))
    return judged_rows(rows, keep).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns stay as they are, whatever their names."""
    rows = keyed_rows(docs, "documents")
    gone = judged_rows(rows.select("row", "doc.doc_id", "doc.text"), keep).where("row != best.row").select("row")
    return rows.join(gone, "row", "left_anti").select("doc.*")
