"""Which labelled rows a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: Column) -> Column:
    """True for the quarter of identifiers kept for evaluation; the same on every run."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fixed_order(id_col: str, salt: int = 0) -> Column:
    """A fixed pseudo-random order of rows, to take bounded samples by."""
    return F.xxhash64(F.lit(salt), F.col(id_col))


def sample_texts(docs: DataFrame, chosen: DataFrame, bound: int) -> list:
    """Rows of ``docs`` whose ``doc_id`` is among the at most ``bound`` rows of ``chosen``, with its columns."""
    return docs.join(F.broadcast(chosen.limit(bound)), "doc_id").collect()
