"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table of its own and return the written table.

    It cuts the lineage: later steps read the files from shared storage, so a
    lost executor costs no recomputation of the steps before.
    """
    path = work_path(df.sparkSession, f"llm/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_rows(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` as a stored table of ``doc``, a struct of all its columns, and ``row``, a key of each row's own.

    Inside the struct no column name can clash with, or be mistaken for, one of an operator's.
    """
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), name)
