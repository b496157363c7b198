"""Readers for the landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_statuses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "statuses")


def read_status_json(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_json")


def read_labelled_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labelled_lines")


def read_labelled_text(spark: SparkSession, path: str) -> DataFrame:
    """Labelled lines from plain text files, one example per line: ``line_id, value``.

    The id is a hash of the line, so a line keeps its side of a train/test split
    however the files are cut up; repeated lines share one id.
    """
    return spark.read.text(path).select(F.xxhash64("value").alias("line_id"), "value")


def read_scorer_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scorer_responses")
