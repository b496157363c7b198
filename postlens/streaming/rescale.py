"""Moving the running word count to another number of partitions.

Spark fixes the partitions of a stream's totals with its first batch.  To change them, the saved totals and
the names of the files they cover are carried over to a new checkpoint.  A run started there begins with these totals and passes over
the covered files without opening them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.sinks.batches import file_system


def _numbered(spark: SparkSession, folder: str) -> list[int]:
    fs, path = file_system(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n) for n in names if n.isdigit())


def carried(spark: SparkSession, checkpoint_dir: str) -> tuple[DataFrame, DataFrame] | None:
    """The totals (``word, n``) and files (``path``) that were carried over to a checkpoint, if any."""
    fs, done = file_system(spark, f"{checkpoint_dir}/carried/files/_SUCCESS")
    if not fs.exists(done):
        return None
    return (spark.read.schema(schemas.WORD_COUNTS).parquet(f"{checkpoint_dir}/carried/totals"),
            spark.read.schema("path string").parquet(f"{checkpoint_dir}/carried/files"))


def counted_files(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The ``path`` of every file in the finished batches of a stream."""
    batches = _numbered(spark, f"{checkpoint_dir}/commits")
    files = spark.createDataFrame([], "path string")
    if batches:
        # The last finished batch names, for each source, the last entry of its log of files.
        lines = [r["value"] for r in spark.read.text(f"{checkpoint_dir}/offsets/{batches[-1]}", wholetext=True).collect()][0]
        for i, offset in enumerate(lines.splitlines()[2:]):
            if offset != "-":
                log = spark.read.text(f"{checkpoint_dir}/sources/{i}").select(
                    F.from_json("value", "path string, batchId long").alias("entry")).select("entry.*")
                files = files.union(log.where(F.col("batchId") <= json.loads(offset)["logOffset"]).select(
                    # Rows name a local file with one slash where the log has three.
                    F.regexp_replace("path", "^([a-z]+):///", "$1:/").alias("path")))
    return files


def carry_word_counts(spark: SparkSession, old_checkpoint: str, new_checkpoint: str) -> None:
    """Carry the totals of a stopped word count over to ``new_checkpoint``, where no stream has run yet.

    Start the count there with the number of ``state_partitions`` it is to have.  The old checkpoint stays as it is.
    """
    if _numbered(spark, f"{new_checkpoint}/offsets"):
        raise ValueError(f"a stream has already run with the checkpoint {new_checkpoint}")
    before, files = carried(spark, old_checkpoint), counted_files(spark, old_checkpoint)
    if before:
        files = files.union(before[1])
    if _numbered(spark, f"{old_checkpoint}/commits"):
        totals = spark.read.format("statestore").load(old_checkpoint)
        value = totals.schema["value"].dataType.names[0]
        totals = totals.select("key.word", F.col(f"value.{value}").alias("n"))
    else:
        totals = before[0] if before else spark.createDataFrame([], schemas.WORD_COUNTS)
    totals.write.mode("overwrite").parquet(f"{new_checkpoint}/carried/totals")
    files.distinct().write.mode("overwrite").parquet(f"{new_checkpoint}/carried/files")


def not_counted(files: DataFrame) -> Column:
    """True for rows of files not among ``files``.

    Spark applies this to the list of files, before it opens any.  Its file source keeps
    the names of all files it has seen in the same way.
    """
    return ~F.col("_metadata.file_path").isin([r["path"] for r in files.collect()])
