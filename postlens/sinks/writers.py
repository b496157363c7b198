"""Writers: whole-table replace, keyed upsert and plain-text export.

Every writer is idempotent: rerunning it over the same input leaves the same
files, so a job retried after a lost executor or a failed attempt is safe.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.session import work_path


def replace_table(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to ``path``, replacing what is there, and return the written table."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)


def write_text_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one text line per row to a folder of its own (replaced on rerun)."""
    lines.select(line_col).write.mode("overwrite").text(path)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def upsert_by_key(spark: SparkSession, updates: DataFrame, target_path: str, key: str,
                  order_col: str | None = None, partition_col: str | None = None) -> DataFrame:
    """Merge ``updates`` into the Parquet table at ``target_path`` by ``key``.

    A new key is inserted, an existing one replaced.  Within ``updates`` one
    row per key wins: the greatest ``order_col`` if given, otherwise the
    greatest row as a whole (a deterministic choice for equal-content copies).
    Merging the same input again gives the same table.

    Every merge writes a new version folder and then records it by appending to
    the ``_versions`` log, so a failure leaves the previous version readable.
    Without ``partition_col`` a version is the whole table; read it with
    ``read_upserted``.  With it, a version holds only the partitions that the merge touches
    -- those of the updates and those that held an updated key -- and the log
    names each partition's newest version; read it with ``read_upserted_partitions``.
    """
    cols = updates.columns
    rank = F.struct(*([order_col] if order_col else []), *cols)
    latest = (updates.groupBy(key).agg(F.max(rank).alias("_r"))
              .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))
    if partition_col is not None:
        return _upsert_partitions(spark, latest, target_path, key, partition_col)
    version = current_version(spark, target_path)
    if version is not None:
        current = spark.read.schema(updates.schema).parquet(f"{target_path}/v={version}")
        merged = current.join(latest.select(key), key, "left_anti").unionByName(latest)
        version += 1
    else:
        merged, version = latest, 0
    data_path = f"{target_path}/v={version}"
    merged.repartition(key).write.mode("overwrite").parquet(data_path)
    spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").parquet(
        f"{target_path}/_versions")
    return spark.read.schema(updates.schema).parquet(data_path)


def _upsert_partitions(spark: SparkSession, latest: DataFrame, target_path: str, key: str,
                       partition_col: str) -> DataFrame:
    # The updates are read several times below: compute them once.
    latest = replace_table(latest, work_path(spark, "upsert_updates", fresh=True))
    current = read_upserted_partitions(spark, target_path, latest.schema, partition_col)
    holding = current.join(latest.select(key), key, "left_semi")
    touched = [r[0] for r in latest.select(partition_col).union(holding.select(partition_col)).distinct().collect()]
    if touched:
        version = (current_version(spark, target_path) or 0) + 1
        kept = current.where(_among(F.col(partition_col), touched)).join(latest.select(key), key, "left_anti")
        (kept.unionByName(latest).hint("rebalance", partition_col).write.mode("overwrite")
         .partitionBy(partition_col).parquet(f"{target_path}/_version={version}"))
        log = StructType([latest.schema[partition_col]]).add("version", "long")
        spark.createDataFrame([(value, version) for value in touched], log).coalesce(1).write.mode("append").parquet(
            f"{target_path}/_versions")
    return read_upserted_partitions(spark, target_path, latest.schema, partition_col)


def _among(col: Column, values: list) -> Column:
    """True where ``col`` is one of ``values``, which may hold None."""
    found = F.coalesce(col.isin([v for v in values if v is not None]), F.lit(False))
    return found | col.isNull() if None in values else found


def read_upserted_partitions(spark: SparkSession, target_path: str, schema: StructType,
                             partition_col: str) -> DataFrame:
    """The current rows of a table upserted with ``partition_col``; none before the first merge."""
    if not _path_exists(spark, f"{target_path}/_versions"):
        return spark.createDataFrame([], schema)
    newest = defaultdict(list)
    for value, version in (spark.read.parquet(f"{target_path}/_versions")
                           .groupBy(partition_col).agg(F.max("version")).collect()):
        newest[version].append(value)
    current = reduce(or_, [(F.col("_version") == version) & _among(F.col(partition_col), values)
                           for version, values in newest.items()])
    return spark.read.schema(schema).parquet(target_path).where(current).select(*schema.names)


def current_version(spark: SparkSession, target_path: str) -> int | None:
    """The last recorded version of an upserted table, or None before the first merge."""
    if not _path_exists(spark, f"{target_path}/_versions"):
        return None
    return spark.read.parquet(f"{target_path}/_versions").agg(F.max("version")).first()[0]


def read_upserted(spark: SparkSession, target_path: str, schema=None) -> DataFrame | None:
    """The current version of an upserted table, or None if nothing was merged yet."""
    version = current_version(spark, target_path)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{target_path}/v={version}")
