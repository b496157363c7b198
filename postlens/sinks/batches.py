"""Tables that a stream writes batch by batch, and that are merged while they grow.

A table is a folder of folders: ``batch_id=7`` holds one batch and ``merged=0-6`` all rows of the batches 0 to 6
in fewer files.  A folder counts once its write has finished, and it hides every folder whose batches it covers.  So a
reader finds each row once at any time: before a merge, during it, and after one that broke off.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TARGET_BYTES = 128 << 20  # of one merged file, about


@dataclass(frozen=True)
class Segment:
    """A finished folder with the rows of the batches ``first`` to ``last``."""

    first: int
    last: int
    path: str
    merged: bool
    n_bytes: int
    n_files: int

    def hides(self, other: Segment) -> bool:
        covers = self.first <= other.first and other.last <= self.last
        return covers and (self.last - self.first, self.merged) > (other.last - other.first, other.merged)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as its own kind of object."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def segments(spark: SparkSession, root: str) -> list[Segment]:
    """The folders that make up the table in ``root`` now, oldest first."""
    fs, folder = file_system(spark, root)
    found = []
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        kind, _, batches = status.getPath().getName().partition("=")
        if kind not in ("batch_id", "merged") or not fs.exists(file_system(spark, f"{status.getPath()}/_SUCCESS")[1]):
            continue
        first, _, last = batches.partition("-")
        parts = [f.getLen() for f in fs.listStatus(status.getPath()) if not f.getPath().getName().startswith(("_", "."))]
        found.append(Segment(int(first), int(last or first), str(status.getPath()), kind == "merged", sum(parts), len(parts)))
    return sorted((s for s in found if not any(o.hides(s) for o in found)), key=lambda s: s.first)


def read_batches(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """The rows of all finished batches; none if there is no batch yet and a ``schema`` is given."""
    live = [s.path for s in segments(spark, root)]
    if not live and schema is not None:
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt) if schema is None else spark.read.format(fmt).schema(schema)
    return reader.load(live or root)


def merge_batches(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES, fmt: str = "parquet",
                  combine: Callable[[DataFrame], DataFrame] | None = None) -> list[Segment]:
    """Write runs of small neighbouring folders again as files of about ``target_bytes``; returns what they replace.

    Folders that reached the target stay as they are, so the work of a merge follows the new rows.
    ``combine`` may reduce the rows of a run, to one per key say.  What was replaced stays on disk, for readers that have begun.
    """
    runs: list[list[Segment]] = [[]]
    for s in segments(spark, root):
        files = -(-s.n_bytes // target_bytes) or 1
        if s.n_bytes < target_bytes or (s.n_files > 2 * files and not s.merged):
            runs[-1].append(s)
        else:
            runs.append([])
    replaced = []
    for run in runs:
        files = -(-sum(s.n_bytes for s in run) // target_bytes) or 1
        if len(run) > 1 or sum(s.n_files for s in run if not s.merged) > files:
            rows = spark.read.format(fmt).load([s.path for s in run])
            rows = combine(rows) if combine else rows
            rows.coalesce(files).write.mode("overwrite").format(fmt).save(
                f"{root.rstrip('/')}/merged={run[0].first}-{run[-1].last}")
            replaced += run
    return replaced


class BatchTable:
    """The writing side of such a table, for one run of a stream.

    Every ``merge_every`` batches it merges the table.  Folders that a merge replaced are removed after the
    next one, if this run wrote them; ``merge_batches`` after a restart replaces older ones but leaves them on disk.
    """

    def __init__(self, root: str, fmt: str = "parquet", merge_every: int | None = None, target_bytes: int = TARGET_BYTES,
                 combine: Callable[[DataFrame], DataFrame] | None = None):
        self.root, self.fmt, self.merge_every = root, fmt, merge_every
        self.target_bytes, self.combine = target_bytes, combine
        self.written: set[tuple[int, int]] = set()
        self.replaced: list[Segment] = []

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch; writing it again replaces it with the same rows."""
        rows.write.mode("overwrite").format(self.fmt).save(batch_folder(self.root, batch_id))
        self.written.add((batch_id, batch_id))
        if self.merge_every and (batch_id + 1) % self.merge_every == 0:
            self.merge(rows.sparkSession)

    def merge(self, spark: SparkSession) -> None:
        replaced = merge_batches(spark, self.root, self.target_bytes, self.fmt, self.combine)
        for old in self.replaced:
            fs, path = file_system(spark, old.path)
            fs.delete(path, True)
        self.replaced = [s for s in replaced if (s.first, s.last) in self.written]
        self.written |= {(s.first, s.last) for s in segments(spark, self.root)
                         if s.merged and any(s.hides(old) for old in replaced)}
