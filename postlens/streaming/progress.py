"""Batch times of running streams, kept as a table."""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from postlens.sinks.batches import file_system

BATCH_TIMES = ("run_id string, query string, batch_id long, started_at timestamp, n_rows long, seconds double, "
               "rows_per_second double")


class BatchTimes(StreamingQueryListener):
    """Notes input rows and processing time of every batch that has input, in JSON files below ``folder``.

    Register it with ``spark.streams.addListener``.  A file is written for every ``flush_every`` batches of a
    query and when it ends, so the files stay few and a long-running query can be watched.
    """

    def __init__(self, spark: SparkSession, folder: str, flush_every: int = 100):
        self.spark, self.folder, self.flush_every = spark, folder.rstrip("/"), flush_every
        self.waiting: dict[str, list[dict]] = {}
        self.ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        self.ended.setdefault(str(event.runId), threading.Event())

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if not p.numInputRows:
            return
        seconds = p.durationMs["triggerExecution"] / 1000
        rows = self.waiting.setdefault(str(p.runId), [])
        rows.append({"run_id": str(p.runId), "query": p.name, "batch_id": p.batchId, "started_at": p.timestamp,
                     "n_rows": p.numInputRows, "seconds": seconds, "rows_per_second": p.numInputRows / max(seconds, 1e-3)})
        if len(rows) >= self.flush_every:
            self._write(str(p.runId))

    def onQueryIdle(self, event) -> None:
        self._write(str(event.runId))

    def onQueryTerminated(self, event) -> None:
        self._write(str(event.runId))
        self.ended.setdefault(str(event.runId), threading.Event()).set()

    def wait_for(self, run_id: str, seconds: float = 60) -> None:
        """Wait until the batches of an ended query are written: its last reports arrive a little later than its end."""
        if not self.ended.setdefault(str(run_id), threading.Event()).wait(seconds):
            raise TimeoutError(f"no end of query run {run_id} reported within {seconds} s")

    def _write(self, run_id: str) -> None:
        if rows := self.waiting.pop(run_id, None):
            fs, path = file_system(self.spark, f"{self.folder}/{run_id}-{rows[0]['batch_id']}.json")
            out = fs.create(path, True)
            try:
                out.write(bytearray("\n".join(map(json.dumps, rows)).encode()))
            finally:
                out.close()


def read_batch_times(spark: SparkSession, folder: str, target_seconds: float = 5.0) -> DataFrame:
    """One row per noted batch, with ``in_time``: whether it took no longer than ``target_seconds``."""
    return spark.read.schema(BATCH_TIMES).json(folder).withColumn("in_time", F.col("seconds") <= target_seconds)
