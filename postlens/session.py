"""Session settings and the shared work folder.

Jobs that must write (tables, model folders, stream checkpoints) put their
output under the session's checkpoint folder, ``spark.checkpoint.dir``.  On a
cluster that folder is shared storage, so written tables survive the loss of
an executor and can be read back by any of them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every postlens job assumes; callers building their own session
# should keep at least the adaptive-execution ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Running totals never expire: keep them in RocksDB (off-heap, spills to
    # local disk) and checkpoint only the changed keys of each batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "postlens",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Falls back to ``spark.sql.streaming.checkpointLocation`` and then to a
    folder inside the catalog warehouse, both of which are shared storage on a
    cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_postlens_work"
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str, root: str) -> str:
    """Where a job over the tables in ``root`` writes ``name`` by default: the same place
    on a rerun, another one for another input folder."""
    return work_path(spark, f"{name}-{hashlib.md5(root.rstrip('/').encode()).hexdigest()[:12]}")


def work_path(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A path under the checkpoint root for the output called ``name``.

    ``fresh=True`` appends a unique suffix, for runs (such as a new stream)
    that must not resume from an earlier run's files.
    """
    path = f"{checkpoint_root(spark)}/postlens/{name}"
    if fresh:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    return path
