"""Session settings and shared work folders.

``build_session`` is for command-line use; library functions take the
caller's session and never change its settings.  ``work_dir`` hands out a
fresh folder under the session's checkpoint directory (a shared folder on a
cluster), where jobs write outputs and checkpoints when the caller gives no
path.  Only when the session names no checkpoint directory at all, as in a
local test run, is a local temporary folder set as one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a production run should have: adaptive execution re-plans joins
# from runtime sizes (broadcasting only sides measured small) and splits
# skewed shuffle partitions, e.g. the walk-in guest renter.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


# State of streams on the executors' disks instead of in their heaps.
DISK_STATE_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "reelytics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def session_with(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """A second session of the same application with the settings of ``spark`` and those of ``conf``."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    for key, value in conf.items():
        own.conf.set(key, value)
    return own


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    When none is named, a local temporary folder is set only for a
    ``local[...]`` master; on a cluster that would not be shared between
    executors, so an error asks for ``spark.checkpoint.dir`` instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="reelytics-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for ``purpose`` under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new work folder and read back, with no lineage behind it."""
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
