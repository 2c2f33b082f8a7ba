"""Spark session settings and the shared work folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Streaming state, which can hold every story id seen, goes to RocksDB.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint only the changes of each micro-batch, not whole state files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings that suit these jobs: adaptive execution (partition coalescing,
# skew-join splitting, runtime broadcast of small aggregates).
RECOMMENDED_CONF = {
    **STATE_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Remove the small checkpoints (chosen top-k keys, model features) once
    # the DataFrames that use them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "newsfunnel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with RECOMMENDED_CONF plus `conf` (which wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Only a local session without the setting gets a fresh folder of its own
    under the system temporary directory; a cluster must name a shared one.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) read the setting.
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors") from None
        return current
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsfunnel-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the shared folder."""
    return os.path.join(shared_dir(spark), "newsfunnel", job, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the cluster's shared folder and read it back.

    This cuts the lineage: later stages, and retries after a lost executor,
    read the files instead of computing the rows again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
