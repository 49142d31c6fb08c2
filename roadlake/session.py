"""Session settings the jobs rely on, and the shared work folder they write under."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results: payload times carry no zone and mean UTC, and landed Parquet
# keeps microsecond timestamps that outside readers understand.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Throughput settings: adaptive re-planning coalesces small shuffles and splits skewed join partitions (one
# shuttle device sends about a tenth of all messages).
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state on local disk instead of the heap; it holds days of record ids.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings jobs rely on to a session someone else built."""
    for key, value in {**TUNING_CONF, **REQUIRED_CONF}.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "roadlake", master: str | None = None, **conf: str) -> SparkSession:
    """Build (or get) a session with the required settings; extra `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**TUNING_CONF, **REQUIRED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`; sinks, checkpoints and tables go under it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, so two runs never share a sink or a checkpoint."""
    return f"{work_root(spark)}/roadlake/{job}-{uuid.uuid4().hex[:12]}"
