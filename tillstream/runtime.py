"""Spark session configuration and the shared work directory for intermediate data."""

import functools
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Required for correct results.
REQUIRED_SETTINGS = {
    # Spark 4.1 skips the shuffle after a union of co-partitioned inputs. With adaptive query execution, the inputs'
    # partitions may then be misaligned, causing a downstream aggregation to emit duplicate keys.
    "spark.sql.unionOutputPartitioning": "false",
    # JSON allows duplicate keys within an object.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

SESSION_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Lets keyed table lookups push their keys down to Parquet as individual predicates.
    "spark.sql.parquet.pushdown.inFilterThreshold": "200",
    # Store streaming state off-heap so that it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Changelog checkpointing speeds up small batches, at the cost of slower restarts after large ones.
LIVE_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}

# Applied only to sessions that the library creates.
STARTUP_SETTINGS = {
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch can generate more than the 100 classes that Spark caches by default, forcing full recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column's call site costs several JVM calls, on every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder tuned for the streaming jobs. Any other session works too."""
    return SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)


def configure(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the required settings, plus defaults for any unset keys. Called by readers and tables."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    defaults = {**SESSION_DEFAULTS, **(extra_defaults or {})}
    if _is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach and outlive."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_work_root()
    return f"{root.rstrip('/')}/tillstream-{purpose}-{uuid.uuid4().hex}"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@functools.cache
def _get_local_work_root() -> str:
    return tempfile.mkdtemp(prefix="tillstream-")
