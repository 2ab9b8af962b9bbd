"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import re
import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for correctness (UTC text formats) or for scale (AQE
# re-plans joins and coalesces shuffle partitions at run time).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Producers' JSON may repeat a key; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state (request-id de-duplication grows with traffic) lives in
    # RocksDB, which spills to local disk and checkpoints changes only.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_job_settings(spark: SparkSession) -> SparkSession:
    """Pins the session to UTC so hour buckets and ISO stamps are zone-free."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session for local runs; clusters pass their own settings via spark-submit."""
    builder = (
        SparkSession.builder.master(master)
        .appName("tillstream")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
    )
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for checkpoints and job output.

    It lives under the shared folder named by ``spark.checkpoint.dir``.  When
    that setting is absent, a local run gets a new local folder, which is
    registered as the checkpoint folder; on a cluster this is an error, as
    executors can't share a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tillstream-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return join_path(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def write_once(df: DataFrame, path: str) -> None:
    """Writes a table as Parquet and lets go of what was shuffled for it.

    Spark otherwise keeps shuffle files until the driver collects garbage, so the disk would fill up with those of
    every earlier step.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = df.sparkSession.conf.get(setting, "false")
    df.sparkSession.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        df.sparkSession.conf.set(setting, before)


def join_path(root: str, *parts: str) -> str:
    """Joins path parts for local paths and URIs alike."""
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def ship_with_tasks(module_name: str) -> None:
    """Pickles a module's functions by value, so Python workers run them
    without the package being installed on the executors."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
