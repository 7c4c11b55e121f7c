"""Session construction and cluster-wide settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# shuffle sizes at runtime, and splits skewed join partitions (a single
# station, route or rider can hold a large share of all trips).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # streaming state (one key per trip id for de-duplication) lives in
    # RocksDB on local disk, not on the JVM heap, and is checkpointed
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "pedalstat",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings.

    ``driver_memory`` matters in local mode, where the driver JVM also runs
    every task.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, or else from the context's own
    setting. Only a local session without either gets a fresh private folder.
    On a cluster every executor would write to its own disk there, so a
    missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # a remote (Spark Connect) session reads the folder from its conf only
        context = None
    current = context.getCheckpointDir() if context is not None else None
    root = root or current
    if not root:
        if context is None or not is_local_master(context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="pedalstat-ckpt-")
    if context is not None and not current:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def is_local_master(master: str) -> bool:
    """Whether all tasks run in the one process of the session (``local``, ``local[...]``)."""
    return master == "local" or master.startswith("local[")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    import uuid

    return f"{checkpoint_root(spark)}/pedalstat/{name}/{uuid.uuid4().hex}"


def path_join(root: str, *parts: str) -> str:
    """Join path pieces for local paths and URIs alike."""
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
