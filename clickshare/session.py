"""Session helpers: a sensible default session and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  AQE re-plans joins at run time (broadcast
# when a side proves small, split skewed partitions otherwise) and coalesces
# the small shuffle partitions that aggregated share tables produce.  Streams
# keep their state in RocksDB, on disk, since a row per click id outgrows memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "clickshare",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs may write intermediate tables and checkpoints to.

    This is the cluster's ``spark.checkpoint.dir``.  When it is unset and the
    session runs in local mode, a fresh local folder is taken and recorded in
    the session so later calls agree; on a cluster an unset value is an error,
    because a machine-local folder would not be visible to other executors.
    ``Dataset.checkpoint`` writes to the same folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = None
    try:
        context_dir = spark.sparkContext.getCheckpointDir()
    except Exception:
        context_dir = None
    root = root or context_dir
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")
        root = tempfile.mkdtemp(prefix="clickshare-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under :func:`work_root` for one run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"
