"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time, adaptive execution (runtime
# partition coalescing and skew-join splitting) and Arrow for pandas transfer.
# Streaming state goes to RocksDB: the in-memory default keeps every key of
# the deduplication and join state on the heap, which days of clicks outgrow.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "kestrel", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, commit ledgers and lineage cuts all live below it,
    so every executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        # A local session runs in one process, so a folder of this machine is shared by all its tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work root."""
    return f"{work_root(spark)}/kestrel/{job}/{uuid.uuid4().hex}"
