"""Session construction and the shared folder that jobs write their state to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "fleetcare") -> SparkSession:
    """A session configured the way the jobs expect: UTC session time, adaptive execution on,
    RocksDB streaming state, no web UI, modest shuffle partition count for local runs."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (deduplication ids, open windows) lives in RocksDB on local disk
        # with changelog checkpoints, so it may outgrow executor memory.
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job state, taken from ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system every executor can reach). Only in
    local mode, when nothing is configured, a private folder is created and registered as the
    checkpoint folder so that later calls in the same session agree.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="fleetcare-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/fleetcare/{job}/{uuid.uuid4().hex}"


def ensure_importable(spark: SparkSession) -> None:
    """Make this package importable in Python workers (needed by the few jobs that run pandas
    code in tasks).

    On a cluster the package is deployed with the application (``--py-files`` or installed in
    the executors' environment), so nothing is written here. In local mode it is zipped once
    per session into the session's state folder and added as a Python file."""
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_fleetcare_shipped", False):
        return
    sc._fleetcare_shipped = True
    if not sc.master.startswith("local"):
        return
    here = os.path.dirname(os.path.abspath(__file__))
    target = run_dir(spark, "pyfiles")
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        return
    os.makedirs(local, exist_ok=True)
    path = os.path.join(local, "fleetcare.zip")
    with zipfile.ZipFile(path, "w") as z:
        for root, _, names in os.walk(here):
            for n in names:
                if n.endswith(".py") or n.endswith(".sql"):
                    full = os.path.join(root, n)
                    z.write(full, os.path.relpath(full, os.path.dirname(here)))
    sc.addPyFile(path)
