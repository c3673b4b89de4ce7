"""Session defaults and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every vitrine job expects. AQE re-plans joins from measured sizes
# (small sides are broadcast only after their size is known) and splits skewed
# shuffle partitions; image jobs keep Arrow batches small because one decoded
# photo can be hundreds of kilobytes.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming de-duplication keeps every key it has seen; RocksDB keeps that
    # state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "vitrine", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with vitrine's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Jobs that cut lineage or keep streaming state write below it, so it must be
    visible to every executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh
        # folder of its own stands in, as in tests.
        root = tempfile.mkdtemp(prefix="vitrine-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared root for one job's own output."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/vitrine-{purpose}-{uuid.uuid4().hex[:12]}"


RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_releasing(frame: DataFrame, path: str) -> None:
    """Write ``frame`` as Parquet to the new folder ``path`` and let Spark delete the shuffle files of that job.

    Otherwise they stay until the session's garbage collection finds them, and a
    job of several steps needs disk for all of them at once.
    """
    conf = frame.sparkSession.conf
    before = conf.get(RELEASE_SHUFFLES, "false")
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        conf.set(RELEASE_SHUFFLES, before)


def default_parallelism(spark: SparkSession) -> int:
    """Number of task slots, used to size blocked operators."""
    return max(1, int(spark.sparkContext.defaultParallelism))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured number of shuffle partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local helpers can open a Spark path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)


_PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ship_package(spark: SparkSession) -> None:
    """Make ``vitrine`` importable by the Python workers of this session.

    Operators that run NumPy kernels in Python workers call this first. It adds
    the folder holding the package to the workers' PYTHONPATH, which serves
    local sessions and clusters where the package is installed at the same
    path; elsewhere, ship the package with ``--py-files``.
    """
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_PARENT not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [_PACKAGE_PARENT])
