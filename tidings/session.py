"""Session construction and the shared working folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tidings", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the Spark UI off.

    ``conf`` overrides or adds settings, e.g. ``{"spark.sql.shuffle.partitions": "2000"}`` on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach; when it is unset and Spark runs
    in local mode one temporary folder per application is used instead.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        if sc.applicationId not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[sc.applicationId] = tempfile.mkdtemp(prefix="tidings-")
        return _LOCAL_FALLBACK[sc.applicationId]
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder, taken from the session settings."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = os.path.join(shared_dir(spark), "rdd-checkpoints")
    sc.setCheckpointDir(path)
    return path


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` persisted (memory, then disk) for the duration of a block, then released.

    Range partitioning samples its input in a separate job before the real one; keeping the rows lets both
    share one evaluation, so expensive upstream work (model summaries, large aggregations) runs once. Blocks
    lost with an executor are recomputed from lineage.
    """
    stored = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield stored
    finally:
        stored.unpersist()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder; runs never share a folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers that run its pandas UDFs.

    The package is zipped in memory once per application, written through the Hadoop file system API into the
    shared folder, and added with ``addPyFile``, so every executor of a cluster fetches the same archive.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("tidings", os.path.relpath(full, root)))
    target = f"{shared_dir(spark)}/pyfiles/{app}/tidings.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
