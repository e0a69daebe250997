"""Session settings the pipeline relies on, and where it writes its tables."""

from __future__ import annotations

import atexit
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# Settings every job needs for correct results: feed times are UTC wall
# times, and stored timestamps must keep their microseconds in Parquet.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings results depend on. Safe to call repeatedly."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        **REQUIRED_CONF,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write their tables and checkpoints under.

    This is the cluster's checkpoint directory when one is set, else the
    warehouse directory. On a cluster the latter must not be a local folder,
    which other machines couldn't read.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared root for one job's output."""
    return f"{shared_root(spark)}/fleetlens/{name}-{uuid.uuid4().hex[:12]}"


class _Temporary(threading.local):
    """Temporary tables of the blocks that this thread is in, the innermost last."""

    def __init__(self) -> None:
        self.blocks: list[list[str]] = []


_temporary = _Temporary()


def temporary_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for a table that is only needed while this program runs.

    It is removed at the end of the ``temporary_tables`` block it was made
    in, or else when Python exits.
    """
    path = new_location(spark, f"temporary/{name}")
    if _temporary.blocks:
        _temporary.blocks[-1].append(path)
    else:
        context = spark.sparkContext
        atexit.register(_remove, context._jvm, context._jsc.hadoopConfiguration(), path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the temporary tables made in this block at its end; nothing lazy may outlive it."""
    _temporary.blocks.append([])
    try:
        yield
    finally:
        context = spark.sparkContext
        for path in _temporary.blocks.pop():
            _remove(context._jvm, context._jsc.hadoopConfiguration(), path)


def _remove(jvm, hadoop_conf, path: str) -> None:
    """Remove a folder that this program made. At exit Spark may be gone already; then it stays."""
    try:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(hadoop_conf).delete(folder, True)
    except (Py4JError, OSError):
        pass
