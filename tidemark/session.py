"""Session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make dates, hours and formatted times UTC, as the captured source stores them."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    Without either it is ``/tmp/tidemark`` on the default file system
    (``fs.defaultFS``); if that is the machine's own disk, only a local session
    may use it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        files = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        if files.startswith("file:") and not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = f"{files.rstrip('/') if not files.startswith('file:') else 'file://'}/tmp/tidemark"
    return root.rstrip("/")


def checkpointable(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the session's shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of the job ``name``."""
    return f"{shared_root(spark)}/tidemark/{name}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """True if there is a file or folder at ``path``, on any file system Spark reaches."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
