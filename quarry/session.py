"""Session helpers: the shared work folder, stored intermediates and Hadoop file access."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: ``spark.checkpoint.dir`` of the session.

    Jobs keep saved indexes, quarantine tables, stream checkpoints and other
    outputs under it, so every executor of a cluster sees the same files.
    When the session names no checkpoint folder, the SparkContext's
    checkpoint folder is used, and failing that a ``quarry-work`` folder in
    the session's SQL warehouse (shared storage on a cluster), which then
    also becomes the checkpoint folder for ``DataFrame.checkpoint``.  On a
    cluster whose warehouse is a folder of the local machine, that raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not spark.sparkContext.master.startswith("local") and (warehouse.startswith("file:") or ":" not in warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{warehouse}/quarry-work"
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and continue from the stored copy.

    For small intermediate results that are read more than once (or that
    feed a driver-side decision): they are computed once, in one job, and
    the stored copy survives the loss of the executors that computed it.
    """
    return df.sparkSession.read.parquet(stored_path(df))


def stored_path(df: DataFrame) -> str:
    """Write ``df`` to a new folder in the shared work folder and return its path."""
    path = f"{work_root(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path) for ``path`` through Hadoop, so local, HDFS and object stores all work."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_stored(spark: SparkSession, path: str) -> None:
    """Remove an intermediate result; ``path`` must be a folder that the caller has just made itself."""
    fs, p = hadoop_fs(spark, path)
    fs.delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of the size and modification time of every file under ``path``: changes when the data changes."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return "missing"
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256(";".join(sorted(parts)).encode()).hexdigest()
