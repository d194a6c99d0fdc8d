"""Where jobs keep the files they write.

Jobs that materialise tables, stream sinks or checkpoints write below the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by every executor and survives
the loss of any one of them. Only when a session has no such folder (a local test
session) is a private folder created for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoint-"))
        current = sc.getCheckpointDir()
    return current


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/strata/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to local Python file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def fresh_database(spark: SparkSession, purpose: str) -> str:
    """Create an empty database whose managed tables live below the checkpoint root."""
    name = f"{purpose}_{uuid.uuid4().hex[:10]}"
    location = fresh_folder(spark, f"db-{purpose}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    p, fs = _fs_path(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a directory on its file system."""
    p, fs = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory (and its parents) on its file system."""
    p, fs = _fs_path(spark, path)
    fs.mkdirs(p)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of a table's first partition column, taken from the names of its folders; none if there is no table."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    return [name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}=")]
