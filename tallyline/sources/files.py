"""Path and small-file utilities for any file system configured in Spark (HDFS, object stores, local)."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in storage that is shared by all executors and survives executor loss.

    The path is under ``spark.checkpoint.dir``. Only a local-mode session may leave that unset, in which case
    a temporary directory is used. Results are read from scratch paths lazily, so cleanup is left to the
    shared directory's retention policy.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = _create_local_temp_folder()
    return join(shared_dir, f"{purpose}-{uuid.uuid4().hex}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def check_no_overlap(
    spark: SparkSession, source: str, target: str, subfolders: Iterable[str]
) -> None:
    """Raise ``FileExistsError`` if ``source`` is in a subfolder of ``target`` that the job will overwrite."""
    for name in subfolders:
        if f"{qualify_path(spark, source)}/".startswith(
            f"{qualify_path(spark, join(target, name))}/"
        ):
            raise FileExistsError(
                f"writing {join(target, name)} would replace the input {source}"
            )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a new small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".unfinished")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@cache
def _create_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="tallyline-")).as_uri()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark doesn't wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
