"""Folder and small-file operations on any Hadoop-compatible file system, using the session's configuration.

These helpers are driver-only. Executor tasks use `storage` instead.
"""

import os
import posixpath
import uuid
from contextlib import closing, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from parqline.sources.storage import URI_PREFIX_PATTERN


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Qualify `path` so that Spark and PyArrow resolve it to the same location on any machine."""
    path = os.fspath(path)
    if URI_PREFIX_PATTERN.match(path):
        return path.rstrip("/")
    default_fs = spark._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"Give an absolute path on {default_fs}, not {path!r}")
    return default_fs.rstrip("/") + path.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def read_small_file(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}.tmp"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)
    rename(spark, temp_path, path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist, and return its path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if `target` already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Cannot rename {source} to {target}")


class TemporaryFolder:
    """A temporary folder with a unique random name. This library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = make_folder(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively. Cleanup errors are suppressed so they cannot mask the job's outcome."""
        with suppress(Py4JError, ConnectionError):
            self._system.delete(self._location, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error: object) -> None:
        self.remove()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
