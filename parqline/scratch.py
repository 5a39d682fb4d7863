"""Scratch space for intermediate tables, kept on shared storage so that they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from parqline.session import is_local, session_setting
from parqline.sources.folders import TemporaryFolder, qualify_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_process_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. It is deleted when this process exits."""
    return f"{_scope.get() or _process_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def destination_or_scratch(
    spark: SparkSession, destination: str | None, prefix: str
) -> str:
    """Return the qualified `destination` if given, otherwise a new scratch path."""
    return (
        qualify_path(spark, destination) if destination else scratch_path(spark, prefix)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths allocated in the block when it exits. Intended for long-running processes."""
    with TemporaryFolder(spark, _process_folder(spark), "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch path and return a DataFrame that reads it back.

    This truncates the lineage: random IDs stay stable, and tasks that write or move files are not
    rerun when the result is reused or an executor is lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_step(
    spark: SparkSession, prefix: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and clean up its intermediate tables and shuffle files.

    The peak disk usage of a job made of such steps is that of its largest step, not the sum of all steps.
    """
    path = scratch_path(spark, prefix)
    with scratch_scope(spark), session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _process_folder(spark: SparkSession) -> str:
    shared_root = qualify_path(spark, _shared_folder(spark))
    if shared_root not in _process_folders:
        folder = TemporaryFolder(spark, shared_root, "parqline")
        atexit.register(folder.remove)
        _process_folders[shared_root] = folder.path
    return _process_folders[shared_root]
