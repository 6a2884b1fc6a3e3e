"""Materialize intermediate results on shared storage so that they survive executor loss.

All results are stored in one directory that the application creates under ``spark.checkpoint.dir``
and deletes on exit.
"""

import gc
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aidlens.sources.files import SharedPath

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to the system temp directory."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application or the enclosing scratch scope ends."""
    with _run_folders_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        if checkpoint_dir not in _run_folders:
            run_folder = f"{checkpoint_dir}/aidlens-{uuid4().hex}"
            SharedPath(spark, run_folder).make_temporary_folder()
            _run_folders[checkpoint_dir] = run_folder
    folder = f"{_run_folders[checkpoint_dir]}/{prefix}-{uuid4().hex}"
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. Use in loops and long-running streams."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            SharedPath(spark, folder).remove()


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, using the ``reader`` session if given.

    This truncates the lineage. Unlike a row-based checkpoint, the table is compressed and supports
    column pruning on later reads.
    """
    spark = reader or df.sparkSession
    return _write_and_read(spark, df, scratch_folder(spark, "rows"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then clean up its intermediate scratch tables and shuffle files."""
    folder = scratch_folder(spark, "rows")
    with scratch_scope(spark):
        result_df = _write_and_read(spark, compute(), folder)
    release_shuffles(spark)
    return result_df


def release_shuffles(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection so that Spark cleans up shuffle files no plan references."""
    gc.collect()
    spark._jvm.System.gc()


def _write_and_read(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
