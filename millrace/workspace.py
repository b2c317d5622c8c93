"""Scratch storage that is shared by all executors and survives executor loss.

Each Spark application creates its own subdirectory in the shared directory. Only that subdirectory
is deleted on process exit. Long-running jobs can clean up parts of it earlier.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from millrace.session import is_single_machine
from millrace.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_short_lived_paths: ContextVar[list[str]] = ContextVar("short_lived")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single machine may leave it unset, and then uses its folder for temporary files.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory."""
    path = f"{_create_app_scratch_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"
    _short_lived_paths.get([]).append(path)
    return path


@contextmanager
def short_lived_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in this context. Write results elsewhere."""
    created_paths: list[str] = []
    token = _short_lived_paths.set(created_paths)
    try:
        yield
    finally:
        _short_lived_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for downstream joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _create_app_scratch_folder(spark: SparkSession, parent: str) -> str:
    return filesystem.make_temporary_folder(spark, parent, "millrace")
