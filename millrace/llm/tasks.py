"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources import filesystem
from millrace.workspace import get_shared_folder

Batches = Iterable[pa.RecordBatch]
Schema = StructType | str


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: Schema
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: Schema,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _ship_package(df.sparkSession.sparkContext)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_numbered_groups(
    df: DataFrame,
    key: str,
    num_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: Schema,
) -> DataFrame:
    """Like :func:`map_groups`, but distribute groups numbered from 0 evenly across tasks."""
    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_groups(df.repartitionById(num_partitions, key), [key], func, schema)


def split_batches_by_size(
    batches: Batches, column: str, size: int, row_overhead: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of ``size`` bytes of ``column``, exceeded by at most one row.

    Each row counts as ``row_overhead`` bytes plus the length of its value.
    """
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + row_overhead
        )
        starts = find_run_starts((np.cumsum(lengths) - lengths) // size)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@cache
def _ship_package(context: SparkContext) -> None:
    """Ship the package to the executors so that it does not have to be installed on them."""
    zip_buffer = io.BytesIO()
    folders = [("millrace", resources.files("millrace"))]
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    spark = SparkSession.active()
    folder = filesystem.make_temporary_folder(
        spark, get_shared_folder(spark), "millrace-code"
    )
    path = f"{folder}/{uuid.uuid4().hex}.zip"
    filesystem.write_new_file(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
