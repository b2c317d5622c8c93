"""Versioned Parquet tables with atomic commits.

Parquet files cannot be updated in place, so each change is written to a new directory,
``v<first>-<last>``, named after the version range it covers. A directory is committed once Spark
writes its ``_SUCCESS`` marker, so an interrupted job leaves the previous version intact.
"""

import re
import time
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millrace.sources import filesystem

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _VersionFolder(NamedTuple):
    first: int
    last: int


class _VersionStore:
    """Manages a table's committed version directories. Assumes one writer at a time.

    Superseded directories written by this instance are deleted after ``retain_seconds``, so that
    long-running streams do not accumulate them. Directories from other runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, retain_seconds: float = 3600
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._retain_seconds = retain_seconds
        self._written: set[_VersionFolder] = set()
        self._superseded_at: dict[_VersionFolder, float] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return bool(self._current())

    def superseded(self) -> list[str]:
        """List the committed directories that are no longer part of the table."""
        committed = self._finished()
        current = self._current()
        return [self._location(folder) for folder in committed if folder not in current]

    def _finished(self) -> list[_VersionFolder]:
        markers = filesystem.glob_paths(self.spark, f"{self.path}/v*-*/_SUCCESS")
        matches = (re.search(r"/v(\d+)-(\d+)/_SUCCESS$", marker) for marker in markers)
        return [
            _VersionFolder(int(match[1]), int(match[2])) for match in matches if match
        ]

    def _current(self) -> list[_VersionFolder]:
        """Return the directories in the current snapshot, oldest first."""
        current: list[_VersionFolder] = []
        for folder in sorted(
            self._finished(), key=lambda folder: (folder.first, -folder.last)
        ):
            if not current or folder.first > current[-1].last:
                current.append(folder)
        return current

    def _current_or_fail(self) -> list[_VersionFolder]:
        if current := self._current():
            return current
        raise FileNotFoundError(f"No table has been stored at {self.path}")

    def _location(self, folder: _VersionFolder) -> str:
        return f"{self.path}/v{folder.first:08d}-{folder.last:08d}"

    def _read(self, folder: _VersionFolder) -> DataFrame:
        return self.spark.read.parquet(self._location(folder))

    def _write(
        self,
        df: DataFrame,
        folder: _VersionFolder,
        supersedes: Sequence[_VersionFolder],
    ) -> None:
        df.write.mode("overwrite").options(**_SUCCESS_MARKER_OPTIONS).parquet(
            self._location(folder)
        )
        now = time.monotonic()
        self._superseded_at |= dict.fromkeys(
            self._written.intersection(supersedes), now
        )
        self._written = self._written.difference(supersedes) | {folder}
        for stale_folder, superseded_at in list(self._superseded_at.items()):
            if now - superseded_at > self._retain_seconds:
                fs, hadoop_path = filesystem.resolve_hadoop_path(
                    self.spark, self._location(stale_folder)
                )
                fs.delete(hadoop_path, True)
                del self._superseded_at[stale_folder]


class VersionedTable(_VersionStore):
    """A table that is fully replaced on each write, possibly with data derived from itself."""

    def location(self) -> str:
        """Return the plain Parquet directory of the current version."""
        return self._location(self._current_or_fail()[-1])

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.spark.read.parquet(self.location())

    def replace(self, df: DataFrame) -> None:
        """Write the DataFrame as the next version. Its schema may differ from the previous one."""
        current = self._current()
        self._write(
            df, _VersionFolder(0, current[-1].last + 1 if current else 0), current
        )


class MergedTable(_VersionStore):
    """A table that merges batches of changes incrementally, without a full rewrite per batch.

    ``combine`` reduces rows from several batches to the result of processing them as one batch,
    for example the latest record per key. A batch is compacted only with recent directories that
    each cover no more batches than it has accumulated so far. After n batches, a row has been
    rewritten about log n times, and a read merges about log n directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        retain_seconds: float = 3600,
    ) -> None:
        super().__init__(spark, path, retain_seconds)
        self._combine = combine

    def read(self) -> DataFrame:
        """Read the table with all committed batches merged."""
        return self._combined(
            [self._read(folder) for folder in self._current_or_fail()]
        )

    def claim(self, stream_id: str) -> None:
        """Reserve the table for one stream, since batch IDs are not unique across streams."""
        markers = filesystem.glob_paths(self.spark, f"{self.path}/_stream-*")
        if not markers:
            filesystem.make_folder(self.spark, f"{self.path}/_stream-{stream_id}")
        elif not all(marker.endswith(f"/_stream-{stream_id}") for marker in markers):
            raise ValueError(
                f"{self.path} belongs to another stream; use its progress folder."
            )

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> bool:
        """Merge a batch whose rows are already combined, and return whether it was new.

        Pass the stream's ``batch_id`` for idempotency where a repeated merge would double-count:
        a batch replayed after a restart is then skipped. The stream must :meth:`claim` the table.
        """
        current = self._current()
        latest_version = current[-1].last if current else -1
        version = latest_version + 1 if batch_id is None else batch_id
        if version == latest_version:
            return False
        if version < latest_version:
            raise ValueError(
                f"{self.path} is past batch {version}; it belongs to another stream."
            )
        first_version, to_compact = version, []
        while (
            current and current[-1].last - current[-1].first <= version - first_version
        ):
            to_compact.append(current.pop())
            first_version = to_compact[-1].first
        merged_df = self._combined([*map(self._read, to_compact), batch_df])
        self._write(merged_df, _VersionFolder(first_version, version), to_compact)
        return True

    def _combined(self, dfs: Sequence[DataFrame]) -> DataFrame:
        return (
            dfs[0]
            if len(dfs) == 1
            else self._combine(reduce(DataFrame.unionByName, dfs))
        )


def superseded_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List a table's superseded version directories, safe to delete once no reader uses them."""
    return _VersionStore(spark, table_path).superseded()
