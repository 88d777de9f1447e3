"""Versioned Parquet tables that make jobs safe to rerun after a failure at any point.

Each write goes to a new numbered subfolder and is committed only by Spark's ``_SUCCESS`` marker.
Readers never see partial writes, and a table can be overwritten from its own data. No files are
deleted: ``superseded`` lists the folders that a retention policy can remove.

Each table supports only one writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reportflow.operators.joins import lookup_join
from reportflow.operators.latest import latest_row
from reportflow.runtime.location import Location, escape_glob_path

_VERSION_FOLDER_PATTERN = re.compile(r"(\d{8})-(full|changes)")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the new snapshot."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


class VersionedTableFolder:
    """A table folder with one subfolder per write. If ``schema`` is omitted, it is inferred from the files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _folders(self) -> list[str]:
        names = Location(self.spark, self.path).children()
        return [
            f"{self.path}/{name}"
            for name in names
            if _VERSION_FOLDER_PATTERN.fullmatch(name)
        ]

    def _complete_writes(self) -> Iterator[str]:
        """Iterate over the committed version folders, newest first."""
        return (
            folder
            for folder in reversed(self._folders())
            if Location(self.spark, f"{folder}/_SUCCESS").exists()
        )

    def _write(
        self, rows: DataFrame, write_type: str, *partition_by: str, **options: str | int
    ) -> None:
        versions = [
            int(_VERSION_FOLDER_PATTERN.match(folder.rpartition("/")[2])[1])
            for folder in self._folders()
        ]
        folder = f"{self.path}/{max(versions, default=0) + 1:08d}-{write_type}"
        writer = rows.write.options(**options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, partitionBy=list(partition_by) or None)

    def _scan(self, *folders: str | None) -> DataFrame:
        paths = [escape_glob_path(folder) for folder in folders if folder]
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        return self.spark.read.parquet(*paths)


class SnapshotTable(VersionedTableFolder):
    """A table where each write is a full snapshot."""

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        snapshot, changes = self._current()
        return bool(snapshot or changes)

    def replace(self, rows: DataFrame, **options: str | int) -> None:
        """Overwrite the table with ``rows``, passing ``options`` to Spark's writer."""
        self._write(
            rows if self.schema is None else rows.select(*self.schema.names),
            "full",
            **options,
        )

    def clear(self) -> None:
        """Truncate the table by writing an empty snapshot."""
        self.replace(self.read().limit(0))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self.current_folder())

    def current_folder(self) -> str | None:
        """Return the current snapshot's Parquet folder for external tools, or None before the first write."""
        snapshot, changes = self._current()
        if changes:
            raise ValueError(
                f"{self.path} has pending changes: read it as a KeyedTable, or compact it."
            )
        return snapshot

    def superseded(self) -> list[str]:
        """Return the version folders, committed or not, that predate the latest snapshot."""
        snapshot, _ = self._current()
        return [folder for folder in self._folders() if snapshot and folder < snapshot]

    def _current(self) -> tuple[str | None, list[str]]:
        """Return the latest committed snapshot folder and the change folders committed after it, oldest first."""
        changes = []
        for folder in self._complete_writes():
            if folder.endswith("full"):
                return folder, changes
            changes.insert(0, folder)
        return None, changes


class AppendTable(SnapshotTable):
    """A table with incremental appends whose cost depends only on the batch size.

    Each batch is written to its own folder. Accumulated batches are compacted into a new snapshot.
    """

    COMPACT_AFTER_BATCHES = 16
    COMPACT_AT_SHARE = 0.25
    MAX_PENDING_BATCHES = 128

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "changes")
        if self._needs_compaction(self.COMPACT_AFTER_BATCHES):
            self.compact()

    def settle(self) -> None:
        """Compact pending batches at the end of a run to speed up reads, if they justify a rewrite."""
        if self._needs_compaction(1):
            self.compact()

    def compact(self) -> None:
        """Rewrite the table and its pending batches as a single Parquet snapshot."""
        self.replace(self.read())

    def read(self) -> DataFrame:
        snapshot, batches = self._current()
        return self._scan(snapshot, *batches)

    def _needs_compaction(self, min_batches: int) -> bool:
        """Return whether pending batches justify a rewrite, by count or by size relative to the snapshot."""
        snapshot, batches = self._current()
        if len(batches) < min_batches:
            return False
        if snapshot is None or len(batches) >= self.MAX_PENDING_BATCHES:
            return True
        pending_bytes = sum(
            Location(self.spark, folder).size_bytes() for folder in batches
        )
        return (
            pending_bytes
            >= self.COMPACT_AT_SHARE * Location(self.spark, snapshot).size_bytes()
        )


class UpsertTable(AppendTable):
    """A merge-on-read table that supports upserts and deletes by key.

    Only keys with pending changes are merged. The highest ``version`` of a key takes precedence, with ties
    going to the later batch, so late and replayed batches are safe. ``pick`` is the deduplication function:
    ``latest_row`` keeps one row per key, while ``latest_version`` keeps all of the key's rows from the
    selected batch, such as the lines of one upload.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        *,
        pick: Callable[
            [DataFrame, Sequence[str], Sequence[str]], DataFrame
        ] = latest_row,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.version = list(version)
        self.pick = pick

    def upsert(self, rows: DataFrame) -> None:
        """Insert new keys and update existing ones, unless their stored version is higher."""
        self.append(rows.select(*self.schema.names))

    def delete(self, rows: DataFrame) -> None:
        """Write tombstones that delete the keys in ``rows``, up to their ``version`` if one is configured."""
        self.append(
            rows.select(*self.keys, *self.version)
            .distinct()
            .withColumn("_deleted", lit(True))
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtering to the distinct keys in ``keys_df`` before merging."""

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys_df is None
                else lookup_join(
                    rows, keys_df, self.keys, "left_semi", nulls_match=True
                )
            )

        snapshot, change_folders = self._current()
        if not change_folders:
            return filter_by_keys(self._scan(snapshot)) if snapshot else self._scan()
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("_deleted", "boolean")
        )
        batch_dfs = [
            reader.parquet(escape_glob_path(folder)).withColumn(
                "_batch", lit(batch_idx)
            )
            for batch_idx, folder in enumerate(change_folders)
        ]
        changes_df = filter_by_keys(reduce(DataFrame.unionByName, batch_dfs))
        if snapshot is None:
            return self._merge(changes_df)

        snapshot_df = filter_by_keys(self._scan(snapshot))
        changed_keys_df = changes_df.select(*self.keys).distinct()
        if self.version:
            matched_df = lookup_join(
                snapshot_df, changed_keys_df, self.keys, "left_semi", nulls_match=True
            )
            changes_df = changes_df.unionByName(matched_df, allowMissingColumns=True)
        unchanged_df = lookup_join(
            snapshot_df, changed_keys_df, self.keys, "left_anti", nulls_match=True
        )
        return unchanged_df.unionByName(self._merge(changes_df))

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        latest_df = self.pick(changes_df, self.keys, [*self.version, "_batch"])
        return latest_df.filter(col("_deleted").isNull()).select(*self.schema.names)
