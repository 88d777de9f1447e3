"""Read input tables as streams and run streaming queries until all available data is processed."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_entries, map_from_entries
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import MapType

from reportflow.runtime.location import Location, escape_glob_path
from reportflow.runtime.scratch import (
    materialize,
    resolve_output_folder,
    passing_scratch,
)
from reportflow.runtime.session import temporary_settings
from reportflow.runtime.sizing import (
    is_within_broadcast_threshold,
    get_shuffle_partitions,
)
from reportflow.sources.tables import SCHEMAS, read_table, table_path

# Split a backlog into at least this many batches so that a restart reprocesses only part of it.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# State grows unbounded without a watermark, so store it on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, Spark's default checkpoint file manager spawns several processes per rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class IncrementalJob:
    """Manage an incremental job's output ``table`` path, checkpoint and streaming settings.

    The settings are scoped to this job's query and do not override values already set on the session.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        base_dir = resolve_output_folder(spark, output_dir)
        self.spark = spark
        self.table = f"{base_dir}/{name}"
        self._state = f"{base_dir}/streams/{name}"
        is_mounted = Location(spark, base_dir).uri().startswith("file:")
        self._checkpoint_settings = _MOUNTED_CHECKPOINT_CONF if is_mounted else {}
        self._partitions = get_shuffle_partitions(spark)

    def arrivals(self, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema.

        A directory is monitored in place for new files. For a single-file table, the stream contains the
        rows not seen by earlier runs. Deletes in the source are not propagated.
        """
        source_path = table_path(data_dir, table_name)
        source_df = read_table(self.spark, data_dir, table_name)
        if Location(self.spark, source_path).is_file():
            source_path, source_df = self._replay(source_df)
        max_files = _files_per_batch(len(source_df.inputFiles()))
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", max_files
        )
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(
            escape_glob_path(source_path)
        )

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new rows or, for an aggregation, its updated groups."""
        self.for_each_numbered_batch(
            stream_df, lambda batch_df, _: process_batch(batch_df)
        )

    def for_each_numbered_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Like ``for_each_batch``, but also pass the batch ID, which is stable when a restart replays the batch."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with passing_scratch(self.spark):
                process_batch(batch_df, batch_id)

        self._catch_up(
            stream_df.writeStream.outputMode("update").foreachBatch(
                process_with_cleanup
            )
        )

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append the stream's rows to the job's table exactly once, and return the whole table."""
        self._catch_up(
            stream_df.writeStream.format("parquet").option("path", self.table)
        )
        return self.spark.read.schema(stream_df.schema).parquet(
            escape_glob_path(self.table)
        )

    def _replay(self, source_df: DataFrame) -> tuple[str, DataFrame]:
        """Stage new rows in the replay directory, split into files for batching. Return its path and contents.

        Comparing rows rather than modification times detects every change and also resumes an interrupted copy.
        """
        replay_dir = f"{self._state}/replay"
        parallelism = self.spark.sparkContext.defaultParallelism
        reader = self.spark.read.schema(source_df.schema)
        is_first_run = not Location(self.spark, replay_dir).exists()
        with passing_scratch(self.spark):
            new_rows_df = (
                source_df
                if is_first_run
                else _except_all(
                    source_df, reader.parquet(escape_glob_path(replay_dir))
                )
            )
            if (row_count := new_rows_df.count()) or is_first_run:
                num_files = BACKLOG_BATCHES * (
                    1 if is_within_broadcast_threshold(new_rows_df) else parallelism
                )
                new_rows_df.write.option(
                    "maxRecordsPerFile", math.ceil(row_count / num_files)
                ).parquet(replay_dir, mode="append")
        replay_df = reader.parquet(escape_glob_path(replay_dir))
        # A single-file input needs few state partitions, and each one writes checkpoint files on every batch.
        self._partitions = min(
            self._partitions, max(len(replay_df.inputFiles()), parallelism)
        )
        return replay_dir, replay_df

    def _catch_up(self, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self._state}/checkpoint"
        ).trigger(availableNow=True)
        defaults = {**self._checkpoint_settings, **_ROCKSDB_STATE_STORE_CONF}
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in defaults.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(self._partitions)
        # A streaming query copies the session's settings when it starts.
        with temporary_settings(self.spark, settings):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _except_all(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Apply ``exceptAll`` with support for map columns, which Spark can only compare as arrays of entries."""
    map_cols = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    entry_arrays = {name: map_entries(name) for name in map_cols}
    diff_df = df.withColumns(entry_arrays).exceptAll(other_df.withColumns(entry_arrays))
    return materialize(
        diff_df.withColumns({name: map_from_entries(name) for name in map_cols})
    )


def _files_per_batch(num_files: int) -> int:
    """Return a capped batch size that splits the backlog evenly, reduced if the last batch would be empty."""
    even_split_size = math.ceil(num_files / BACKLOG_BATCHES)
    nonempty_last_batch_limit = (num_files - 1) // (BACKLOG_BATCHES - 1)
    return max(min(even_split_size, nonempty_last_batch_limit, MAX_FILES_PER_BATCH), 1)
