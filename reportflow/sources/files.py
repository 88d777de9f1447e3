"""List, read and write files by name on the executors.

Spark's ``binaryFile`` source skips empty files and names that begin with ``_`` or ``.``, and treats
brackets as glob patterns. User-supplied files hit all of these cases, so this module treats names literally.
Folders can be on any shared file system that Arrow can access from the executors.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reportflow.runtime.location import Location
from reportflow.runtime.scratch import materialize
from reportflow.runtime.sizing import is_within_broadcast_threshold

_PARTIAL_PREFIX = ".partial-"
_MAX_NAME_BYTES = 255
_FILES_PER_TASK = 20_000
_BATCH_FILES = 4096
_BATCH_BYTES = 32 << 20

# A file name and a callback that writes the file's content to a stream.
PendingFile = tuple[str, Callable[[BinaryIO], object]]


class FileContentError(Exception):
    """A file's content could not be generated. The failure is reported and other files are still written."""


def to_safe_file_name(file_name: str) -> str:
    """Return ``file_name`` if it is safe to use, otherwise its SHA-256 digest plus any valid extension.

    Hashing unsafe names, such as those containing a path separator, prevents path traversal.
    """
    is_basename = file_name.strip(".") and not re.search(r"[/\\\x00]", file_name)
    if (
        is_basename
        and len(file_name.encode()) <= _MAX_NAME_BYTES
        and not file_name.startswith(_PARTIAL_PREFIX)
    ):
        return file_name
    extension = re.search(r"(\.[A-Za-z0-9]{1,8})?\Z", file_name)[0]
    return hashlib.sha256(file_name.encode()).hexdigest() + extension


def list_folder(spark: SparkSession, folder: str, name_contains: str = "") -> DataFrame:
    """List each ``file_name`` directly in ``folder`` that contains ``name_contains`` (literal, case-sensitive).

    Raises if the folder is missing. The listing task handles only names; ``read_files`` then
    distributes them across the cluster.
    """
    uri = Location(spark, folder).uri()

    def list_file_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names_table = pa.table(
            {"file_name": pa.array(Folder.at(uri).file_names(), pa.string())}
        )
        yield from names_table.to_batches(_BATCH_FILES)

    names_df = spark.range(0, 1, numPartitions=1).mapInArrow(
        list_file_names, "file_name string"
    )
    return materialize(names_df.filter(col("file_name").contains(name_contains)))


def read_files(names_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``file_bytes`` column with the content of each ``file_name`` in ``folder``, or null if it is missing."""
    spark = names_df.sparkSession
    uri = Location(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = Folder.at(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["file_name"].to_pylist(), 1):
                contents.append(source.read(name))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    chunk = batch.slice(end - len(contents), len(contents))
                    yield chunk.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    # Spark would size partitions by the names rather than the file contents, creating far too few tasks.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (
            0
            if is_within_broadcast_threshold(names_df)
            else names_df.count() // _FILES_PER_TASK
        ),
    )
    partitioned_df = names_df.repartition(num_partitions, "file_name")
    return partitioned_df.mapInArrow(
        read_partition,
        names_df.withColumn("file_bytes", lit(None).cast("binary")).schema,
    )


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's non-null ``file_bytes`` to its ``file_name``. Returns write results like ``write_each``."""

    def iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[PendingFile]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                yield name.as_py(), lambda stream, content=content: stream.write(
                    content.as_buffer()
                )

    return write_each(
        files_df.select("file_name", "file_bytes").dropna(), folder, iter_files
    )


def write_each(
    rows: DataFrame,
    folder: str,
    iter_files: Callable[[Iterator[pa.RecordBatch]], Iterable[PendingFile]],
) -> DataFrame:
    """Write the files that ``iter_files`` yields for each partition, overwriting any with the same name.

    Runs eagerly and returns one result row per file, with its ``file_name`` and an ``error`` if the
    write failed. Files get their final name only when complete, so executor failures and task
    retries cannot leave a corrupt file.
    """
    uri = Location(rows.sparkSession, folder).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = Folder.at(uri)
        target.file_system.create_dir(target.path)
        results = (
            {"file_name": name, "error": target.write(name, writer)}
            for name, writer in iter_files(batches)
        )
        while chunk := list(islice(results, _BATCH_FILES)):
            yield pa.RecordBatch.from_pylist(
                chunk, pa.schema({"file_name": pa.string(), "error": pa.string()})
            )

    return materialize(
        rows.mapInArrow(write_partition, "file_name string, error string")
    )


def get_written_files(results_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each successfully written file."""
    return results_df.filter(col("error").isNull()).select("file_name")


def get_failed_writes(results_df: DataFrame) -> DataFrame:
    """Return the write results that have an error."""
    return results_df.filter(col("error").isNotNull())


def require_all_written(results_df: DataFrame) -> None:
    """Raise ``OSError`` unless every file was written."""
    if failures := get_failed_writes(results_df).take(5):
        examples = "; ".join(f"{name}: {error}" for name, error in failures)
        raise OSError(f"Some files could not be written, such as {examples}")


@dataclass(frozen=True)
class Folder:
    """Executor-side access to a folder through an Arrow file system."""

    file_system: fs.FileSystem
    path: str

    @classmethod
    def at(cls, uri: str) -> "Folder":
        return cls(*fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri)))

    def file_names(self) -> list[str]:
        entries = self.file_system.get_file_info(fs.FileSelector(self.path))
        return [
            e.base_name
            for e in entries
            if e.is_file and not e.base_name.startswith(_PARTIAL_PREFIX)
        ]

    def open(self, name: str) -> pa.NativeFile:
        return self.file_system.open_input_file(
            f"{self.path}/{to_safe_file_name(name)}"
        )

    def read(self, name: str) -> bytes | None:
        try:
            with self.open(name) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def write(self, name: str, writer: Callable[[BinaryIO], object]) -> str | None:
        """Write to a unique temporary file, then move it into place. Returns the error message, if any."""
        temp_path = f"{self.path}/{_PARTIAL_PREFIX}{uuid.uuid4().hex}"
        try:
            with self.file_system.open_output_stream(
                temp_path, buffer_size=1 << 16
            ) as stream:
                writer(stream)
            self.file_system.move(temp_path, f"{self.path}/{to_safe_file_name(name)}")
        except (OSError, FileContentError) as error:
            return str(error)
        finally:
            if self.file_system.get_file_info(temp_path).is_file:
                self.file_system.delete_file(temp_path)
        return None
