"""Jobs that fetch, store and stage files from a document library.

The file store and the staging area are tables of file names and bytes. This compacts billions of small
files into a few large ones while preserving exact file names and empty files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reportflow.operators.batches import split_into_range_batches
from reportflow.operators.latest import without_superseded
from reportflow.operators.library import (
    FILE_KEY,
    get_latest_source_uploads,
    fetch_files,
    fingerprint,
)
from reportflow.runtime.scratch import resolve_output_folder
from reportflow.sources.stored import UpsertTable, SnapshotTable
from reportflow.sources.tables import read_table
from reportflow.statement import DEFAULT_SETTINGS, WorkbookSettings

__all__ = ["fetch_files_by_name", "file_store_upsert", "stage_source_files"]


def file_store(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the ``file_store`` table, in which a higher ``upload_id`` replaces a file's entire record."""
    schema = "folder string, file_name string, upload_id bigint, modified_at timestamp_ntz, file_bytes binary"
    return UpsertTable(
        spark,
        f"{folder}/file_store",
        schema,
        FILE_KEY,
        ["upload_id"],
        pick=without_superseded,
    )


def get_staging_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the ``staging`` table, which holds the source files of the latest run."""
    return SnapshotTable(
        spark,
        f"{folder}/staging",
        "file_name string, upload_id bigint, file_bytes binary",
    )


def stage(source_files: DataFrame, folder: str) -> DataFrame:
    """Atomically overwrite the staging table with the files that have non-null bytes, and return its contents."""
    staging = get_staging_table(source_files.sparkSession, folder)
    staging.replace(source_files.filter(col("file_bytes").isNotNull()))
    return staging.read()


def fetch_files_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each file named in a metadata request exists, along with its size and digest.

    Only the requested uploads are hashed.
    """
    uploads = read_table(spark, data_dir, "library_files").select(
        *FILE_KEY, "upload_id", "file_bytes"
    )
    return fetch_files(
        uploads, read_table(spark, data_dir, "metadata_updates"), fingerprint
    )


def file_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: int | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert the uploads into the file store in order, and return the size and digest of each stored file.

    Incremental runs pass ``since`` to read only uploads with that id or higher; reprocessing is idempotent.
    """
    store = file_store(spark, resolve_output_folder(spark, output_dir))
    uploads = read_table(spark, data_dir, "library_files")
    if since is not None:
        uploads = uploads.filter(col("upload_id") >= since)
    for batch in split_into_range_batches(uploads, "upload_id", batches):
        store.upsert(batch)
    return fingerprint(store.read())


def stage_source_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: WorkbookSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the staging table with the latest source files, and return the size and digest of each.

    A file whose latest upload has null bytes is skipped, with no fallback to an older upload.
    """
    source_files = get_latest_source_uploads(
        read_table(spark, data_dir, "library_files"), settings
    )
    return fingerprint(
        stage(source_files, resolve_output_folder(spark, output_dir))
    ).drop("upload_id")
