"""Query a document library stored as one row per upload. A file's highest ``upload_id`` is its latest version."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2

from reportflow.operators.joins import unique_join
from reportflow.runtime.sizing import materialize_if_large
from reportflow.statement import WorkbookSettings

FILE_KEY = ("folder", "file_name")


def is_source(settings: WorkbookSettings) -> Column:
    """Match uploads directly in the source folder whose file name contains ``settings.name_text``."""
    return (col("folder") == settings.source_folder) & col("file_name").contains(
        settings.name_text
    )


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return each file's latest upload. Superseded IDs are usually few, so an anti-join avoids shuffling contents."""
    superseded_df = uploads_df.select("upload_id").join(
        _get_latest_upload_ids(uploads_df), "upload_id", "left_anti"
    )
    return unique_join(uploads_df, superseded_df, ["upload_id"], "left_anti")


def get_latest_source_uploads(
    uploads_df: DataFrame, settings: WorkbookSettings, *columns: str | Column
) -> DataFrame:
    """Return ``file_name``, ``upload_id``, ``file_bytes`` and ``columns`` for each source file's latest upload."""
    sources_df = uploads_df.filter(is_source(settings)).select(
        *FILE_KEY, "upload_id", "file_bytes", *columns
    )
    return get_latest_uploads(sources_df).drop("folder")


def fetch_files(
    uploads_df: DataFrame,
    requested_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda files: files,
) -> DataFrame:
    """Return a ``found`` flag and the latest upload for each distinct file in ``requested_df``.

    Uploads are selected by name and ID only. ``transform`` is then applied to just the selected rows.
    """
    resolved_df = materialize_if_large(
        requested_df.select(*FILE_KEY)
        .distinct()
        .join(_get_latest_upload_ids(uploads_df), list(FILE_KEY), "left")
    )
    found_df = transform(
        unique_join(
            uploads_df,
            resolved_df.select("upload_id").dropna(),
            ["upload_id"],
            "left_semi",
        )
    )
    result_df = found_df.unionByName(
        resolved_df.filter(col("upload_id").isNull()), allowMissingColumns=True
    )
    return result_df.select(
        *FILE_KEY,
        col("upload_id").isNotNull().alias("found"),
        *found_df.drop(*FILE_KEY).columns
    )


def fingerprint(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with its ``size_bytes`` and ``sha256``."""
    content = col("file_bytes")
    fingerprint_cols = {
        "size_bytes": length(content).cast("long"),
        "sha256": sha2(content, 256),
    }
    return files.withColumns(fingerprint_cols).drop("file_bytes")


def _get_latest_upload_ids(uploads_df: DataFrame) -> DataFrame:
    return uploads_df.groupBy(*FILE_KEY).agg(F.max("upload_id").alias("upload_id"))
