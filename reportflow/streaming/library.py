"""Incremental jobs that update workbook rows, header alerts and metadata fields from uploads and requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from reportflow.functions.headers import width_status
from reportflow.operators.joins import lookup_join
from reportflow.operators.latest import latest_row, latest_version
from reportflow.operators.library import is_source
from reportflow.operators.statements import (
    conform_to_layout,
    get_head_row_cells,
    rejected,
)
from reportflow.runtime.scratch import materialize
from reportflow.sources.manifest import FIELD_KEY, REQUEST_ORDER
from reportflow.sources.stored import UpsertTable
from reportflow.sources.workbook_reader import (
    inspect_workbooks,
    read_workbooks,
    sheet_rows,
    get_workbook_summaries,
)
from reportflow.statement import (
    DEFAULT_SETTINGS,
    STATEMENT_LAYOUT,
    SheetLayout,
    WorkbookSettings,
)
from reportflow.streaming.runner import IncrementalJob

__all__ = ["stream_header_alerts", "stream_metadata_fields", "stream_workbook_ingest"]

_CONFORMED_ROWS_SCHEMA = (
    "file_name string, row_idx bigint, upload_id bigint, cells array<string>"
)
_QUARANTINE_SCHEMA = "upload_id bigint, file_name string, status string, detail string"


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: WorkbookSettings = DEFAULT_SETTINGS,
    layout: SheetLayout = STATEMENT_LAYOUT,
) -> DataFrame:
    """Upsert new and re-uploaded source workbooks into the ``conformed_rows`` table.

    The highest ``upload_id`` of a file replaces all its earlier rows, regardless of arrival order. Each upload
    is stored with a marker row (null ``row_idx``), which acts as a tombstone if the upload is unreadable.
    Every unreadable upload is recorded in ``conformed_rows_quarantine``, even if a later upload fixes the file.
    """
    job = IncrementalJob(spark, output_dir, "conformed_rows")
    rows_table = UpsertTable(
        spark,
        job.table,
        _CONFORMED_ROWS_SCHEMA,
        ["file_name"],
        ["upload_id"],
        pick=latest_version,
    )
    quarantine_table = UpsertTable(
        spark, f"{job.table}_quarantine", _QUARANTINE_SCHEMA, ["upload_id"]
    )

    def process_batch(uploads_df: DataFrame) -> None:
        parsed_df = materialize(read_workbooks(uploads_df, settings.data_sheet))
        quarantine_table.upsert(rejected(get_workbook_summaries(parsed_df)))
        markers_df = (
            get_workbook_summaries(parsed_df)
            .groupBy("file_name")
            .agg(F.max("upload_id").alias("upload_id"))
        )
        latest_rows_df = lookup_join(
            sheet_rows(parsed_df),
            markers_df.select("upload_id"),
            ["upload_id"],
            "left_semi",
        )
        rows_table.upsert(
            conform_to_layout(latest_rows_df, layout).unionByName(
                markers_df, allowMissingColumns=True
            )
        )

    sources_df = job.arrivals(data_dir, "library_files").filter(is_source(settings))
    job.for_each_batch(
        sources_df.select("file_name", "upload_id", "file_bytes"), process_batch
    )
    rows_table.settle()
    return rows_table.read().filter(col("row_idx").isNotNull())


def stream_header_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: WorkbookSettings = DEFAULT_SETTINGS,
    layout: SheetLayout = STATEMENT_LAYOUT,
) -> DataFrame:
    """Append a row to ``header_alerts`` for each new source file that is unreadable or has the wrong column count."""
    job = IncrementalJob(spark, output_dir, "header_alerts")
    uploads_df = job.arrivals(data_dir, "library_files").filter(is_source(settings))
    files_df = uploads_df.select("upload_id", "file_name", "file_bytes")
    inspected_df = inspect_workbooks(files_df, settings.data_sheet, layout.head_rows)
    status = col("status")
    column_count = when(
        status == "ok", size(get_head_row_cells(layout.header_row)).cast("long")
    )
    alert = (
        when(status == "ok", width_status(column_count, layout.expected_width))
        .when(status == "no_bytes", "unreadable")
        .otherwise(status)
    )
    checked_df = inspected_df.select(
        "upload_id",
        "file_name",
        alert.alias("alert"),
        column_count.alias("column_count"),
    )
    return job.append(checked_df.filter(col("alert") != "ok"))


def stream_metadata_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest value per file and field into ``metadata_fields``, handling out-of-order requests."""
    job = IncrementalJob(spark, output_dir, "metadata_fields")
    requests_df = job.arrivals(data_dir, "metadata_updates").select(
        *FIELD_KEY, "field_value", *REQUEST_ORDER
    )
    fields_table = UpsertTable(
        spark, job.table, requests_df.schema, FIELD_KEY, REQUEST_ORDER
    )
    job.for_each_batch(
        requests_df,
        lambda batch_df: fields_table.upsert(
            latest_row(batch_df, FIELD_KEY, REQUEST_ORDER)
        ),
    )
    return fields_table.read()
