"""Inspect the workbooks in a document library and ingest the source statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from reportflow.operators.joins import lookup_join, unique_join
from reportflow.operators.library import FILE_KEY, get_latest_source_uploads
from reportflow.operators.sheets import cells_as_columns
from reportflow.operators.statements import (
    filter_valid_workbooks,
    conform_to_layout,
    get_head_row_cells,
    header_log,
    rejected,
)
from reportflow.operators.versions import diff_upload_cells
from reportflow.runtime.scratch import materialize, resolve_output_folder
from reportflow.sources.files import (
    list_folder,
    require_all_written,
    write_files,
    get_written_files,
)
from reportflow.sources.stored import store
from reportflow.sources.tables import read_table
from reportflow.sources.workbook_reader import (
    inspect_workbooks,
    load_workbooks,
    read_workbooks,
    sheet_rows,
    get_workbook_summaries,
)
from reportflow.statement import (
    COSTED_STATEMENT_LAYOUT,
    DEFAULT_SETTINGS,
    STATEMENT_LAYOUT,
    SheetLayout,
    WorkbookSettings,
)

__all__ = [
    "ingest_folder",
    "workbook_header_log",
    "workbook_ingest",
    "workbook_sheet_rows",
    "workbook_titles",
    "workbook_validation",
    "workbook_version_changes",
]


def workbook_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: WorkbookSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate that each upload is a readable workbook containing the data sheet, and list its sheets.

    Writes all validation results to the ``upload_checks`` table and the failures to ``upload_quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir)
    inspected = inspect_workbooks(
        _read_uploads(spark, data_dir, "file_name"), settings.data_sheet
    )
    checks = inspected.select(
        "upload_id", "file_name", "status", "sheet_names", "detail"
    )
    checks = store(checks, f"{folder}/upload_checks")
    store(rejected(checks), f"{folder}/upload_quarantine")
    return checks


def workbook_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    skip_rows: int = 0,
    settings: WorkbookSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Extract the title (first cell after ``skip_rows``) and the header below it from each valid upload's data sheet."""
    inspected = inspect_workbooks(
        _read_uploads(spark, data_dir, "file_name"), settings.data_sheet, skip_rows + 2
    )
    return filter_valid_workbooks(inspected).select(
        "upload_id",
        "file_name",
        get(get_head_row_cells(skip_rows), 0).alias("title"),
        get(get_head_row_cells(skip_rows + 1), 0).alias("first_header"),
    )


def workbook_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all sheets of each upload into indexed rows of cells, with one error row per unreadable upload."""
    is_readable = col("row_idx").isNotNull()
    return (
        read_workbooks(_read_uploads(spark, data_dir))
        .filter(is_readable | (col("status") != "ok"))
        .withColumns({"readable": is_readable, "error": col("detail")})
        .select("upload_id", "sheet_name", "row_idx", "cells", "readable", "error")
    )


def workbook_header_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: WorkbookSettings = DEFAULT_SETTINGS,
    layout: SheetLayout = STATEMENT_LAYOUT,
) -> DataFrame:
    """Write each source workbook's column count, item number and original header to the ``header_log`` table."""
    sources = get_latest_source_uploads(
        read_table(spark, data_dir, "library_files"), settings
    )
    log = header_log(
        inspect_workbooks(sources, settings.data_sheet, layout.head_rows), layout
    )
    return store(log, f"{resolve_output_folder(spark, output_dir)}/header_log")


def workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: WorkbookSettings = DEFAULT_SETTINGS,
    layout: SheetLayout = STATEMENT_LAYOUT,
) -> DataFrame:
    """Download the latest source files to the ``downloads`` folder and load them into a single table.

    ``statement_rows`` holds each sheet's rows up to its totals row, with the columns defined by ``layout``.
    ``ingest_quarantine`` lists files that are unreadable or missing the data sheet, and ``width_warnings`` lists
    files loaded with too few or too many columns. Only this run's downloads are read, so files removed from
    the library are not re-ingested.
    """
    folder = resolve_output_folder(spark, output_dir)
    sources = get_latest_source_uploads(
        read_table(spark, data_dir, "library_files"), settings
    )
    download_dir = f"{folder}/downloads"
    write_results = write_files(
        sources.withColumn("file_bytes", coalesce("file_bytes", lit(b""))), download_dir
    )
    require_all_written(write_results)
    rows, _ = _load_statements(
        get_written_files(write_results),
        download_dir,
        folder,
        settings.data_sheet,
        layout,
    )
    wide_rows = rows.select(
        "file_name", "row_idx", "item_number", *cells_as_columns(layout.columns)
    )
    return store(wide_rows, f"{folder}/statement_rows")


def ingest_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: WorkbookSettings = DEFAULT_SETTINGS,
    layout: SheetLayout = COSTED_STATEMENT_LAYOUT,
) -> DataFrame:
    """Load the workbook files in the source folder whose names contain ``settings.name_text``.

    The source folder is relative to ``data_dir``. The ``folder_rows`` table holds each sheet's rows up to its
    totals row, with ``cells`` aligned to the layout's columns. See ``workbook_ingest`` for ``ingest_quarantine``
    and ``width_warnings``. Returns the ``loaded`` rows plus one row per ``rejected`` file.
    """
    folder = resolve_output_folder(spark, output_dir)
    source_dir = f"{data_dir}/{settings.source_folder}"
    file_names = list_folder(spark, source_dir, settings.name_text)
    rows, quarantined = _load_statements(
        file_names, source_dir, folder, settings.data_sheet, layout
    )
    loaded_rows = rows.select(
        "file_name", "row_idx", lit("loaded").alias("status"), "cells"
    )
    rejected_files = quarantined.select("file_name", lit("rejected").alias("status"))
    return store(loaded_rows, f"{folder}/folder_rows").unionByName(
        rejected_files, allowMissingColumns=True
    )


def workbook_version_changes(
    spark: SparkSession, data_dir: str, *, settings: WorkbookSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the data sheet cells that changed between consecutive readable uploads of each file.

    Cells are compared by position, so inserting a row also shows up as changes in the rows below it. Files
    with only one upload are never parsed.
    """
    uploads = _read_uploads(spark, data_dir, *FILE_KEY)
    multi_version_files = (
        uploads.groupBy(*FILE_KEY).count().filter(col("count") > 1).select(*FILE_KEY)
    )
    upload_ids = lookup_join(
        uploads.drop("file_bytes"), multi_version_files, FILE_KEY, "left_semi"
    ).select("upload_id")
    parsed = materialize(
        read_workbooks(
            unique_join(uploads, upload_ids, ["upload_id"], "left_semi"),
            settings.data_sheet,
        )
    )
    return diff_upload_cells(
        filter_valid_workbooks(get_workbook_summaries(parsed)), sheet_rows(parsed)
    )


def _load_statements(
    file_names: DataFrame,
    source_dir: str,
    output_dir: str,
    sheet_name: str,
    layout: SheetLayout,
) -> tuple[DataFrame, DataFrame]:
    """Load the files, write the quarantine and width warning tables, and return (conformed rows, rejected files)."""
    parsed = materialize(
        load_workbooks(file_names, source_dir, sheet_name, layout.head_rows)
    )
    quarantined = store(
        rejected(get_workbook_summaries(parsed)), f"{output_dir}/ingest_quarantine"
    )
    store(
        header_log(get_workbook_summaries(parsed), layout).filter(
            col("width_status") != "ok"
        ),
        f"{output_dir}/width_warnings",
    )
    return conform_to_layout(sheet_rows(parsed), layout), quarantined


def _read_uploads(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "library_files").select(
        "upload_id", *columns, "file_bytes"
    )
