"""The end-to-end workbook ETL pipeline, exposed as a single entry point for a scheduler."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, get, lit

from reportflow.functions.headers import clean_header
from reportflow.operators.library import get_latest_source_uploads
from reportflow.operators.mappings import look_up
from reportflow.operators.statements import (
    conform_to_layout,
    get_head_row_cells,
    header_log,
    rejected,
)
from reportflow.plans.files import stage
from reportflow.plans.publishing import publish_statements, with_row_count
from reportflow.runtime.scratch import materialize, resolve_output_folder
from reportflow.runtime.sizing import materialize_if_large
from reportflow.sources.files import require_all_written, get_written_files
from reportflow.sources.manifest import Manifest
from reportflow.sources.stored import store
from reportflow.sources.tables import read_table
from reportflow.sources.workbook_reader import (
    read_workbooks,
    sheet_rows,
    get_workbook_summaries,
)
from reportflow.statement import (
    DEFAULT_SETTINGS,
    STATEMENT_LAYOUT,
    TITLE_ROW,
    SheetLayout,
    WorkbookSettings,
)

__all__ = ["scheduled_workbook_etl"]

log = logging.getLogger(__name__)


def scheduled_workbook_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: WorkbookSettings = DEFAULT_SETTINGS,
    layout: SheetLayout = STATEMENT_LAYOUT,
) -> DataFrame:
    """Stage, read, clean, validate, enrich, publish and tag every source workbook, and return the run log.

    Writes the following to the output folder:

    - ``staging``: the source files for the current run only.
    - ``quarantine``: sources that are not valid workbooks or lack the data sheet. The run continues without them.
    - ``statement_log``: each statement's original and cleaned header, ``width_status``, row count and code.
    - the target folder: one three-sheet workbook per statement, named after its source file.
    - ``target_manifest``: the code field of each published file.
    - ``run_log``: one row per source, with status ``published`` or ``rejected``.

    Every step overwrites its output by name, so an interrupted run is safe to retry. If a workbook
    cannot be written, the others are still published and tagged before the run fails.
    """
    folder = resolve_output_folder(spark, output_dir)
    sources = get_latest_source_uploads(
        read_table(spark, data_dir, "library_files"), settings
    )

    log.info(
        "Staging the files of %s that have %r in their name.",
        settings.source_folder,
        settings.name_text,
    )
    staged = stage(sources, folder)
    missing_content = sources.filter(col("file_bytes").isNull())
    decoded = materialize(
        read_workbooks(
            staged.unionByName(missing_content), settings.data_sheet, layout.head_rows
        )
    )
    quarantined = store(
        rejected(get_workbook_summaries(decoded)), f"{folder}/quarantine"
    )

    rows = materialize_if_large(conform_to_layout(sheet_rows(decoded), layout))
    summaries = _summarize_statements(
        get_workbook_summaries(decoded),
        rows,
        read_table(spark, data_dir, "code_mappings"),
        layout,
    )
    statements = store(summaries, f"{folder}/statement_log")

    log.info("Publishing to %s/%s.", folder, settings.target_folder)
    write_results = publish_statements(
        statements, rows, f"{folder}/{settings.target_folder}", layout
    )
    published = statements.join(
        get_written_files(write_results), "file_name", "left_semi"
    )
    manifest = Manifest(spark, f"{folder}/target_manifest")
    manifest.tag(
        published, settings.target_folder, settings.code_field, col("metadata_code")
    )
    require_all_written(write_results)

    run_log = store(_build_run_log(statements, quarantined), f"{folder}/run_log")
    _log_outcome(run_log, layout)
    return run_log


def _summarize_statements(
    workbook_summaries: DataFrame,
    rows: DataFrame,
    code_mappings: DataFrame,
    layout: SheetLayout,
) -> DataFrame:
    statements = header_log(
        workbook_summaries, layout, get(get_head_row_cells(TITLE_ROW), 0).alias("title")
    )
    statements = statements.withColumn(
        "clean_header", clean_header(col("header"), layout.special_characters)
    )
    return with_row_count(
        look_up(statements, "item_number", code_mappings, "metadata_code"), rows
    )


def _build_run_log(statements: DataFrame, quarantined: DataFrame) -> DataFrame:
    log_columns = "item_number", "column_count", "row_count", "metadata_code"
    return statements.select(
        "file_name", lit("published").alias("status"), *log_columns
    ).unionByName(
        quarantined.select("file_name", lit("rejected").alias("status")),
        allowMissingColumns=True,
    )


def _log_outcome(run_log: DataFrame, layout: SheetLayout) -> None:
    is_published = col("status") == "published"
    has_wrong_width = col("column_count") != layout.expected_width
    counts = run_log.agg(
        count_if(is_published), count_if(has_wrong_width), count_if(~is_published)
    ).first()
    level = logging.WARNING if any(counts[1:]) else logging.INFO
    log.log(
        level,
        "Published %d statements, %d of them with too few or too many columns; rejected %d.",
        *counts,
    )
