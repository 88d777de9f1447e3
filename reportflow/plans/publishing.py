"""Jobs that publish tables as workbooks. Each job reads back the files it wrote and returns their contents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_format,
    format_string,
    get,
    left,
    length,
    lit,
    raise_error,
    size,
    when,
)

from reportflow.functions.cells import serial_to_date
from reportflow.functions.literals import array_literal
from reportflow.operators.benchmark import BENCHMARK, compute_return_spreads
from reportflow.operators.joins import lookup_join
from reportflow.operators.returns import closing_prices, monthly_returns
from reportflow.operators.sheets import value_at_row
from reportflow.operators.statements import conform_to_layout
from reportflow.runtime.scratch import materialize, resolve_output_folder
from reportflow.runtime.sizing import materialize_if_large
from reportflow.sources.files import (
    require_all_written,
    get_failed_writes,
    get_written_files,
)
from reportflow.sources.stored import store
from reportflow.sources.tables import read_table
from reportflow.sources.workbook_reader import load_workbooks, sheet_rows
from reportflow.sources.workbook_writer import TableBlock, write_workbooks
from reportflow.statement import (
    DEFAULT_SETTINGS,
    HEADER_ROW,
    STATEMENT_LAYOUT,
    TARGET_COLUMN_WIDTH,
    TARGET_SHEETS,
    TARGET_SIZED_COLUMNS,
    TITLE_ROW,
    SheetLayout,
    WorkbookSettings,
)

__all__ = ["export_price_workbooks", "publish_returns_workbooks", "workbook_publish"]

log = logging.getLogger(__name__)

# Header row index for published tables. Leaves room above for a title and a blank row.
TABLE_START_ROW = 2


def publish_statements(
    statements: DataFrame,
    rows: DataFrame,
    target: str,
    layout: SheetLayout = STATEMENT_LAYOUT,
) -> DataFrame:
    """Write a three-sheet workbook per statement and return the write results.

    ``statements`` has one row per ``file_name``, with its ``title``, original ``header`` and
    ``row_count``; ``rows`` are the conformed rows. The first sheet contains the title followed by the
    rows, the second the original header and the third the row count.
    """
    data_sheet, header_sheet, summary_sheet = TARGET_SHEETS
    statements = statements.withColumn("expected", array_literal(layout.columns))
    blocks = [
        TableBlock(statements, data_sheet, ["title"], header=False),
        TableBlock(statements, data_sheet, ["expected"], TABLE_START_ROW, header=False),
        TableBlock(
            rows,
            data_sheet,
            ["cells"],
            TABLE_START_ROW + 1,
            header=False,
            order_by=["row_idx"],
        ),
        TableBlock(statements, header_sheet, ["header"], header=False),
        TableBlock(statements, summary_sheet, ["row_count"]),
    ]
    return write_workbooks(blocks, target, (TARGET_SIZED_COLUMNS, TARGET_COLUMN_WIDTH))


def with_row_count(statements: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each statement's conformed row count as ``row_count``, including statements found only in ``rows``."""
    row_counts = rows.groupBy("file_name").agg(count("*").alias("row_count"))
    return statements.join(row_counts, "file_name", "full").fillna({"row_count": 0})


def workbook_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: WorkbookSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each statement in ``sheet_rows`` to the target folder as a three-sheet workbook with the same name.

    Failed writes are recorded in the ``publish_failures`` table.
    """
    source_rows = read_table(spark, data_dir, "sheet_rows").filter(
        col("sheet_name") == settings.data_sheet
    )
    conformed_rows = materialize_if_large(conform_to_layout(source_rows))
    title = value_at_row(TITLE_ROW, get("cells", 0))
    header = value_at_row(HEADER_ROW, col("cells"))
    leading_rows = source_rows.filter(col("row_idx") <= HEADER_ROW)
    statements = leading_rows.groupBy("file_name").agg(
        title.alias("title"), header.alias("header")
    )
    folder = resolve_output_folder(spark, output_dir)
    target = f"{folder}/{settings.target_folder}"
    write_results = publish_statements(
        materialize(with_row_count(statements, conformed_rows)), conformed_rows, target
    )
    _report_failures(write_results, f"{folder}/publish_failures")
    return _read_published_rows(write_results, target).filter(size("cells") > 0)


def export_price_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each symbol's closing prices as a workbook in the ``price_workbooks`` folder.

    Dates and prices are written as typed cells, not text. Failed writes are recorded in the
    ``export_failures`` table.
    """
    prices = materialize_if_large(
        closing_prices(read_table(spark, data_dir, "daily_prices"))
    )
    export_rows = prices.withColumn("file_name", concat("symbol", lit(".xlsx")))
    folder = resolve_output_folder(spark, output_dir)
    target = f"{folder}/price_workbooks"
    block = TableBlock(
        export_rows,
        TARGET_SHEETS[0],
        ["trade_date", "price"],
        TABLE_START_ROW,
        order_by=["trade_date"],
    )
    write_results = write_workbooks([block], target)
    _report_failures(write_results, f"{folder}/export_failures")
    return (
        _read_published_rows(write_results, target)
        .filter(col("row_idx") > TABLE_START_ROW)
        .select(
            left("file_name", length("file_name") - len(".xlsx")).alias("symbol"),
            "row_idx",
            serial_to_date(get("cells", 0)).alias("trade_date"),
            get("cells", 1).cast("double").alias("price"),
        )
    )


def publish_returns_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Publish each month's returns and spreads as a titled workbook in the ``returns_workbooks`` folder.

    Fails if a month's symbols exceed the sheet row limit, because a partial report would be misleading.
    """
    spreads = compute_return_spreads(
        monthly_returns(read_table(spark, data_dir, "daily_prices")), benchmark
    )
    report = materialize_if_large(spreads).withColumn(
        "month", date_format("month_start", "yyyy-MM")
    )
    report = report.withColumn("file_name", concat("month", lit(".xlsx")))
    sheet = TARGET_SHEETS[0]
    blocks = [
        TableBlock(
            report.select("file_name", "month").distinct(),
            sheet,
            ["month"],
            TITLE_ROW,
            header=False,
        ),
        TableBlock(
            report,
            sheet,
            ["symbol", "monthly_return", "spread"],
            TABLE_START_ROW,
            order_by=["symbol"],
        ),
    ]
    target = f"{resolve_output_folder(spark, output_dir)}/returns_workbooks"
    write_results = write_workbooks(blocks, target)
    require_all_written(write_results)

    rows = materialize(_read_published_rows(write_results, target))
    month_start = concat(get("cells", 0), lit("-01")).cast("date").alias("month_start")
    titles = rows.filter(col("row_idx") == TITLE_ROW).select("file_name", month_start)
    return lookup_join(
        rows.filter(col("row_idx") > TABLE_START_ROW), titles, ["file_name"]
    ).select(
        "month_start",
        "row_idx",
        coalesce(get("cells", 0), lit("")).alias("symbol"),
        get("cells", 1).cast("double").alias("monthly_return"),
        get("cells", 2).cast("double").alias("spread"),
    )


def _report_failures(write_results: DataFrame, path: str) -> None:
    if failure_count := store(get_failed_writes(write_results), path).count():
        log.warning(
            "%d files could not be written; they are listed in %s.", failure_count, path
        )


def _read_published_rows(write_results: DataFrame, target: str) -> DataFrame:
    """Read back the rows of the written files. An unreadable file fails the job instead of being silently skipped."""
    decoded = load_workbooks(get_written_files(write_results), target)
    read_error = raise_error(
        format_string("%s cannot be read back. %s", "file_name", "detail")
    )
    checked_row_idx = when(col("detail").isNotNull(), read_error).otherwise(
        col("row_idx")
    )
    return sheet_rows(decoded.withColumn("row_idx", checked_row_idx))
