"""Conform incoming statement sheets to the expected columns and log their header metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, size, substring

from reportflow.functions.cells import empty_cell_array
from reportflow.functions.headers import width_status
from reportflow.operators.sheets import (
    value_at_row,
    with_named_cells,
    is_within_footer_cutoff,
)
from reportflow.statement import STATEMENT_LAYOUT, TITLE_ROW, SheetLayout, item_number


def conform_to_layout(
    rows: DataFrame, layout: SheetLayout = STATEMENT_LAYOUT
) -> DataFrame:
    """Trim each sheet's footer, align its ``cells`` with the layout's columns and add its ``item_number``."""
    item_col = value_at_row(TITLE_ROW, item_number(col("cells"))).alias("item_number")
    named_rows = with_named_cells(
        rows,
        layout.columns,
        item_col,
        header_row=layout.header_row,
        patterns=layout.special_characters,
    )
    trimmed_rows = named_rows.filter(is_within_footer_cutoff())
    return trimmed_rows.withColumn("cells", col("values")).drop(
        "sheet_name", "values", "blank_row"
    )


def get_head_row_cells(row_idx: int) -> Column:
    """Return the cells of a leading row in a workbook summary, or an empty array if the sheet is too short."""
    return coalesce(get("head", row_idx), empty_cell_array())


def filter_valid_workbooks(summaries: DataFrame) -> DataFrame:
    """Return the summaries of readable workbooks that contain the data sheet."""
    return summaries.filter(col("status") == "ok")


def rejected(summaries: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the rejection reason."""
    return summaries.filter(col("status") != "ok").drop("head")


def header_log(
    summaries: DataFrame, layout: SheetLayout, *extra_cols: Column
) -> DataFrame:
    """Return each valid workbook's item number, original header, width status and ``extra_cols``.

    ``count_text`` is the column count truncated to two characters, so 100 columns are logged as ``10``;
    ``column_count`` is the exact count.
    """
    column_count = size(get_head_row_cells(layout.header_row)).cast("long")
    return filter_valid_workbooks(summaries).select(
        "file_name",
        substring(column_count.cast("string"), 1, 2).alias("count_text"),
        item_number(get_head_row_cells(TITLE_ROW)).alias("item_number"),
        get_head_row_cells(layout.header_row).alias("header"),
        column_count.alias("column_count"),
        width_status(column_count, layout.expected_width).alias("width_status"),
        *extra_cols,
    )
