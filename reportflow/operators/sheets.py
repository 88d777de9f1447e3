"""Operators for cleaning worksheets in bulk.

Sheets are unordered rows of ``file_name``, ``sheet_name``, ``row_idx`` and ``cells``. Sheet-level
metadata is aggregated into one small layout row per sheet and joined back to the rows. No operator
uses a window partitioned by sheet, so a sheet does not have to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    coalesce,
    col,
    expr,
    first,
    size,
    transform,
    when,
)

from reportflow.functions.cells import (
    cell_at,
    pad_or_truncate,
    is_blank,
    empty_cell_array,
)
from reportflow.functions.headers import (
    clean_header,
    label_columns,
    find_header_positions,
)
from reportflow.functions.literals import array_literal
from reportflow.operators.joins import lookup_join
from reportflow.statement import HEADER_ROW

SHEET_KEY = ("file_name", "sheet_name")


def headers(rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Return the ``header`` of each sheet that has one."""
    return rows.filter(col("row_idx") == header_row).select(
        *SHEET_KEY, col("cells").alias("header")
    )


def get_all_sheet_headers(rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Return the ``header`` of every sheet, using an empty array if the header row is missing."""
    sheet_headers = headers(rows, header_row)
    has_header = bool_or(col("row_idx") == header_row).alias("has_header")
    sheets_without_header = (
        rows.groupBy(*SHEET_KEY).agg(has_header).filter(~col("has_header"))
    )
    return sheet_headers.unionByName(
        sheets_without_header.select(*SHEET_KEY, empty_cell_array().alias("header"))
    )


def value_at_row(row_idx: int, value: Column) -> Column:
    """Build a per-sheet aggregate that returns ``value`` at ``row_idx``, or null if that row is missing."""
    return first(when(col("row_idx") == row_idx, value), ignorenulls=True)


def compute_sheet_layouts(
    rows: DataFrame, *aggregates: Column, header_row: int = HEADER_ROW
) -> DataFrame:
    """Compute each sheet's ``blank_row`` and any extra ``aggregates`` of the rows through its header.

    ``blank_row`` is the first blank row below the header, where the data ends; null if there is none.
    """
    is_body = col("row_idx") > header_row
    layout_rows = rows.filter(~is_body | is_blank(col("cells")))
    return layout_rows.groupBy(*SHEET_KEY).agg(
        F.min(when(is_body, col("row_idx"))).alias("blank_row"), *aggregates
    )


def is_data_row() -> Column:
    """Check whether a row is above its sheet's ``blank_row``; always true if there is none."""
    return col("blank_row").isNull() | (col("row_idx") < col("blank_row"))


def is_within_footer_cutoff() -> Column:
    """Check whether a row is a data row, the ``blank_row`` or the totals row right after it."""
    return col("blank_row").isNull() | (col("row_idx") - 1 <= col("blank_row"))


def with_layout(
    rows: DataFrame, *aggregates: Column, header_row: int = HEADER_ROW
) -> DataFrame:
    """Return the rows below the header, joined with their sheet's layout columns."""
    body = rows.filter(col("row_idx") > header_row)
    return lookup_join(
        body, compute_sheet_layouts(rows, *aggregates, header_row=header_row), SHEET_KEY
    )


def trim_footer(rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Return the rows below the header, ending one row after the first blank row if there is one."""
    return (
        with_layout(rows, header_row=header_row)
        .filter(is_within_footer_cutoff())
        .drop("blank_row")
    )


def with_named_cells(
    rows: DataFrame,
    names: Sequence[str],
    *aggregates: Column,
    header_row: int = HEADER_ROW,
    patterns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``with_layout`` and add ``values``, an array of each row's cells for the header ``names``.

    With ``patterns``, the header is cleaned first. Duplicate names resolve to the leftmost column, and missing
    names yield null. Names are resolved once per sheet; only their positions are joined to the rows.
    """
    header = col("cells") if patterns is None else clean_header(col("cells"), patterns)
    positions = value_at_row(header_row, find_header_positions(header, names)).alias(
        "_positions"
    )
    values = array(
        *[expr(f"get(cells, _positions[{i}] - 1)") for i in range(len(names))]
    )
    rows_with_positions = with_layout(
        rows, positions, *aggregates, header_row=header_row
    )
    return rows_with_positions.withColumn("values", values).drop("_positions")


def cells_as_columns(names: Sequence[str]) -> list[Column]:
    """Expand ``cells`` into one column per name, aliased in lower case with underscores for spaces."""
    return [
        expr(f"cells[{i}]").alias(name.lower().replace(" ", "_"))
        for i, name in enumerate(names)
    ]


def data_rows(
    rows: DataFrame, header_row: int = HEADER_ROW, **columns: str
) -> DataFrame:
    """Return the rows between the header and the first blank row, with a column for each ``alias=header_name``."""
    named_rows = with_named_cells(
        rows, list(columns.values()), header_row=header_row
    ).filter(is_data_row())
    column_exprs = {alias: col("values")[i] for i, alias in enumerate(columns)}
    return named_rows.withColumns(column_exprs).drop("values", "blank_row")


def slice_sheet_rows(
    rows: DataFrame, skip_rows: int = 0, max_rows: int | None = None
) -> DataFrame:
    """Skip leading rows, use the next as the header and return up to ``max_rows`` rows below it.

    Every row gets the sheet's ``column_names``, and its ``cells`` are padded or truncated to match.
    """
    body = rows.filter(col("row_idx") > skip_rows)
    if max_rows is not None:
        body = body.filter(col("row_idx") <= skip_rows + max_rows)
    labels = headers(rows, skip_rows).select(
        *SHEET_KEY, label_columns(col("header")).alias("column_names")
    )
    cells = pad_or_truncate(col("cells"), size("column_names")).alias("cells")
    return lookup_join(body, labels, SHEET_KEY, "inner").select(
        *SHEET_KEY, "row_idx", "column_names", cells
    )


def select_columns_by_header(
    rows: DataFrame,
    names: Sequence[str],
    patterns: Sequence[str],
    header_row: int = HEADER_ROW,
) -> DataFrame:
    """For each row below the header, select the columns in ``names`` that its sheet has, in that order.

    Header names are compared after removing ``patterns``. The result uses ``column_names`` and
    ``column_values`` arrays, since the available columns can differ between sheets.
    """
    positions = col("positions")
    header_positions = (
        headers(rows, header_row)
        .withColumn("header", clean_header(col("header"), patterns))
        .select(
            *SHEET_KEY, find_header_positions(col("header"), names).alias("positions")
        )
    )
    matched_names = F.filter(array_literal(names), lambda _, i: positions[i] > 0)
    values = transform(array_remove(positions, 0), lambda p: cell_at(col("cells"), p))
    return lookup_join(
        rows.filter(col("row_idx") > header_row), header_positions, SHEET_KEY
    ).select(
        *SHEET_KEY,
        "row_idx",
        coalesce(when(positions.isNotNull(), matched_names), empty_cell_array()).alias(
            "column_names"
        ),
        coalesce(values, empty_cell_array()).alias("column_values"),
    )
