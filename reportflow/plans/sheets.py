"""Jobs that trim, select and parse the rows of statement sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    size,
    when,
)

from reportflow.functions.arithmetic import approx_distinct
from reportflow.functions.cells import (
    is_blank,
    parse_amount,
    parse_date,
    parse_quantity,
    trim_trailing_nulls,
)
from reportflow.functions.headers import nullify_duplicate_names
from reportflow.operators.joins import lookup_join
from reportflow.operators.sheets import (
    SHEET_KEY,
    trim_footer,
    data_rows,
    value_at_row,
    is_data_row,
    select_columns_by_header,
    compute_sheet_layouts,
    with_named_cells,
    slice_sheet_rows,
    is_within_footer_cutoff,
)
from reportflow.runtime.scratch import resolve_output_folder
from reportflow.runtime.sizing import materialize_if_large
from reportflow.sources.stored import store
from reportflow.sources.tables import read_table
from reportflow.statement import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    HEADER_ROW,
    QUANTITY_COLUMN,
    SPECIAL_CHARACTERS,
)

__all__ = [
    "approx_column_profile",
    "footer_total_check",
    "repeated_statement_lines",
    "select_wanted_columns",
    "sheet_footer_cut",
    "sheet_row_window",
    "typed_rows_load",
]

# Maps each typed column to its source header and cell parser.
TYPED_COLUMNS = {
    "entry_date": (DATE_COLUMN, parse_date),
    "quantity": (QUANTITY_COLUMN, parse_quantity),
    "amount": (AMOUNT_COLUMN, parse_amount),
}


def sheet_row_window(
    spark: SparkSession, data_dir: str, *, skip_rows: int = 1, keep_rows: int = 10
) -> DataFrame:
    """Slice each sheet: skip ``skip_rows`` rows, use the next as the header, and keep up to ``keep_rows`` rows."""
    return slice_sheet_rows(
        read_table(spark, data_dir, "sheet_rows"), skip_rows, keep_rows
    )


def sheet_footer_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's rows through the first blank row and the totals row after it, dropping footer notes."""
    trimmed_rows = trim_footer(read_table(spark, data_dir, "sheet_rows"))
    return trimmed_rows.select(
        *SHEET_KEY, "row_idx", is_blank(col("cells")).alias("is_blank"), "cells"
    )


def select_wanted_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    wanted: Sequence[str] = (
        "Column4",
        "Column1",
        "Review Note",
        "Cost Centre",
        "Batch Ref",
    ),
) -> DataFrame:
    """Select the ``wanted`` columns present in each sheet's cleaned header, in the requested order."""
    return select_columns_by_header(
        read_table(spark, data_dir, "sheet_rows"), wanted, SPECIAL_CHARACTERS
    )


def footer_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sheet's stated total with the exact sum of its amounts, and count rows past the footer cutoff.

    An unexpected blank row within the data shows up as a mismatch with a high ``cut_rows`` count.
    """
    rows = read_table(spark, data_dir, "sheet_rows")
    amount = parse_amount(col("values")[0])
    classified_rows = with_named_cells(rows, [AMOUNT_COLUMN]).select(
        *SHEET_KEY,
        is_data_row().alias("is_data"),
        when(is_data_row(), amount).alias("amount"),
        when(col("row_idx") - 1 == col("blank_row"), amount).alias("stated"),
        (~is_within_footer_cutoff() & ~is_blank(col("cells"))).alias("is_cut"),
    )
    # Include the title and header rows so that sheets with no data still appear in the report.
    leading_rows = rows.filter(col("row_idx") <= HEADER_ROW).select(*SHEET_KEY)
    computed_total = coalesce(F.sum("amount"), lit(0))
    stated_total = F.max("stated")
    status = (
        when(stated_total.isNull(), "no_total")
        .when(stated_total == computed_total, "match")
        .otherwise("mismatch")
    )
    return (
        classified_rows.unionByName(leading_rows, allowMissingColumns=True)
        .groupBy(*SHEET_KEY)
        .agg(
            count_if("is_data").alias("data_rows"),
            computed_total.alias("computed_total"),
            stated_total.alias("stated_total"),
            status.alias("status"),
            count_if("is_cut").alias("cut_rows"),
        )
    )


def repeated_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate data rows within each sheet and the amount the duplicates add to its total.

    The load jobs do not deduplicate these rows, since identical sales can be legitimate; use this report to
    confirm them with the sender. Trailing empty cells are ignored when comparing rows.
    """
    rows = data_rows(read_table(spark, data_dir, "sheet_rows"), amount=AMOUNT_COLUMN)
    occurrence_count = count("*")
    return (
        rows.groupBy(*SHEET_KEY, trim_trailing_nulls(col("cells")).alias("cells"))
        .agg(
            F.min("row_idx").alias("first_row_idx"),
            F.max("row_idx").alias("last_row_idx"),
            occurrence_count.alias("copies"),
            (F.max(parse_amount(col("amount"))) * (occurrence_count - 1)).alias(
                "repeated_amount"
            ),
        )
        .filter(col("copies") > 1)
    )


def typed_rows_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each data row's date, quantity and amount into typed columns, and return all rows as stored.

    Valid rows are written to the ``typed_rows`` table. Rows with an unparseable cell are written to
    ``typed_rows_quarantine`` with their raw cells and the failing column names in ``bad_columns``.
    """
    source_headers = {
        f"raw_{name}": header for name, (header, _) in TYPED_COLUMNS.items()
    }
    parsed_columns = {
        name: parse(col(f"raw_{name}")) for name, (_, parse) in TYPED_COLUMNS.items()
    }
    parse_errors = [
        when(col(f"raw_{name}").isNotNull() & col(name).isNull(), header)
        for name, (header, _) in TYPED_COLUMNS.items()
    ]
    is_valid = size("bad_columns") == 0
    typed_rows = materialize_if_large(
        data_rows(read_table(spark, data_dir, "sheet_rows"), **source_headers)
        .withColumns(parsed_columns)
        .withColumn("bad_columns", array_compact(array(*parse_errors)))
        .select(
            *SHEET_KEY,
            "row_idx",
            *parsed_columns,
            "bad_columns",
            when(~is_valid, col("cells")).alias("cells"),
        )
    )
    folder = resolve_output_folder(spark, output_dir)
    valid_rows = store(
        typed_rows.filter(is_valid).drop("cells"), f"{folder}/typed_rows"
    )
    quarantined = store(typed_rows.filter(~is_valid), f"{folder}/typed_rows_quarantine")
    return valid_rows.unionByName(quarantined.drop("cells"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column name across all sheets: non-null count, maximum length and approximate distinct count.

    Only the distinct count is approximate, so that just a sketch per column name is shuffled.
    """
    rows = read_table(spark, data_dir, "sheet_rows")
    sheets = materialize_if_large(
        compute_sheet_layouts(
            rows,
            value_at_row(HEADER_ROW, nullify_duplicate_names(col("cells"))).alias(
                "names"
            ),
        )
    )
    data = lookup_join(
        rows.filter(col("row_idx") > HEADER_ROW), sheets, SHEET_KEY
    ).filter(is_data_row())
    header_names = sheets.select(explode(array_compact("names")).alias("header_name"))
    column_stats = (
        data.select(inline(arrays_zip("names", "cells")).alias("header_name", "value"))
        .filter(col("header_name").isNotNull())
        .groupBy("header_name")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("filled_count"),
            F.max(length("value")).cast("long").alias("max_length"),
            approx_distinct(col("value")).alias("approx_values"),
        )
    )
    sheet_counts = header_names.groupBy("header_name").agg(
        count("*").alias("sheet_count")
    )
    return sheet_counts.join(column_stats, "header_name", "left").fillna(
        0, ["row_count", "filled_count", "approx_values"]
    )
