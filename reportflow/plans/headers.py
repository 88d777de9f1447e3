"""Reports that validate statement sheet headers against the expected columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    col,
    count,
    count_distinct,
    explode,
    size,
    zip_with,
)

from reportflow.functions.headers import clean_header, find_closest_name, width_status
from reportflow.functions.literals import array_literal
from reportflow.operators.sheets import (
    SHEET_KEY,
    value_at_row,
    headers,
    get_all_sheet_headers,
)
from reportflow.sources.tables import read_table
from reportflow.statement import (
    EXPECTED_COLUMNS,
    HEADER_ROW,
    SPECIAL_CHARACTERS,
    TITLE_ROW,
    item_number,
)

__all__ = [
    "clean_header_names",
    "column_count_check",
    "header_drift_report",
    "header_layout_census",
    "header_name_suggestions",
]


def clean_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace special characters in each header with spaces and collapse consecutive spaces."""
    changed_flags = zip_with(
        "header", "clean_header", lambda raw, clean: ~raw.eqNullSafe(clean)
    )
    return (
        headers(read_table(spark, data_dir, "sheet_rows"))
        .withColumn("clean_header", clean_header(col("header"), SPECIAL_CHARACTERS))
        .withColumn(
            "changed_count", size(array_remove(changed_flags, False)).cast("long")
        )
        .drop("header")
    )


def column_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sheet's column count with the expected count, and count the expected columns present.

    A sheet with the correct column count can still be missing expected columns. No sheet is rejected.
    """
    column_count = size("header").cast("long")
    matched_columns = array_intersect("header", array_literal(EXPECTED_COLUMNS))
    return get_all_sheet_headers(read_table(spark, data_dir, "sheet_rows")).select(
        *SHEET_KEY,
        column_count.alias("column_count"),
        width_status(column_count, len(EXPECTED_COLUMNS)).alias("width_status"),
        size(matched_columns).cast("long").alias("selected_count"),
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, duplicate, extra and unnamed columns in each sheet's cleaned header.

    ``reordered`` is true if the expected columns that are present are out of order.
    """
    header = col("header")
    expected = array_literal(EXPECTED_COLUMNS)
    non_null_names = array_compact(header)
    duplicate_names = F.filter(
        header, lambda name, position: array_position(header, name) <= position
    )
    return (
        get_all_sheet_headers(read_table(spark, data_dir, "sheet_rows"))
        .withColumn("header", clean_header(header, SPECIAL_CHARACTERS))
        .select(
            *SHEET_KEY,
            array_except(expected, header).alias("missing_names"),
            array_intersect(expected, duplicate_names).alias("repeated_names"),
            F.filter(non_null_names, lambda name: ~name.isin(*EXPECTED_COLUMNS)).alias(
                "extra_names"
            ),
            (size(header) - size(non_null_names)).cast("long").alias("unnamed_count"),
            (
                array_intersect(header, expected) != array_intersect(expected, header)
            ).alias("reordered"),
        )
    )


def header_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sheets, files and item numbers for each distinct raw header."""
    cells = col("cells")
    sheets = (
        read_table(spark, data_dir, "sheet_rows")
        .filter(col("row_idx").isin(TITLE_ROW, HEADER_ROW))
        .groupBy(*SHEET_KEY)
        .agg(
            value_at_row(HEADER_ROW, cells).alias("header"),
            value_at_row(TITLE_ROW, item_number(cells)).alias("item"),
        )
        .filter(col("header").isNotNull())
    )
    return sheets.groupBy("header").agg(
        size("header").cast("long").alias("column_count"),
        count("*").alias("sheet_count"),
        count_distinct("file_name").alias("file_count"),
        count_distinct("item").alias("item_count"),
        F.min("file_name").alias("first_file"),
    )


def header_name_suggestions(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest expected name, within ``max_distance``, for each unrecognised column name.

    Edit distances are computed once per distinct name, not once per sheet.
    """
    name = col("header_name")
    return (
        headers(read_table(spark, data_dir, "sheet_rows"))
        .select(
            explode(array_except("header", array_literal(EXPECTED_COLUMNS))).alias(
                "header_name"
            )
        )
        .filter(name.isNotNull())
        .groupBy(name)
        .agg(count("*").alias("sheet_count"))
        .withColumn("nearest", find_closest_name(name, EXPECTED_COLUMNS, max_distance))
        .select(name, "sheet_count", "nearest.suggestion", "nearest.distance")
    )
