"""Jobs that resolve statement sheet item codes against the mapping sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from reportflow.functions.cells import parse_quantity
from reportflow.functions.codes import is_unfilled, normalize_code
from reportflow.operators.joins import lookup_join
from reportflow.operators.mappings import (
    deduplicate_mapping,
    resolve_successor_chains,
    look_up,
)
from reportflow.operators.sheets import SHEET_KEY, data_rows, with_named_cells
from reportflow.sources.tables import read_table
from reportflow.statement import CODE_COLUMN, QUANTITY_COLUMN

__all__ = [
    "item_code_lookup",
    "item_quantity_totals",
    "mapping_gap_report",
    "resolve_replaced_codes",
]


def item_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the item name for each data row, falling back to the code if no name is mapped."""
    rows, mapping = _read_rows_and_mapping(spark, data_dir)
    codes = data_rows(rows, code=CODE_COLUMN).select(*SHEET_KEY, "row_idx", "code")
    return look_up(codes, "code", mapping, "item_name").withColumnRenamed(
        "lookup_status", "status"
    )


def item_quantity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total quantity per item name across all sheets.

    Rows are pre-aggregated by code so that each code is looked up only once.
    """
    rows, mapping = _read_rows_and_mapping(spark, data_dir)
    code_totals = (
        data_rows(rows, code=CODE_COLUMN, quantity=QUANTITY_COLUMN)
        .groupBy("code")
        .agg(
            count("*").alias("rows"),
            F.sum(parse_quantity(col("quantity"))).alias("quantity"),
        )
    )
    return (
        look_up(code_totals, "code", mapping, "item_name")
        .groupBy(col("item_name").alias("item"))
        .agg(
            F.sum("rows").alias("row_count"), F.sum("quantity").alias("total_quantity")
        )
    )


def mapping_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and files affected by each code with a missing, unfilled or conflicting mapping."""
    rows, mapping = _read_rows_and_mapping(spark, data_dir)
    code_occurrences = (
        data_rows(rows, code=CODE_COLUMN)
        .filter(col("code").isNotNull())
        .select("file_name", normalize_code(col("code")).alias("code"))
    )
    problem = (
        when(col("conflict").isNull(), "unmatched")
        .when(is_unfilled(col("mapped")), "unfilled")
        .when(col("conflict"), "conflict")
    )
    return (
        lookup_join(
            code_occurrences, deduplicate_mapping(mapping, "item_name"), ["code"]
        )
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .groupBy("code", "problem")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_name").alias("file_count"),
        )
    )


def resolve_replaced_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each code in the sheets to its current code by following its replacement chain.

    ``loops`` flags codes whose chain contains a cycle.
    """
    rows, mapping = _read_rows_and_mapping(spark, data_dir)
    code = col("values")[0]
    code_counts = (
        with_named_cells(rows, [CODE_COLUMN])
        .filter(code.isNotNull())
        .groupBy(normalize_code(code).alias("code"))
        .agg(count("*").alias("row_count"))
    )
    is_current = col("loops").isNull()
    return lookup_join(code_counts, resolve_successor_chains(mapping), ["code"]).select(
        "code",
        "row_count",
        when(is_current, col("code")).otherwise(col("final_code")).alias("final_code"),
        when(is_current, 0).otherwise(col("hops")).alias("hops"),
        coalesce("loops", lit(False)).alias("loops"),
    )


def _read_rows_and_mapping(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sheet_rows"), read_table(
        spark, data_dir, "code_mappings"
    )
