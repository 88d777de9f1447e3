"""Product sales reports. Each ``activities`` row is one unit sold, and product names are matched exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    when,
)

from reportflow.functions.arithmetic import distinct_days_in_month, distinct_sketch
from reportflow.operators.joins import lookup_join
from reportflow.operators.lists import day_to_day_changes, collect_distinct_values
from reportflow.operators.ranking import top_k_with_ties
from reportflow.runtime.sizing import materialize_if_large
from reportflow.sources.tables import read_table

__all__ = [
    "approx_distinct_products",
    "daily_assortment_changes",
    "daily_distinct_products",
    "monthly_top_products",
]


def aggregate_daily_products(activities: DataFrame) -> DataFrame:
    """Compute the ``daily_distinct_products`` aggregation on a batch or streaming DataFrame of sales."""
    daily_products = collect_distinct_values(activities, ["sell_date"], "product")
    return daily_products.withColumnsRenamed(
        {
            "value_count": "num_distinct_products_sold",
            "value_list": "distinct_products_sold",
        }
    )


def daily_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sorted names of the distinct products sold on each date.

    A null product counts as one distinct value but is not listed. Sales with a null date are grouped into one row.
    """
    return aggregate_daily_products(read_table(spark, data_dir, "activities"))


def daily_assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sales date, return the products added and dropped since the previous sales date."""
    changes = day_to_day_changes(_read_sales(spark, data_dir), "sell_date", "product")
    return changes.withColumnsRenamed(
        {"added": "added_products", "dropped": "dropped_products"}
    )


def monthly_top_products(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Return each month's top products by units sold, including ties, with their share of the monthly total."""
    product_totals = materialize_if_large(
        _read_sales(spark, data_dir)
        .groupBy(trunc("sell_date", "month").alias("month_start"), "product")
        .agg(
            count("*").alias("units"),
            distinct_days_in_month(col("sell_date")).alias("days_sold"),
        )
    )
    top_products = top_k_with_ties(
        product_totals, ["month_start"], "units", top, "units_rank"
    )
    month_totals = product_totals.groupBy("month_start").agg(
        F.sum("units").alias("month_units")
    )
    return (
        lookup_join(top_products, month_totals, ["month_start"])
        .withColumn("share", col("units") / col("month_units"))
        .drop("month_units")
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact units sold and approximate distinct product counts per day, per month and overall.

    Sales are scanned once to build daily HyperLogLog sketches, which are merged for the monthly and overall counts.
    """
    daily_sketches = (
        _read_sales(spark, data_dir)
        .groupBy("sell_date")
        .agg(
            count("*").alias("units"), distinct_sketch(col("product")).alias("products")
        )
        .withColumn("month_start", trunc("sell_date", "month"))
    )
    rollup = daily_sketches.rollup("month_start", "sell_date").agg(
        F.sum("units").alias("units"),
        hll_sketch_estimate(hll_union_agg("products")).alias("approx_products"),
    )
    grain = (
        when(col("sell_date").isNotNull(), "day")
        .when(col("month_start").isNotNull(), "month")
        .otherwise("all")
    )
    period_start = coalesce("sell_date", "month_start")
    return rollup.select(
        grain.alias("grain"),
        period_start.alias("period_start"),
        "units",
        "approx_products",
    )


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities").filter(
        "sell_date IS NOT NULL AND product IS NOT NULL"
    )
