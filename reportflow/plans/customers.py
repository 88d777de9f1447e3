"""Reports on customers with and without orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from reportflow.operators.joins import not_exists, not_in
from reportflow.sources.tables import read_table

__all__ = [
    "customer_order_reconciliation",
    "customers_not_in_orders",
    "customers_without_orders",
]


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of customers with no matching order, including all those with a null id."""
    customers, orders = _read_customers_and_orders(spark, data_dir)
    return not_exists(customers, orders, "customer_id").select(
        col("customer_name").alias("customers")
    )


def customers_not_in_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of customers whose id is ``NOT IN`` the orders' non-null customer ids.

    A customer with a null id could have placed any order, so is included only if no order has a customer id.
    """
    customers, orders = _read_customers_and_orders(spark, data_dir)
    return not_in(customers, orders, "customer_id").select(
        col("customer_name").alias("customers")
    )


def customer_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer row count, distinct order count and status for each customer id in either table.

    Both tables are counted in one aggregation, which avoids join skew from customers with many orders.
    """
    customers, orders = _read_customers_and_orders(spark, data_dir)
    combined = customers.select(
        "customer_id", lit(False).alias("is_order")
    ).unionByName(orders.distinct().select("customer_id", lit(True).alias("is_order")))
    status = (
        when(col("customer_id").isNull(), "no_id")
        .when(col("customer_rows") == 0, "unknown_customer")
        .when(col("order_count") == 0, "never_ordered")
        .otherwise("ordered")
    )
    counts = combined.groupBy("customer_id").agg(
        count_if(~col("is_order")).alias("customer_rows"),
        count_if("is_order").alias("order_count"),
    )
    return counts.withColumn("status", status)


def _read_customers_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "shop_customers"), read_table(
        spark, data_dir, "shop_orders"
    )
