"""Streaming jobs that incrementally update the trip, product and customer reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reportflow.operators.trips import (
    cancellation_counts,
    get_eligible_trips,
    is_cancelled,
    with_cancellation_rate,
)
from reportflow.plans.products import aggregate_daily_products
from reportflow.runtime.scratch import materialize
from reportflow.sources.partitioned import PartitionedTable
from reportflow.sources.stored import UpsertTable, SnapshotTable
from reportflow.sources.tables import SCHEMAS, read_table
from reportflow.streaming.runner import IncrementalJob

__all__ = [
    "stream_cancellation_rate",
    "stream_customers_without_orders",
    "stream_daily_products",
]

_DAILY_RATES_SCHEMA = "day date, rated_trips bigint, cancelled_trips bigint, cancellation_rate double, batch bigint"


def stream_cancellation_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ``daily_cancellations`` table, handling late and duplicate trips.

    ``daily_cancellations_trips`` stores the trips already counted, partitioned by day. Each micro-batch reads
    only the partitions for its own days and adds the counts of its new trips to the report. Unlike streaming
    ``dropDuplicates``, this deduplicates before the shuffle and lets a skewed client key be split across tasks.

    Client and driver eligibility is checked against the user table as of the trip's arrival.
    """
    job = IncrementalJob(spark, output_dir, "daily_cancellations")
    processed_trips = PartitionedTable(
        spark, f"{job.table}_trips", "trip_id bigint, day date", col("day")
    )
    report = SnapshotTable(spark, job.table, _DAILY_RATES_SCHEMA)
    users = read_table(spark, data_dir, "trip_users")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        trips = get_eligible_trips(batch, users, "day", "cancelled").select(
            "trip_id", "day", "cancelled"
        )
        new_trips = materialize(
            trips.join(
                processed_trips.read(processed_trips.partitions_of(batch)),
                "trip_id",
                "left_anti",
            )
        )
        # This write order makes retries idempotent: either the trips are recorded, or their days have this batch ID.
        report.replace(_merge_batch_counts(report.read(), new_trips, batch_id))
        processed_trips.append(new_trips)

    trip_stream = job.arrivals(data_dir, "trips").select(
        "trip_id",
        "client_id",
        "driver_id",
        col("request_at").alias("day"),
        is_cancelled().alias("cancelled"),
    )
    job.for_each_numbered_batch(
        trip_stream.filter(col("day").isNotNull()), process_batch
    )
    return report.read().drop("batch")


def stream_daily_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each date's product count and sorted product list in ``daily_products``.

    The streaming state holds the set of products per date. Only dates affected by a micro-batch are upserted.
    """
    job = IncrementalJob(spark, output_dir, "daily_products")
    daily_updates = aggregate_daily_products(job.arrivals(data_dir, "activities"))
    report = UpsertTable(spark, job.table, daily_updates.schema, ["sell_date"])
    job.for_each_batch(daily_updates, report.upsert)
    return report.read()


def stream_customers_without_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ``customers_yet_to_order`` table from the order stream.

    The first run initializes the table with all customers. Each order then deletes the rows matching its customer ID.
    """
    job = IncrementalJob(spark, output_dir, "customers_yet_to_order")
    customers = UpsertTable(
        spark, job.table, SCHEMAS["shop_customers"], ["customer_id"]
    )
    if not customers.exists():
        customers.replace(read_table(spark, data_dir, "shop_customers"))
    order_customer_ids = (
        job.arrivals(data_dir, "shop_orders").select("customer_id").dropna()
    )
    job.for_each_batch(order_customer_ids, customers.delete)
    return customers.read()


def _merge_batch_counts(
    report: DataFrame, trips: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a micro-batch's trip counts into the report (one row per day), skipping days it already updated."""
    batch_counts = (
        trips.groupBy("day")
        .agg(*cancellation_counts(col("cancelled")))
        .withColumn("batch", lit(batch_id))
    )
    pending_counts = batch_counts.join(
        report.filter(col("batch") == batch_id), "day", "left_anti"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("rated_trips", "cancelled_trips")]
    combined_counts = report.drop("cancellation_rate").unionByName(pending_counts)
    return with_cancellation_rate(
        combined_counts.groupBy("day").agg(*sum_exprs, F.max("batch").alias("batch"))
    )
