"""Cancellation reports for trips between unbanned clients and drivers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lit,
    trunc,
    unix_date,
    when,
)

from reportflow.functions.arithmetic import approx_distinct, rounded_ratio
from reportflow.operators.joins import repeat_rows
from reportflow.operators.ranking import top_k_with_ties
from reportflow.operators.trips import (
    cancellation_counts,
    get_eligible_trips,
    is_cancelled,
    is_unbanned,
    join_users_by_role,
    with_cancellation_rate,
)
from reportflow.runtime.sizing import materialize_if_large
from reportflow.sources.tables import read_table

__all__ = [
    "approx_cancelling_clients",
    "city_cancellation_summary",
    "daily_cancellation_rate",
    "rolling_cancellation_rate",
    "top_cancelling_drivers",
    "trip_exclusion_audit",
    "trip_party_flags",
]


def daily_cancellation_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2013, 10, 1),
    last_day: date = date(2013, 10, 3),
) -> DataFrame:
    """Compute the daily cancellation rate over a date range for trips between unbanned users.

    Duplicate trip and user rows all count, as in a regular join. User row counts are applied as weights to
    avoid join fan-out. ``trip_exclusion_audit`` reports the effect of duplicates and exclusions.
    """
    trips, users = _read_trips_and_users(spark, data_dir)

    def count_user_rows(role_users: DataFrame, role: str) -> DataFrame:
        return role_users.groupBy("users_id").agg(
            count("*").cast("decimal(18,0)").alias(f"{role}_rows")
        )

    period_trips = trips.filter(col("request_at").between(first_day, last_day)).select(
        "client_id",
        "driver_id",
        col("request_at").alias("day"),
        is_cancelled().alias("cancelled"),
    )
    weight = col("client_rows") * col("driver_rows")
    cancelled_count = F.sum(when(col("cancelled"), weight).otherwise(0))
    known_status_count = F.sum(when(col("cancelled").isNotNull(), weight))
    return (
        join_users_by_role(
            period_trips, users.filter(is_unbanned()), count_user_rows, "inner"
        )
        .groupBy("day")
        .agg(
            rounded_ratio(cancelled_count, known_status_count).alias(
                "cancellation_rate"
            )
        )
    )


def trip_party_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip row with its client and driver ban flags, once per pair of matching user rows.

    Unmatched clients and drivers are kept and marked as not found. Duplicate user rows are pre-aggregated
    into counts and only expanded after the joins.
    """
    trips, users = _read_trips_and_users(spark, data_dir)

    def count_by_ban_flag(role_users: DataFrame, role: str) -> DataFrame:
        by_flag = role_users.groupBy("users_id", col("banned").alias(f"{role}_banned"))
        return by_flag.agg(count("*").alias(f"{role}_rows"))

    joined = join_users_by_role(trips.drop("city_id"), users, count_by_ban_flag, "left")
    match_count = coalesce("client_rows", lit(1)) * coalesce("driver_rows", lit(1))
    return repeat_rows(joined, match_count).select(
        "trip_id",
        "request_at",
        "status",
        col("client_rows").isNotNull().alias("client_found"),
        "client_banned",
        col("driver_rows").isNotNull().alias("driver_found"),
        "driver_banned",
    )


def trip_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip counts and their weight in the daily cancellation rate, by day and client and driver ban status.

    A ``report_weight`` of 0 indicates excluded trips; a value greater than ``trip_count`` indicates duplicates.
    """
    trips, users = _read_trips_and_users(spark, data_dir)

    def count_total_and_unbanned(role_users: DataFrame, role: str) -> DataFrame:
        return role_users.groupBy("users_id").agg(
            count("*").alias(f"{role}_rows"),
            count_if(is_unbanned()).alias(f"{role}_unbanned"),
        )

    deduplicated_trips = trips.groupBy(
        "trip_id", "client_id", "driver_id", "request_at"
    ).agg(count("*").alias("copies"))
    weight = col("copies") * col("client_unbanned") * col("driver_unbanned")
    return (
        join_users_by_role(
            deduplicated_trips,
            users,
            count_total_and_unbanned,
            "left",
            sample_from=trips,
        )
        .groupBy(
            col("request_at").alias("day"),
            _user_ban_status("client"),
            _user_ban_status("driver"),
        )
        .agg(
            count("*").alias("trip_count"),
            coalesce(F.sum(weight), lit(0)).alias("report_weight"),
        )
    )


def city_cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate by city and month, with subtotals for each and a grand total.

    ``grain`` identifies the aggregation level, distinguishing a subtotal's null from an unknown city.
    Subtotals are rolled up from the pre-aggregated city-month counts rather than from individual trips.
    """
    trips, users = _read_trips_and_users(spark, data_dir)
    month_start = trunc("request_at", "month").alias("month_start")
    counts = (
        get_eligible_trips(
            _filter_dated_trips(trips),
            users,
            "city_id",
            month_start,
            is_cancelled().alias("cancelled"),
        )
        .groupBy("city_id", "month_start")
        .agg(*cancellation_counts(col("cancelled")))
    )
    grain = get(lit(["city_month", "city", "month", "all"]), grouping_id().cast("int"))
    cube_counts = counts.cube("city_id", "month_start").agg(
        grain.alias("grain"),
        F.sum("rated_trips").alias("rated_trips"),
        F.sum("cancelled_trips").alias("cancelled_trips"),
    )
    return with_cancellation_rate(cube_counts.select("grain", *counts.columns))


def rolling_cancellation_rate(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Compute each city's cancellation rate over the ``days`` calendar days ending on each date with a trip.

    The window runs over pre-aggregated daily counts, so its size is independent of a city's trip volume.
    """
    trips, users = _read_trips_and_users(spark, data_dir)
    daily_counts = (
        get_eligible_trips(
            _filter_dated_trips(trips),
            users,
            "city_id",
            "request_at",
            is_cancelled().alias("cancelled"),
        )
        .groupBy("city_id", col("request_at").alias("day"))
        .agg(*cancellation_counts(col("cancelled")))
    )
    window = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    rolling_sums = {
        name: F.sum(name).over(window) for name in ("rated_trips", "cancelled_trips")
    }
    return with_cancellation_rate(daily_counts.withColumns(rolling_sums))


def top_cancelling_drivers(
    spark: SparkSession, data_dir: str, *, top: int = 3, min_trips: int = 10
) -> DataFrame:
    """Return each city's top drivers by dense rank of driver-initiated cancellation rate.

    Drivers with fewer than ``min_trips`` trips of known status in the city are excluded, as their rates are noisy.
    """
    trips, users = _read_trips_and_users(spark, data_dir)
    cancelled_by_driver = (col("status") == "cancelled_by_driver").alias("cancelled")
    counts = (
        get_eligible_trips(
            trips.filter("city_id IS NOT NULL AND status IS NOT NULL"),
            users,
            "city_id",
            cancelled_by_driver,
        )
        .groupBy("city_id", "driver_id")
        .agg(*cancellation_counts(col("cancelled")))
        .filter(col("rated_trips") >= min_trips)
    )
    rates = materialize_if_large(with_cancellation_rate(counts))
    return top_k_with_ties(rates, ["city_id"], "cancellation_rate", top, "rate_rank")


def approx_cancelling_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of all clients and of clients with a cancelled trip, per city and month.

    Only fixed-size sketches are shuffled; the estimates have a standard error below 1%.
    """
    client_id = col("client_id")
    return (
        _filter_dated_trips(read_table(spark, data_dir, "trips"))
        .filter(client_id.isNotNull())
        .groupBy("city_id", trunc("request_at", "month").alias("month_start"))
        .agg(
            approx_distinct(client_id).alias("approx_clients"),
            approx_distinct(when(is_cancelled(), client_id)).alias(
                "approx_cancelled_clients"
            ),
        )
    )


def _read_trips_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trips"), read_table(
        spark, data_dir, "trip_users"
    )


def _filter_dated_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(col("request_at").isNotNull())


def _user_ban_status(role: str) -> Column:
    row_count = col(f"{role}_rows")
    unbanned_count = col(f"{role}_unbanned")
    return (
        when(col(f"{role}_id").isNull(), "no_id")
        .when(row_count.isNull(), "unknown")
        .when(unbanned_count == row_count, "unbanned")
        .when(unbanned_count > 0, "conflict")
        .otherwise("blocked")
        .alias(f"{role}_state")
    )
