"""Trip-to-user joins, eligibility filters and cancellation rates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from reportflow.functions.arithmetic import rounded_ratio
from reportflow.operators.joins import lookup_join

# The two user roles in a trip, the flag value for unbanned users, and the substring in the
# status of every cancelled trip. All are compared without normalisation.
ROLES = ("client", "driver")
NOT_BANNED = "No"
CANCELLED = "cancelled"


def is_unbanned() -> Column:
    return col("banned") == NOT_BANNED


def is_cancelled() -> Column:
    """Check whether the trip was cancelled. A null status yields null, which excludes the trip from all rates."""
    return col("status").contains(CANCELLED)


def deduplicate_trips(trips: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return distinct trips with their ids and ``extra_cols``. Rows sharing a trip id must be exact duplicates."""
    return trips.select("trip_id", "client_id", "driver_id", *extra_cols).distinct()


def join_users_by_role(
    trips: DataFrame,
    users: DataFrame,
    build_lookup: Callable[[DataFrame, str], DataFrame],
    how: str,
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join the user table to the trips twice, once for each role.

    ``build_lookup(users_in_role, role)`` reduces a role's users to ``users_id`` and the columns to add.
    ``how`` and ``sample_from`` are passed to ``lookup_join``.
    """
    sample_from = trips if sample_from is None else sample_from
    for role in ROLES:
        join_key = f"{role}_id"
        lookup = build_lookup(
            users.filter(col("user_role") == role), role
        ).withColumnRenamed("users_id", join_key)
        trips = lookup_join(trips, lookup, [join_key], how, sample_from=sample_from)
    return trips


def filter_by_unbanned_users(
    trips: DataFrame, users: DataFrame, *, sample_from: DataFrame | None = None
) -> DataFrame:
    """Keep the trips whose client and driver each have an unbanned user record in that role."""
    return join_users_by_role(
        trips,
        users.filter(is_unbanned()),
        lambda users_in_role, _: users_in_role.select("users_id").distinct(),
        "left_semi",
        sample_from=sample_from,
    )


def get_eligible_trips(
    trips: DataFrame, users: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    """Return deduplicated trips between unbanned users, with their ids and ``extra_cols``."""
    return filter_by_unbanned_users(
        deduplicate_trips(trips, *extra_cols), users, sample_from=trips
    )


def cancellation_counts(cancelled: Column) -> list[Column]:
    """Build the ``rated_trips`` and ``cancelled_trips`` aggregates. Trips with a null flag are not counted."""
    return [
        count(cancelled).alias("rated_trips"),
        count_if(cancelled).alias("cancelled_trips"),
    ]


def with_cancellation_rate(counts: DataFrame) -> DataFrame:
    """Add ``cancellation_rate``, rounded to two decimal places, to the output of ``cancellation_counts``."""
    rate = rounded_ratio(col("cancelled_trips"), col("rated_trips"))
    return counts.withColumn("cancellation_rate", rate)
