"""Aggregate distinct values into sorted lists and track their day-to-day changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

SEPARATOR = ", "


def collect_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, separator: str = SEPARATOR
) -> DataFrame:
    """Aggregate each group's distinct values into a ``value_count`` and a sorted, delimited ``value_list``.

    Null is counted but not listed. A task collects no more than the text it returns: batch input is
    first deduplicated globally, and streaming input within each task. (On a stream, ``distinct``
    would shuffle every duplicate and keep a second copy of the state.)
    """
    values_df = df.select(*keys, value_col)
    distinct_count = size(collect_set(value_col)) + bool_or(
        col(value_col).isNull()
    ).cast("long")
    return (
        (values_df if df.isStreaming else values_df.distinct())
        .groupBy(*keys)
        .agg(
            distinct_count.alias("value_count"),
            _concat_sorted(col(value_col), separator).alias("value_list"),
        )
    )


def day_to_day_changes(
    df: DataFrame, date_col: str, value_col: str, separator: str = SEPARATOR
) -> DataFrame:
    """For each date, find the values added and dropped since the previous date with data.

    Returns ``date_col``, ``previous_date``, ``added_count``, ``dropped_count``, ``added`` and ``dropped``.
    Rows with a null date or value are ignored.
    """
    valid_df = df.select(date_col, value_col).dropna()
    # Emit each value for its own date and the next; an unpaired entry means it was added or dropped.
    entries = array(
        struct(col(date_col), col("previous_date"), lit(True).alias("is_present")),
        struct(
            col("next_date").alias(date_col),
            col(date_col).alias("previous_date"),
            lit(False).alias("is_present"),
        ),
    )
    diff_df = (
        valid_df.distinct()
        .join(broadcast(_get_adjacent_days(valid_df, date_col)), date_col)
        .select(value_col, inline(entries))
        .filter(col(date_col).isNotNull())
        .groupBy(date_col, "previous_date", value_col)
        .agg(
            bool_and("is_present").alias("is_added"),
            (~bool_or("is_present")).alias("is_dropped"),
        )
    )
    return diff_df.groupBy(date_col, "previous_date").agg(
        count_if("is_added").alias("added_count"),
        count_if("is_dropped").alias("dropped_count"),
        _concat_sorted(when(col("is_added"), col(value_col)), separator).alias("added"),
        _concat_sorted(when(col("is_dropped"), col(value_col)), separator).alias(
            "dropped"
        ),
    )


def _concat_sorted(value: Column, separator: str) -> Column:
    sorted_values = sort_array(collect_set(value))
    return when(count(value) > 0, array_join(sorted_values, separator))


def _get_adjacent_days(df: DataFrame, date_col: str) -> DataFrame:
    """Return each distinct date with the previous and next in the data: at most 366 rows per year at any volume."""
    calendar_df = (
        df.select(date_col)
        .distinct()
        .agg(sort_array(collect_list(date_col)).alias("days"))
    )
    return calendar_df.select(
        "days", posexplode("days").alias("position", date_col)
    ).select(
        date_col,
        get("days", col("position") - 1).alias("previous_date"),
        get("days", col("position") + 1).alias("next_date"),
    )
