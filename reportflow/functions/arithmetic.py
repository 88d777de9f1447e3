"""Ratios, returns and distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    dayofmonth,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    try_divide,
    when,
    xxhash64,
)

# 2^14 registers give a 0.8% standard error and use at most 16 KB per group.
SKETCH_PRECISION = 14


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return the ratio of two counts, rounded half up, or null if ``denominator`` is 0.

    Rounding uses integer arithmetic: as a double, 23 / 40 is just below 0.575 and could round down.
    """
    factor = 10**scale
    numerator = numerator.cast("decimal(38,0)")
    denominator = denominator.cast("decimal(38,0)")
    return when(
        denominator > 0,
        call_function("div", numerator * (2 * factor) + denominator, denominator * 2)
        / factor,
    )


def simple_return(price: Column, base_price: Column) -> Column:
    """Return the fractional change from ``base_price`` to ``price``, or null if ``base_price`` is null or 0."""
    return try_divide(price, base_price) - 1


def distinct_days_in_month(date_col: Column) -> Column:
    """Count the distinct dates within one month exactly. A bitmask of days avoids a second shuffle."""
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth(date_col))
    return bit_count(bit_or(day_bit)).cast("long")


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)


def approx_distinct(value: Column) -> Column:
    """Return the approximate count of distinct non-null values, or 0 if there are none."""
    return hll_sketch_estimate(distinct_sketch(value))
