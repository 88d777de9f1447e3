"""Closing price and return calculations.

Raw fetches may contain any number of rows per symbol and day, so they are always aggregated first. After
that a symbol has at most one row per calendar day, which bounds the size of every window partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    first,
    lag,
    month,
    struct,
    trunc,
    year,
)

from reportflow.functions.arithmetic import distinct_days_in_month, simple_return

# Month length used by the daily reports.
TRADING_DAYS_PER_MONTH = 21


def is_valid_price() -> Column:
    """Check that ``price`` is finite and positive; never returns null. Spark orders NaN above infinity."""
    price = col("price")
    return price.isNotNull() & (price > 0) & (price < math.inf)


def symbol_history_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest valid fetch per symbol and day, breaking ties by highest price."""
    return (
        fetches.filter(is_valid_price())
        .groupBy("symbol", "trade_date")
        .agg(F.max(struct("fetched_at", "price")).alias("latest"))
        .select("symbol", "trade_date", "latest.price", "latest.fetched_at")
    )


def closing_prices(fetches: DataFrame) -> DataFrame:
    """Return the closing ``price`` per ``symbol`` and ``trade_date``. These dates define a symbol's trading days."""
    return get_latest_fetches(fetches).drop("fetched_at")


def daily_returns(prices: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the symbol's previous trading day; null on its first day."""
    prev_price = lag("price").over(symbol_history_window())
    return prices.withColumn("daily_return", simple_return(col("price"), prev_price))


def trading_day_returns(
    prices: DataFrame,
    months: Sequence[int],
    days_per_month: int = TRADING_DAYS_PER_MONTH,
) -> DataFrame:
    """Add ``return_<n>m`` over ``n * days_per_month`` trading days; null if the history is too short."""
    base_prices = {
        f"return_{n}m": lag("price", n * days_per_month).over(symbol_history_window())
        for n in months
    }
    return prices.withColumns(
        {name: simple_return(col("price"), base) for name, base in base_prices.items()}
    )


def running_performance(prices: DataFrame) -> DataFrame:
    """Add ``cumulative_return`` since the first price, the running ``peak_price`` and the ``drawdown``."""
    running_window = symbol_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    price = col("price")
    return prices.withColumns(
        {
            "cumulative_return": simple_return(
                price, first(price).over(running_window)
            ),
            "peak_price": F.max(price).over(running_window),
        }
    ).withColumn("drawdown", simple_return(price, col("peak_price")))


def monthly_returns(fetches: DataFrame) -> DataFrame:
    """Compute the first and last closing price per symbol and month, and the return between them.

    A single aggregation over the raw rows selects the first and last trading days and their latest fetches.
    Its state is two fetches plus one bit per day, so it works for both streaming and batch input.
    """
    day = dayofmonth("trade_date")

    def select_boundary_fetch(day_sort_key: Column) -> Column:
        return F.max(
            struct(
                day_sort_key.alias("preference"), "fetched_at", "price", "trade_date"
            )
        )

    monthly = (
        fetches.filter(is_valid_price())
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(
            select_boundary_fetch(-day).alias("first"),
            select_boundary_fetch(day).alias("last"),
            distinct_days_in_month(col("trade_date")).alias("trading_days"),
        )
    )
    return monthly.select(
        "symbol",
        "month_start",
        col("first.trade_date").alias("start_date"),
        col("last.trade_date").alias("end_date"),
        col("first.price").alias("start_price"),
        col("last.price").alias("end_price"),
        "trading_days",
        simple_return(col("last.price"), col("first.price")).alias("monthly_return"),
    )


def rolling_returns(monthly: DataFrame, months: Sequence[int]) -> DataFrame:
    """Add ``rolling_<n>m`` relative to the month end exactly ``n`` months earlier; null if that month is missing."""
    month_window = Window.partitionBy("symbol").orderBy("_month")
    base_prices = {
        f"rolling_{n}m": F.max("end_price").over(month_window.rangeBetween(-n, -n))
        for n in months
    }
    return (
        monthly.withColumn("_month", year("month_start") * 12 + month("month_start"))
        .withColumns(
            {
                name: simple_return(col("end_price"), base)
                for name, base in base_prices.items()
            }
        )
        .drop("_month")
    )
