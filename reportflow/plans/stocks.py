"""Stock return reports.

All reports use deduplicated closing prices: the latest fetched finite, positive price per symbol and date, with
ties broken by the highest price. Returns are unrounded fractions and are not annualised unless stated otherwise.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    stddev_samp,
    struct,
    trunc,
    when,
    year,
)

from reportflow.functions.arithmetic import simple_return
from reportflow.operators.benchmark import BENCHMARK
from reportflow.operators.outliers import count_outliers
from reportflow.operators.ranking import top_k_with_ties
from reportflow.operators.returns import (
    TRADING_DAYS_PER_MONTH,
    closing_prices,
    daily_returns,
    monthly_returns,
    rolling_returns,
    running_performance,
    symbol_history_window,
    trading_day_returns,
)
from reportflow.plans.prices import PriceStore
from reportflow.runtime.scratch import resolve_output_folder
from reportflow.runtime.sizing import materialize_if_large
from reportflow.sources.stored import store
from reportflow.sources.tables import read_table

__all__ = [
    "approx_return_percentiles",
    "calendar_returns_table",
    "cumulative_returns",
    "daily_stock_report",
    "latest_returns_snapshot",
    "monthly_stock_report",
    "monthly_top_performers",
    "rolling_return_summary",
    "rolling_returns_report",
    "stock_formula_report",
]

DAYS_PER_YEAR = 365.25


def daily_stock_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: Sequence[int] = (1, 3, 6, 12),
    prices_dir: str | None = None,
) -> DataFrame:
    """Compute trailing returns for each closing price, treating a month as 21 of the symbol's trading days.

    Each run overwrites the ``daily_stock_report`` table. If ``prices_dir`` (the output folder of
    ``daily_price_refresh``) is set, prices are read from that store instead of the raw price table.
    """
    prices = (
        PriceStore(spark, prices_dir).prices.read().drop("fetched_at")
        if prices_dir
        else _read_closing_prices(spark, data_dir)
    )
    report = trading_day_returns(prices, months)
    return store(
        report, f"{resolve_output_folder(spark, output_dir)}/daily_stock_report"
    )


def monthly_stock_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the first price, last price and return between them for each symbol and month.

    The price change between one month's end and the next month's start is excluded from both returns.
    Writes the result to the ``monthly_stock_report`` table.
    """
    return store(
        _read_monthly_returns(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/monthly_stock_report",
    )


def rolling_returns_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: Sequence[int] = (1, 3, 12, 36),
) -> DataFrame:
    """Compute each symbol's rolling returns between month ends for the given horizons.

    Missing months are not filled. Writes the result to the ``rolling_returns_report`` table.
    """
    report = rolling_returns(
        _read_monthly_returns(spark, data_dir).select(
            "symbol", "month_start", "end_price"
        ),
        months,
    )
    return store(
        report, f"{resolve_output_folder(spark, output_dir)}/rolling_returns_report"
    )


def rolling_return_summary(
    spark: SparkSession, data_dir: str, *, months: Sequence[int] = (3, 12, 36)
) -> DataFrame:
    """Compute the best, worst and mean rolling return and the share of positive returns per symbol and horizon.

    The best and worst returns are reported with their end month; ties resolve to the earliest month.
    """
    horizons = [
        struct(lit(n).alias("horizon_months"), col(f"rolling_{n}m").alias("value"))
        for n in months
    ]
    value = col("value")
    return (
        rolling_returns(_read_monthly_returns(spark, data_dir), months)
        .select("symbol", "month_start", inline(array(*horizons)))
        .filter(value.isNotNull())
        .groupBy("symbol", "horizon_months")
        .agg(
            count("*").alias("periods"),
            F.max(value).alias("best_return"),
            min_by("month_start", struct(-value, "month_start")).alias("best_month"),
            F.min(value).alias("worst_return"),
            min_by("month_start", struct(value, "month_start")).alias("worst_month"),
            avg(value).alias("mean_return"),
            (count_if(value > 0) / count("*")).alias("positive_share"),
        )
    )


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's cumulative return and drawdown from its running peak for every trading day."""
    return running_performance(_read_closing_prices(spark, data_dir)).drop("price")


def latest_returns_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price with its month-, quarter- and year-to-date returns and total return.

    The base price is the last price before the period starts, regardless of age. Periods are relative to
    each symbol's last trading day, so a delisted symbol retains its final metrics.
    """
    monthly = _read_monthly_returns(spark, data_dir).withColumn(
        "as_of", F.max("end_date").over(Window.partitionBy("symbol"))
    )
    price = max_by("end_price", "month_start")

    def period_to_date_return(period: str) -> Column:
        is_before_period = col("month_start") < trunc("as_of", period)
        return simple_return(
            price, max_by("end_price", when(is_before_period, col("month_start")))
        )

    return monthly.groupBy("symbol", "as_of").agg(
        price.alias("price"),
        period_to_date_return("month").alias("mtd_return"),
        period_to_date_return("quarter").alias("qtd_return"),
        period_to_date_return("year").alias("ytd_return"),
        _first_to_last_return().alias("total_return"),
    )


def calendar_returns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot returns to one row per symbol and year, with a column per month and one for the full year.

    The yearly return includes price changes between months, so it may differ from the compounded monthly returns.
    """
    month_columns = [
        F.max(when(F.month("month_start") == month, col("monthly_return"))).alias(
            f"m{month:02d}"
        )
        for month in range(1, 13)
    ]
    return (
        _read_monthly_returns(spark, data_dir)
        .groupBy("symbol", year("month_start").alias("calendar_year"))
        .agg(*month_columns, _first_to_last_return().alias("year_return"))
    )


def monthly_top_performers(
    spark: SparkSession, data_dir: str, *, top: int = 3, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return each month's best and worst symbols by dense rank of return, including ties and excluding the benchmark.

    Both rankings are computed in a single pass by negating the returns for the worst performers.
    """
    value = col("monthly_return")
    candidates = materialize_if_large(
        _read_monthly_returns(spark, data_dir)
        .filter(col("symbol") != benchmark)
        .select(
            "month_start",
            explode(lit(["best", "worst"])).alias("side"),
            "symbol",
            value,
        )
        .withColumn("score", when(col("side") == "best", value).otherwise(-value))
    )
    return top_k_with_ties(
        candidates, ["month_start", "side"], "score", top, "return_rank"
    ).drop("score")


def approx_return_percentiles(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of 21-trading-day returns across symbols for each date.

    Each estimate is a return observed on that date, within 0.1% of the exact rank. The benchmark is excluded.
    """
    returns = trading_day_returns(
        _read_closing_prices(spark, data_dir).filter(col("symbol") != benchmark), [1]
    )
    levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    percentiles = percentile_approx("return_1m", list(levels.values()), accuracy=1000)
    return (
        returns.filter(col("return_1m").isNotNull())
        .groupBy("trade_date")
        .agg(
            count("*").alias("symbol_count"),
            *[percentiles[i].alias(name) for i, name in enumerate(levels)],
        )
    )


def stock_formula_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for each symbol as of its last trading day.

    Includes the latest price and daily return, the 52-week range, the 50- and 200-day moving averages, the
    annualised volatility of daily returns over the last 52 weeks, the total and compound annual returns,
    and the maximum drawdown. A moving average is null without a full window, and the annual return is
    null with less than a year of history.

    Outliers are not removed. ``suspect_days`` counts the returns flagged by ``price_outlier_screen``; if it is
    nonzero, a bad price may be distorting the range, volatility and drawdown.
    """
    full_history_window = symbol_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily = running_performance(
        daily_returns(_read_closing_prices(spark, data_dir))
    ).withColumns(
        {
            "as_of": F.max("trade_date").over(full_history_window),
            "later_days": count("*").over(full_history_window)
            - row_number().over(symbol_history_window()),
        }
    )

    def latest_value(name: str) -> Column:
        return max_by(name, "trade_date")

    def trailing_52_weeks(name: str) -> Column:
        return when(datediff("as_of", "trade_date") < 52 * 7, col(name))

    def moving_average(window_size: int) -> Column:
        return when(
            count("*") >= window_size,
            avg(when(col("later_days") < window_size, col("price"))),
        )

    years = datediff("as_of", F.min("trade_date")) / DAYS_PER_YEAR
    volatility = stddev_samp(trailing_52_weeks("daily_return")) * math.sqrt(
        12 * TRADING_DAYS_PER_MONTH
    )
    return daily.groupBy("symbol", "as_of").agg(
        latest_value("price").alias("price"),
        latest_value("daily_return").alias("day_return"),
        F.max(trailing_52_weeks("price")).alias("high_52w"),
        F.min(trailing_52_weeks("price")).alias("low_52w"),
        moving_average(50).alias("average_50d"),
        moving_average(200).alias("average_200d"),
        volatility.alias("volatility_52w"),
        latest_value("cumulative_return").alias("total_return"),
        when(
            years >= 1, F.pow(latest_value("cumulative_return") + 1, 1 / years) - 1
        ).alias("annual_return"),
        F.min("drawdown").alias("max_drawdown"),
        count_outliers(collect_list("daily_return")).alias("suspect_days"),
    )


def _read_closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_prices(read_table(spark, data_dir, "daily_prices"))


def _read_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_returns(read_table(spark, data_dir, "daily_prices"))


def _first_to_last_return() -> Column:
    return simple_return(
        max_by("end_price", "month_start"), min_by("start_price", "month_start")
    )
