"""Reports that compare each symbol with a benchmark, using the same closing prices as the stock reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lag, stddev_samp

from reportflow.functions.arithmetic import rounded_ratio, simple_return
from reportflow.operators.benchmark import (
    BENCHMARK,
    fit_market_model,
    compute_return_spreads,
    with_benchmark_as_of,
)
from reportflow.operators.returns import (
    TRADING_DAYS_PER_MONTH,
    closing_prices,
    monthly_returns,
    symbol_history_window,
)
from reportflow.runtime.scratch import resolve_output_folder
from reportflow.sources.stored import store
from reportflow.sources.tables import read_table

__all__ = [
    "benchmark_beta",
    "benchmark_outperformance",
    "returns_spreads_report",
    "trading_day_spreads",
]


def returns_spreads_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Report each symbol's monthly return, the benchmark return and the spread between them.

    Months without a benchmark price are retained. The report is written to the
    ``returns_spreads_report`` table.
    """
    report = compute_return_spreads(
        monthly_returns(read_table(spark, data_dir, "daily_prices")), benchmark
    )
    return store(
        report, f"{resolve_output_folder(spark, output_dir)}/returns_spreads_report"
    )


def benchmark_outperformance(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each symbol's hit rate, mean spread and tracking error against the benchmark's monthly returns."""
    spreads = compute_return_spreads(
        monthly_returns(read_table(spark, data_dir, "daily_prices")), benchmark
    )
    months_compared = count("*")
    months_ahead = count_if(col("spread") > 0)
    return (
        spreads.filter((col("symbol") != benchmark) & col("spread").isNotNull())
        .groupBy("symbol")
        .agg(
            months_compared.alias("months_compared"),
            months_ahead.alias("months_ahead"),
            rounded_ratio(months_ahead, months_compared).alias("hit_rate"),
            avg("spread").alias("mean_spread"),
            stddev_samp("spread").alias("tracking_error"),
        )
    )


def trading_day_spreads(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = TRADING_DAYS_PER_MONTH,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compare each symbol's trailing return over ``days`` trading days with the benchmark's over the same period.

    Benchmark prices use an as-of join: a missing date falls back to the latest earlier price, never a later one.
    """
    prices = closing_prices(read_table(spark, data_dir, "daily_prices"))
    trailing_returns = (
        prices.filter(col("symbol") != benchmark)
        .select(
            "symbol",
            "trade_date",
            lag("trade_date", days).over(symbol_history_window()).alias("base_date"),
            simple_return(
                col("price"), lag("price", days).over(symbol_history_window())
            ).alias("symbol_return"),
        )
        .filter(col("base_date").isNotNull())
    )
    return (
        with_benchmark_as_of(
            trailing_returns, prices, benchmark, end="trade_date", base="base_date"
        )
        .withColumn(
            "benchmark_return", simple_return(col("end.price"), col("base.price"))
        )
        .withColumn("spread", col("symbol_return") - col("benchmark_return"))
        .drop("end", "base")
    )


def benchmark_beta(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Regress each symbol's daily returns on the benchmark's and return alpha, beta and R-squared."""
    return fit_market_model(
        closing_prices(read_table(spark, data_dir, "daily_prices")), benchmark
    )
