"""Compare symbols with a benchmark.

The benchmark is a single symbol, reduced to at most one row per calendar day before the join. Its size
depends on the date range rather than the data volume, so it is always broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    date_from_unix_date,
    date_sub,
    explode,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from reportflow.functions.arithmetic import simple_return
from reportflow.operators.returns import symbol_history_window
from reportflow.runtime.scratch import materialize_and_measure

BENCHMARK = "^BENCH"


def compute_return_spreads(
    monthly_df: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each symbol's monthly ``spread`` over the benchmark; null where the benchmark has no return."""
    benchmark_df = monthly_df.filter(col("symbol") == benchmark).select(
        "month_start", col("monthly_return").alias("benchmark_return")
    )
    return monthly_df.join(broadcast(benchmark_df), "month_start", "left").select(
        "symbol",
        "month_start",
        "monthly_return",
        "benchmark_return",
        (col("monthly_return") - col("benchmark_return")).alias("spread"),
    )


def with_benchmark_as_of(
    df: DataFrame, prices_df: DataFrame, benchmark: str = BENCHMARK, **date_cols: str
) -> DataFrame:
    """For each ``name=date_column``, add the benchmark's last close on or before that date.

    Each new column is a struct of ``trade_date``, ``price`` and ``day_number`` (the benchmark's 1-based
    trading day index), and is null before the first trading day. Closes are forward-filled over
    calendar days, which turns the as-of join into an equi-join. The calendar is materialized so that
    ``prices_df`` is scanned for the benchmark only once.
    """
    closes_df = prices_df.filter(col("symbol") == benchmark)
    close = struct(
        "trade_date",
        "price",
        row_number().over(symbol_history_window()).alias("day_number"),
    )
    valid_through = coalesce(
        date_sub(lead("trade_date").over(symbol_history_window()), 1), "trade_date"
    )
    ranges_df = closes_df.select(
        close.alias("close"), sequence("trade_date", valid_through).alias("days")
    )
    calendar_df, metrics = materialize_and_measure(
        ranges_df.select(explode("days").alias("_day"), "close"),
        last_day=F.max(unix_date("_day")),
    )
    last_day = date_from_unix_date(lit(metrics["last_day"]))
    for name, date_col in date_cols.items():
        df = (
            df.withColumn(
                "_day",
                when(col(date_col) > last_day, last_day).otherwise(col(date_col)),
            )
            .join(
                broadcast(calendar_df.withColumnRenamed("close", name)), "_day", "left"
            )
            .drop("_day")
        )
    return df


def fit_market_model(
    prices_df: DataFrame, benchmark: str = BENCHMARK, min_observations: int = 21
) -> DataFrame:
    """Fit an OLS regression of each non-benchmark symbol's daily return on the benchmark's.

    Returns are computed between consecutive days on which both have a price. ``alpha``, ``beta`` and
    ``r_squared`` are null if there are too few ``observations`` or the benchmark return is constant.
    """
    market_df = prices_df.filter(col("symbol") == benchmark).select(
        "trade_date", col("price").alias("market")
    )
    joined_df = prices_df.filter(col("symbol") != benchmark).join(
        broadcast(market_df), "trade_date", "left"
    )
    pair = when(col("market").isNotNull(), struct("price", "market"))
    window = symbol_history_window().rowsBetween(Window.unboundedPreceding, -1)
    returns_df = joined_df.withColumns(
        {"now": pair, "before": last(pair, ignorenulls=True).over(window)}
    ).select(
        "symbol",
        simple_return(col("now.market"), col("before.market")).alias("x"),
        simple_return(col("now.price"), col("before.price")).alias("y"),
    )
    can_fit = (count("x") >= min_observations) & (F.min("x") < F.max("x"))
    y_varies = F.min("y") < F.max("y")
    covariance = covar_pop("x", "y")
    beta = when(y_varies, try_divide(covariance, var_pop("x"))).otherwise(0.0)
    return returns_df.groupBy("symbol").agg(
        count("x").alias("observations"),
        when(can_fit, avg("y") - beta * avg("x")).alias("alpha"),
        when(can_fit, beta).alias("beta"),
        when(can_fit & y_varies, beta * try_divide(covariance, var_pop("y"))).alias(
            "r_squared"
        ),
    )
