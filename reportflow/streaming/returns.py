"""Incremental jobs that update stock returns from new and corrected prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    sort_array,
    struct,
)

from reportflow.functions.arithmetic import simple_return
from reportflow.operators.returns import (
    TRADING_DAYS_PER_MONTH,
    get_latest_fetches,
    monthly_returns,
)
from reportflow.sources.stored import UpsertTable
from reportflow.streaming.runner import IncrementalJob

__all__ = ["stream_monthly_returns", "stream_trailing_returns"]

TRAILING_MONTHS = (1, 3, 12)
_MAX_RETAINED_CLOSES = max(TRAILING_MONTHS) * TRADING_DAYS_PER_MONTH + 1


def stream_monthly_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each symbol's monthly start price, end price and return in ``monthly_returns``.

    A late or corrected price updates its month regardless of age. Only months affected by a batch are written.
    """
    job = IncrementalJob(spark, output_dir, "monthly_returns")
    monthly_updates_df = monthly_returns(job.arrivals(data_dir, "daily_prices")).select(
        "symbol", "month_start", "start_price", "end_price", "monthly_return"
    )
    report_table = UpsertTable(
        spark, job.table, monthly_updates_df.schema, ["symbol", "month_start"]
    )
    job.for_each_batch(monthly_updates_df, report_table.upsert)
    return report_table.read()


def stream_trailing_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each symbol's latest returns in ``trailing_returns``, using 21 trading days per month.

    Each row also stores the ``recent`` closing prices needed for the longest lookback window. Trading days
    are never removed, so older prices are never needed again and no batch rescans the history.
    """
    job = IncrementalJob(spark, output_dir, "trailing_returns")
    prices_df = job.arrivals(data_dir, "daily_prices")
    report_table = UpsertTable(
        spark,
        job.table,
        _compute_trailing_returns(_collect_recent_closes(prices_df)).schema,
        ["symbol"],
    )

    def process_batch(batch_df: DataFrame) -> None:
        stored_df = report_table.read(batch_df.select("symbol").distinct()).select(
            "symbol", col("recent").alias("stored")
        )
        report_table.upsert(
            _compute_trailing_returns(
                _merge_closes(
                    _collect_recent_closes(batch_df).join(stored_df, "symbol", "left")
                )
            )
        )

    job.for_each_batch(prices_df, process_batch)
    report_table.settle()
    return report_table.read().drop("recent")


def _collect_recent_closes(prices_df: DataFrame) -> DataFrame:
    """Collect each symbol's ``recent`` closes, newest first. The list is bounded by one close per calendar day."""
    closes = sort_array(
        collect_list(struct("trade_date", "fetched_at", "price")), asc=False
    )
    return (
        get_latest_fetches(prices_df)
        .groupBy("symbol")
        .agg(F.slice(closes, 1, _MAX_RETAINED_CLOSES).alias("recent"))
    )


def _merge_closes(closes_df: DataFrame) -> DataFrame:
    """Merge ``stored`` closes into ``recent``, deduplicating by date. The latest fetch sorts first and is kept."""
    combined = sort_array(concat("recent", coalesce("stored", array())), asc=False)
    deduplicated = F.filter(
        "both",
        lambda close, i: ~close["trade_date"].eqNullSafe(
            get("both", i - 1)["trade_date"]
        ),
    )
    return closes_df.withColumn("both", combined).select(
        "symbol", F.slice(deduplicated, 1, _MAX_RETAINED_CLOSES).alias("recent")
    )


def _compute_trailing_returns(closes_df: DataFrame) -> DataFrame:
    latest = get("recent", 0)
    return_cols = [
        simple_return(
            latest["price"], get("recent", n * TRADING_DAYS_PER_MONTH)["price"]
        ).alias(f"return_{n}m")
        for n in TRAILING_MONTHS
    ]
    return closes_df.select(
        "symbol",
        latest["trade_date"].alias("as_of"),
        latest["price"].alias("price"),
        *return_cols,
        "recent",
    )
