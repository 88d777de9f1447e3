"""Price ingestion and data quality checks upstream of the return reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    min_by,
    trunc,
    when,
)

from reportflow.functions.arithmetic import simple_return
from reportflow.operators.batches import split_into_range_batches
from reportflow.operators.benchmark import BENCHMARK, with_benchmark_as_of
from reportflow.operators.joins import lookup_join
from reportflow.operators.outliers import flag_outliers
from reportflow.operators.returns import (
    closing_prices,
    daily_returns,
    is_valid_price,
    get_latest_fetches,
    symbol_history_window,
)
from reportflow.operators.windows import Lag, with_window_columns
from reportflow.runtime.scratch import resolve_output_folder
from reportflow.sources.partitioned import PartitionedTable
from reportflow.sources.stored import UpsertTable
from reportflow.sources.tables import SCHEMAS, read_table

__all__ = [
    "daily_price_refresh",
    "price_corrections",
    "price_outlier_screen",
    "price_quality_audit",
]


class PriceStore:
    """Stores one closing price per symbol and day in ``prices``, and invalid rows in ``price_quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = SCHEMAS["daily_prices"]
        upsert_keys = ["symbol", "trade_date", "fetched_at", "price"]
        self.prices = PartitionedTable(
            spark, f"{folder}/prices", schema, trunc("trade_date", "month")
        )
        self.quarantine = UpsertTable(
            spark, f"{folder}/price_quarantine", schema, upsert_keys
        )

    def refresh(self, batch: DataFrame) -> set[str]:
        """Idempotently upsert a batch of fetched prices and return the affected month partitions."""
        self.quarantine.upsert(batch.filter(~is_valid_price()).distinct())
        partitions = self.prices.partitions_of(batch.filter(is_valid_price()))
        self.prices.replace(
            get_latest_fetches(self.prices.read(partitions).unionByName(batch))
        )
        return partitions


def daily_price_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert fetched prices into the price table in ``fetched_at`` order and return the table.

    Missing, infinite and non-positive prices are quarantined and never overwrite a stored price. For daily
    incremental loads, pass ``since`` to read only rows fetched on or after that date; overlapping ranges are safe.
    """
    price_store = PriceStore(spark, resolve_output_folder(spark, output_dir))
    raw_prices = read_table(spark, data_dir, "daily_prices")
    if since is not None:
        raw_prices = raw_prices.filter(col("fetched_at") >= since)
    for batch in split_into_range_batches(raw_prices, "fetched_at", batches):
        price_store.refresh(batch)
    return price_store.prices.read()


def price_quality_audit(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Report the invalid rows, revised days and gaps that would distort each symbol's returns.

    ``missing_days`` counts benchmark trading days within the symbol's date range on which the symbol
    has no price. It is derived from the benchmark's day numbers at both ends of the range, which avoids
    cross joining symbols with the full calendar.
    """
    raw_prices = read_table(spark, data_dir, "daily_prices")
    valid_price = when(is_valid_price(), col("price"))
    daily_stats = raw_prices.groupBy("symbol", "trade_date").agg(
        count("*").alias("fetches"),
        count_if(~is_valid_price()).alias("invalid"),
        (F.min(valid_price) < F.max(valid_price)).alias("is_revised"),
        when(count(valid_price) > 0, col("trade_date")).alias("trading_day"),
    )
    prior_days_window = symbol_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_stats = daily_stats.withColumn(
        "gap", datediff("trading_day", F.max("trading_day").over(prior_days_window))
    )
    daily_stats = with_benchmark_as_of(
        daily_stats, closing_prices(raw_prices), benchmark, market="trading_day"
    )

    shared_day_flag = coalesce(
        col("market.trade_date") == col("trading_day"), lit(False)
    ).cast("long")
    market_day_number = when(
        col("trading_day").isNotNull(), coalesce("market.day_number", lit(0))
    )
    market_days_spanned = F.max(market_day_number) - F.min(
        market_day_number - shared_day_flag
    )
    return daily_stats.groupBy("symbol").agg(
        F.sum("fetches").alias("row_count"),
        F.sum("invalid").alias("invalid_rows"),
        count("trading_day").alias("trading_days"),
        count_if("is_revised").alias("revised_days"),
        coalesce(market_days_spanned - F.sum(shared_day_flag), lit(0)).alias(
            "missing_days"
        ),
        F.max("gap").cast("long").alias("longest_gap_days"),
    )


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report closing prices revised by a later fetch, with the original price, current price and delay in days.

    These are the rows where current reports differ from those originally published. ``days_later`` runs from
    the first fetch to the fetch in which the current price took effect, ignoring later fetches that repeat it.
    """
    keys = ["symbol", "trade_date"]
    price = col("price")
    valid_prices = read_table(spark, data_dir, "daily_prices").filter(is_valid_price())
    revised_days = (
        valid_prices.groupBy(*keys)
        .agg((F.min(price) < F.max(price)).alias("differs"))
        .filter("differs")
    )
    # If a fetch has multiple prices for a symbol and day, the highest is the effective closing price.
    deduped = (
        lookup_join(valid_prices, revised_days, keys, "left_semi")
        .groupBy(*keys, "fetched_at")
        .max("price")
    )
    history = with_window_columns(
        deduped.toDF(*keys, "fetched_at", "price"),
        keys,
        ["fetched_at"],
        before=Lag(price),
    )
    original = min_by(price, "fetched_at")
    current = max_by(price, "fetched_at")
    effective_at = F.max(when(price != col("before"), col("fetched_at")))
    corrections = history.groupBy(*keys).agg(
        original.alias("original_price"),
        current.alias("price"),
        simple_return(current, original).alias("relative_change"),
        datediff(effective_at, F.min("fetched_at")).cast("long").alias("days_later"),
    )
    return corrections.filter(price != col("original_price"))


def price_outlier_screen(
    spark: SparkSession, data_dir: str, *, deviations: float = 5.0
) -> DataFrame:
    """Report daily returns that are outliers relative to their symbol's mean, iterating until none remain."""
    prices = closing_prices(read_table(spark, data_dir, "daily_prices"))
    return flag_outliers(daily_returns(prices), deviations)
