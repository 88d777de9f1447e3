"""Incremental stock report pipeline, exposed as a single entry point for a scheduler."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    lag,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from reportflow.functions.arithmetic import simple_return
from reportflow.functions.literals import array_literal
from reportflow.operators.returns import (
    TRADING_DAYS_PER_MONTH,
    is_valid_price,
    symbol_history_window,
)
from reportflow.plans.prices import PriceStore
from reportflow.runtime.scratch import (
    materialize,
    resolve_output_folder,
    passing_scratch,
)
from reportflow.sources.partitioned import PartitionedTable
from reportflow.sources.stored import AppendTable
from reportflow.sources.tables import read_table

__all__ = ["scheduled_stock_report"]

log = logging.getLogger(__name__)

REPORT_MONTHS = (1, 3, 6, 12)

_PRICE_KEY = ["symbol", "trade_date"]
_BASE_PRICE_COLUMNS = [f"base_{n}m" for n in REPORT_MONTHS]
_RETURN_COLUMNS = [f"return_{n}m" for n in REPORT_MONTHS]
_METRICS_SCHEMA = ", ".join(f"{name} double" for name in ["price", *_RETURN_COLUMNS])
_REPORT_SCHEMA = f"symbol string, trade_date date, {_METRICS_SCHEMA}, " + ", ".join(
    f"{name} double" for name in _BASE_PRICE_COLUMNS
)
_CHANGE_LOG_SCHEMA = (
    f"run_no int, symbol string, trade_date date, change string, {_METRICS_SCHEMA}"
)


class StockReport:
    """Manages the price store, the derived ``stock_report`` table and its change log, ``stock_report_log``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = PriceStore(spark, folder)
        self.report = PartitionedTable(
            spark,
            f"{folder}/stock_report",
            _REPORT_SCHEMA,
            trunc("trade_date", "month"),
        )
        self.log = PartitionedTable(
            spark, f"{folder}/stock_report_log", _CHANGE_LOG_SCHEMA, col("run_no")
        )

    def run(self, run_no: int, raw_prices: DataFrame) -> None:
        """Upsert raw prices into the store, then log and apply the resulting report changes.

        The change log is written before the report so that retries are idempotent: a rerun either detects the
        same changes and overwrites its own log partition, or detects none and leaves the log untouched.
        """
        if not (affected_months := self.store.refresh(raw_prices)):
            return
        recomputed = self._revised_rows(raw_prices)
        existing = self.report.read(since=min(affected_months))
        inputs = struct("price", *_BASE_PRICE_COLUMNS)
        joined = recomputed.join(
            existing.select(*_PRICE_KEY, inputs.alias("before")), _PRICE_KEY, "left"
        )
        change_type = when(col("before").isNull(), "new").when(
            col("before") != inputs, "restated"
        )
        changes = materialize(
            joined.withColumn("change", change_type)
            .dropna(subset="change")
            .drop("before")
        )

        self.log.replace(changes.withColumn("run_no", lit(run_no)))
        unchanged = self.report.read(self.report.partitions_of(changes)).join(
            changes, _PRICE_KEY, "left_anti"
        )
        self.report.replace(unchanged.unionByName(changes.drop("change")))

    def _revised_rows(self, raw_prices: DataFrame) -> DataFrame:
        """Recompute report rows for each symbol in ``raw_prices``, from the date of its earliest valid price onward."""
        affected_symbols = (
            raw_prices.filter(is_valid_price())
            .groupBy("symbol")
            .agg(F.min("trade_date").alias("since"))
        )
        price, metrics = col("price"), {}
        for months, base_column, return_column in zip(
            REPORT_MONTHS, _BASE_PRICE_COLUMNS, _RETURN_COLUMNS, strict=True
        ):
            metrics[base_column] = lag(price, months * TRADING_DAYS_PER_MONTH).over(
                symbol_history_window()
            )
            metrics[return_column] = simple_return(price, metrics[base_column])
        rows = (
            self.store.prices.read()
            .join(affected_symbols, "symbol")
            .withColumns(metrics)
        )
        return rows.filter(col("trade_date") >= col("since")).select(
            *self.report.schema.names
        )


def scheduled_stock_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[date] = (date(2024, 12, 1), date(2024, 12, 31), date(2025, 1, 1)),
) -> DataFrame:
    """Upsert newly fetched prices, incrementally update the returns report and log the changes.

    The initial runs backfill history, each processing the rows fetched before the next date in ``cutoffs``.
    The final run, and each later call, processes all pending rows. ``stock_runs`` records the row count per
    fetch date for each run, so dates with late-arriving rows are reprocessed.

    Returns the change log for all runs: every report row that was ``new``, or ``restated`` because its price or
    a base price changed, with its values after that run. An interrupted call is safe to retry.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_prices = read_table(spark, data_dir, "daily_prices")
    report = StockReport(spark, folder)
    fetch_day = to_date("fetched_at")
    runs = AppendTable(
        spark, f"{folder}/stock_runs", "fetch_day date, fetches bigint, run_no int"
    )
    fetch_counts = raw_prices.groupBy(fetch_day.alias("fetch_day")).agg(
        count("*").alias("fetches")
    )
    pending_counts = materialize(
        fetch_counts.join(runs.read(), ["fetch_day", "fetches"], "left_anti")
    )
    pending_days = sorted(row.fetch_day for row in pending_counts.collect())
    last_run_no = runs.read().agg(F.max("run_no")).first()[0] or 0

    for run_no, cutoff in enumerate(
        [*sorted(cutoffs)[last_run_no:], None], last_run_no + 1
    ):
        if days := [day for day in pending_days if cutoff is None or day < cutoff]:
            log.info(
                "Run %d takes the fetches from %s to %s.", run_no, days[0], days[-1]
            )
            days_array = array_literal(days, "date")
            # The range filter is pushed down to the scan; the array filter skips already processed days in that range.
            batch = raw_prices.filter(
                fetch_day.between(days[0], days[-1])
                & array_contains(days_array, fetch_day)
            )
            with passing_scratch(spark):
                report.run(run_no, batch)
            runs.append(
                pending_counts.filter(
                    array_contains(days_array, col("fetch_day"))
                ).withColumn("run_no", lit(run_no))
            )
            pending_days = pending_days[len(days) :]
    return report.log.read()
