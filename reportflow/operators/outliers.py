"""Iterative outlier detection (sigma clipping) for daily returns that are likely to be data errors."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flag_outliers(returns: DataFrame, z_threshold: float = 5.0) -> DataFrame:
    """Return rows whose ``daily_return`` is over ``z_threshold`` standard deviations from the symbol's mean.

    A large outlier inflates the standard deviation and masks smaller ones, so detection repeats without
    the flagged returns until no more are found. ``flagged_round`` is the pass that flagged a return.

    A symbol has at most one return per calendar day, so all its passes run on one small array instead
    of one Spark job each.
    """

    def detect_outliers(history: pa.Table) -> pa.Table:
        outlier_passes = _find_outlier_passes(
            history["daily_return"].to_numpy(), z_threshold
        )
        return history.append_column("flagged_round", pa.array(outlier_passes)).filter(
            outlier_passes > 0
        )

    non_null_returns = returns.filter(col("daily_return").isNotNull()).select(
        "symbol", "trade_date", "daily_return"
    )
    output_schema = (
        "symbol string, trade_date date, daily_return double, flagged_round bigint"
    )
    return non_null_returns.groupBy("symbol").applyInArrow(
        detect_outliers, output_schema
    )


def count_outliers(returns: Column, z_threshold: float = 5.0) -> Column:
    """Count the values that ``flag_outliers`` would flag in an array of one symbol's daily returns."""

    def count(histories: pa.Array) -> pa.Array:
        counts = [
            np.count_nonzero(
                _find_outlier_passes(history.values.to_numpy(), z_threshold)
            )
            for history in histories
        ]
        return pa.array(counts, pa.int64())

    return arrow_udf(count, "long")(returns)


def _find_outlier_passes(values: np.ndarray, z_threshold: float) -> np.ndarray:
    """Return the pass number in which each value is flagged, or 0 if it is not an outlier."""
    outlier_passes = np.zeros(len(values), dtype=np.int64)
    while (
        len(remaining := values[outlier_passes == 0]) > 1
        and remaining.min() < remaining.max()
    ):
        exceeds_threshold = np.abs(
            values - remaining.mean()
        ) > z_threshold * remaining.std(ddof=1)
        is_new_outlier = exceeds_threshold & (outlier_passes == 0)
        if not is_new_outlier.any():
            break
        outlier_passes[is_new_outlier] = outlier_passes.max() + 1
    return outlier_passes
