"""Machine learning jobs: trip cancellation risk scoring and symbol clustering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from reportflow.functions.literals import array_literal
from reportflow.operators.benchmark import BENCHMARK
from reportflow.operators.clustering import cluster_profiles
from reportflow.operators.returns import is_valid_price, monthly_returns
from reportflow.operators.risk import CancellationModel
from reportflow.operators.trips import deduplicate_trips, is_cancelled
from reportflow.runtime.sizing import materialize_if_large
from reportflow.sources.tables import read_table

__all__ = ["cancellation_risk_model", "symbol_return_clusters"]

# Clip monthly returns to this magnitude so that a single bad price cannot create its own cluster.
RETURN_LIMIT = 0.5


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2013, 11, 1)
) -> DataFrame:
    """Train on trips before ``cutoff`` and predict the cancellation probability of trips on or after it.

    The status of the scored trips is never read.
    """
    trips = read_table(spark, data_dir, "trips")
    train_df = trips.filter((col("request_at") < cutoff) & col("status").isNotNull())
    model = CancellationModel.fit(
        deduplicate_trips(
            train_df, "city_id", "request_at", is_cancelled().alias("cancelled")
        )
    )
    scoring_df = trips.filter(col("request_at") >= cutoff)
    predictions = model.score(
        deduplicate_trips(scoring_df, "city_id", "request_at"), sample_from=scoring_df
    )
    return predictions.select("trip_id", "request_at", "cancel_probability")


def symbol_return_clusters(
    spark: SparkSession, data_dir: str, *, groups: int = 6, benchmark: str = BENCHMARK
) -> DataFrame:
    """Cluster symbols by monthly returns and report each symbol's distance from its cluster centroid.

    A symbol's profile is a feature vector with one entry per month in the data, or 0 for months without a price.
    """
    prices = read_table(spark, data_dir, "daily_prices").filter(
        is_valid_price() & (col("symbol") != benchmark)
    )
    returns = materialize_if_large(
        monthly_returns(prices).select("symbol", "month_start", "monthly_return")
    )
    months = sorted(
        row[0] for row in returns.select("month_start").distinct().collect()
    )
    clipped_return = greatest(
        least("monthly_return", lit(RETURN_LIMIT)), lit(-RETURN_LIMIT)
    )
    returns_by_month = map_from_entries(
        collect_list(struct("month_start", clipped_return))
    ).alias("by_month")
    profile = transform(
        array_literal(months, "date"),
        lambda month: coalesce(try_element_at("by_month", month), lit(0.0)),
    )
    profiles = (
        returns.groupBy("symbol")
        .agg(returns_by_month)
        .select("symbol", profile.alias("profile"))
    )
    return cluster_profiles(profiles, groups)
