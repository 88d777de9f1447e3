"""Test approximate aggregation jobs against exact results."""

from bisect import bisect_left, bisect_right

from reportflow.plans.products import approx_distinct_products
from reportflow.plans.products_sql import EXACT_DISTINCT_PRODUCTS
from reportflow.plans.sheets import approx_column_profile
from reportflow.plans.sheets_sql import EXACT_COLUMN_PROFILE
from reportflow.plans.stocks import approx_return_percentiles
from reportflow.plans.stocks_sql import RETURNS_BY_DATE
from reportflow.plans.trips import approx_cancelling_clients
from reportflow.plans.trips_sql import EXACT_CANCELLING_CLIENTS
from tests.support import run_sql


def assert_close_counts(result_df, exact, n_approx_columns):
    """Assert that the last ``n_approx_columns`` columns are within 5% or 2 of the exact counts and all others match."""
    exact_counts = {
        row[:-n_approx_columns]: row[-n_approx_columns:] for row in exact.fetchall()
    }
    rows = result_df.collect()
    assert result_df.columns == exact.columns
    assert len(rows) == len(exact_counts)
    for row in rows:
        for estimate, expected in zip(
            row[-n_approx_columns:],
            exact_counts.pop(row[:-n_approx_columns]),
            strict=True,
        ):
            assert abs(estimate - expected) <= (
                max(0.05 * expected, 2) if expected else 0
            ), row


def test_distinct_products(spark, data_dir):
    assert_close_counts(
        approx_distinct_products(spark, data_dir),
        run_sql(data_dir, EXACT_DISTINCT_PRODUCTS),
        1,
    )


def test_cancelling_clients(spark, data_dir):
    exact = run_sql(data_dir, EXACT_CANCELLING_CLIENTS)
    assert_close_counts(approx_cancelling_clients(spark, data_dir), exact, 2)


def test_column_profile(spark, data_dir):
    assert_close_counts(
        approx_column_profile(spark, data_dir),
        run_sql(data_dir, EXACT_COLUMN_PROFILE),
        1,
    )


def test_return_percentiles(spark, data_dir):
    returns_by_date = dict(run_sql(data_dir, RETURNS_BY_DATE).fetchall())
    rows = approx_return_percentiles(spark, data_dir).collect()
    assert sorted(row.trade_date for row in rows) == sorted(returns_by_date)
    for trade_date, count, *estimates in rows:
        assert count == len(returns_by_date[trade_date])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert estimate in returns_by_date[trade_date]
            assert (
                bisect_left(returns_by_date[trade_date], estimate)
                <= (quantile + 0.01) * count
            )
            assert (
                bisect_right(returns_by_date[trade_date], estimate)
                >= (quantile - 0.01) * count
            )
