"""Tests for stock return calculations, using examples small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from reportflow.operators.benchmark import (
    fit_market_model,
    compute_return_spreads,
    with_benchmark_as_of,
)
from reportflow.operators.outliers import flag_outliers
from reportflow.operators.returns import (
    closing_prices,
    monthly_returns,
    rolling_returns,
    trading_day_returns,
)
from tests.support import assert_rows, make_df

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 1)
PRICE_ROWS = [
    ("X", date(2024, 1, 2), 100.0),
    ("X", date(2024, 1, 31), 110.0),
    ("X", date(2024, 2, 1), 120.0),
    ("X", date(2024, 2, 29), 132.0),
    ("X", date(2024, 4, 1), 150.0),
    ("B", date(2024, 1, 3), 200.0),
    ("B", date(2024, 1, 30), 208.0),
]


@pytest.fixture
def fetches(spark):
    return make_df(
        spark, [(*row, datetime(2024, 5, 1)) for row in PRICE_ROWS], "daily_prices"
    )


def test_trailing_returns_count_trading_days_per_symbol(fetches):
    df = trading_day_returns(closing_prices(fetches), [1], days_per_month=2).dropna()
    assert_rows(
        df.select("trade_date", "return_1m"),
        [(FEBRUARY, 0.2), (date(2024, 2, 29), 0.2), (APRIL, 0.25)],
    )


def test_monthly_returns_exclude_price_changes_between_months(fetches):
    assert_rows(
        monthly_returns(fetches).select("symbol", "month_start", "monthly_return"),
        [
            ("X", JANUARY, 0.1),
            ("X", FEBRUARY, 0.1),
            ("X", APRIL, 0.0),
            ("B", JANUARY, 0.04),
        ],
    )


def test_rolling_return_is_null_when_base_month_is_missing(fetches):
    rolling_df = rolling_returns(monthly_returns(fetches), [1, 3]).filter(
        "symbol = 'X'"
    )
    assert_rows(
        rolling_df.select("month_start", "rolling_1m", "rolling_3m"),
        [(JANUARY, None, None), (FEBRUARY, 0.2, None), (APRIL, None, 150 / 110 - 1)],
    )


def test_spreads_keep_months_without_benchmark(fetches):
    assert_rows(
        compute_return_spreads(monthly_returns(fetches), "B").select(
            "symbol", "month_start", "spread"
        ),
        [
            ("X", JANUARY, 0.06),
            ("X", FEBRUARY, None),
            ("X", APRIL, None),
            ("B", JANUARY, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("benchmark", "expected"),
    [("B", [None, 200.0, 200.0, 208.0, 208.0, None]), ("absent", [None] * 6)],
)
def test_as_of_join_never_looks_ahead(spark, fetches, benchmark, expected):
    days = [
        date(2024, 1, 2),
        date(2024, 1, 3),
        date(2024, 1, 29),
        date(2024, 1, 30),
        date(2030, 1, 1),
        None,
    ]
    df = with_benchmark_as_of(
        make_df(spark, zip(days), "day date"),
        closing_prices(fetches),
        benchmark,
        last="day",
    )
    assert_rows(df.select("day", "last.price"), zip(days, expected, strict=True))


def test_market_model_recovers_known_alpha_and_beta(spark):
    rows, market_price, stock_price = [], 100.0, 50.0
    for n in range(23):
        market_return = 0.01 * (n % 5 - 2)
        market_price = market_price * (1 + market_return)
        stock_price = stock_price * (1.001 + 2 * market_return)
        day = JANUARY + timedelta(n)
        rows += [
            ("B", day, market_price),
            ("DOUBLE", day, stock_price),
            ("FLAT", day, 5.0),
        ]
        rows += [("SHORT", day, stock_price)] if n <= 20 else []
    prices_df = make_df(spark, rows, "symbol string, trade_date date, price double")
    assert_rows(
        fit_market_model(prices_df, "B"),
        [
            ("DOUBLE", 22, 0.001, 2.0, 1.0),
            ("FLAT", 22, 0.0, 0.0, None),
            ("SHORT", 20, None, None, None),
        ],
    )
    assert fit_market_model(prices_df, "FLAT").filter("beta IS NOT NULL").isEmpty()


def test_large_outlier_masks_smaller_outlier_until_next_pass(spark):
    values = [0.01, -0.01] * 50 + [0.5, 99.0]
    rows = [("X", JANUARY + timedelta(n), value) for n, value in enumerate(values)]
    rows += [("FLAT", JANUARY + timedelta(n), 0.1) for n in range(40)] + [
        ("ONE", JANUARY, 9.0)
    ]
    outliers_df = flag_outliers(
        make_df(spark, rows, "symbol string, trade_date date, daily_return double")
    )
    assert_rows(outliers_df.drop("trade_date"), [("X", 99.0, 1), ("X", 0.5, 2)])
