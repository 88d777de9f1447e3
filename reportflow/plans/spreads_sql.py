"""DuckDB SQL equivalents of the benchmark reports."""

from reportflow.plans.stocks_sql import CLOSING_PRICES, MONTHLY_RETURNS

RETURNS_SPREADS_REPORT = f"""
WITH {MONTHLY_RETURNS}
SELECT m.symbol, m.month_start, m.monthly_return, b.monthly_return AS benchmark_return,
       m.monthly_return - b.monthly_return AS spread
FROM months m LEFT JOIN months b ON b.symbol = '^BENCH' AND b.month_start = m.month_start
"""

BENCHMARK_OUTPERFORMANCE = f"""
SELECT symbol, count(*) AS months_compared, count(*) FILTER (spread > 0) AS months_ahead,
       ((200 * months_ahead + months_compared) // (2 * months_compared))::DOUBLE / 100 AS hit_rate,
       avg(spread) AS mean_spread, stddev_samp(spread) AS tracking_error
FROM ({RETURNS_SPREADS_REPORT})
WHERE symbol <> '^BENCH' AND spread IS NOT NULL
GROUP BY symbol
"""

TRADING_DAY_SPREADS = f"""
WITH {CLOSING_PRICES},
market AS (FROM closes WHERE symbol = '^BENCH'),
periods AS (
    SELECT symbol, trade_date, lag(trade_date, 21) OVER history AS base_date,
           price / lag(price, 21) OVER history - 1 AS symbol_return
    FROM closes WHERE symbol <> '^BENCH'
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY base_date IS NOT NULL
)
SELECT p.*, later.price / base.price - 1 AS benchmark_return, symbol_return - benchmark_return AS spread
FROM periods p
ASOF LEFT JOIN market later ON p.trade_date >= later.trade_date
ASOF LEFT JOIN market base ON p.base_date >= base.trade_date
"""

BENCHMARK_BETA = f"""
WITH {CLOSING_PRICES},
pairs AS (
    SELECT s.symbol, s.price / lag(s.price) OVER history - 1 AS y,
           b.price / lag(b.price) OVER history - 1 AS x
    FROM closes s JOIN closes b ON b.symbol = '^BENCH' AND b.trade_date = s.trade_date
    WINDOW history AS (PARTITION BY s.symbol ORDER BY s.trade_date)
),
fits AS (
    SELECT symbol, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta,
           CASE WHEN count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
    FROM pairs GROUP BY symbol HAVING count(x) >= 21 AND count(DISTINCT x) > 1
)
SELECT symbol, (SELECT count(x) FROM pairs WHERE pairs.symbol = s.symbol) AS observations,
       alpha, beta, r_squared
FROM (SELECT DISTINCT symbol FROM closes WHERE symbol <> '^BENCH') s LEFT JOIN fits USING (symbol)
"""
