"""DuckDB SQL for the stock return reports."""

CLOSING_PRICES = """
closes AS (
    SELECT * FROM daily_prices
    WHERE isfinite(price) AND price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, price DESC) = 1
)"""

MONTHLY_RETURNS = f"""{CLOSING_PRICES},
months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
           min(trade_date) AS start_date, max(trade_date) AS end_date,
           arg_min(price, trade_date) AS start_price, arg_max(price, trade_date) AS end_price,
           count(*) AS trading_days, end_price / start_price - 1 AS monthly_return
    FROM closes GROUP BY 1, 2
)"""

DAILY_STOCK_REPORT = f"""
WITH {CLOSING_PRICES}
SELECT symbol, trade_date, price,
       price / lag(price, 21) OVER history - 1 AS return_1m,
       price / lag(price, 63) OVER history - 1 AS return_3m,
       price / lag(price, 126) OVER history - 1 AS return_6m,
       price / lag(price, 252) OVER history - 1 AS return_12m
FROM closes
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
"""

MONTHLY_STOCK_REPORT = f"WITH {MONTHLY_RETURNS} SELECT * FROM months"

ROLLING_RETURNS_REPORT = f"""
WITH {MONTHLY_RETURNS}
SELECT m.symbol, m.month_start, m.end_price,
       m.end_price / m1.end_price - 1 AS rolling_1m, m.end_price / m3.end_price - 1 AS rolling_3m,
       m.end_price / m12.end_price - 1 AS rolling_12m, m.end_price / m36.end_price - 1 AS rolling_36m
FROM months m
LEFT JOIN months m1 ON m1.symbol = m.symbol AND m1.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months m3 ON m3.symbol = m.symbol AND m3.month_start = m.month_start - INTERVAL 3 MONTH
LEFT JOIN months m12 ON m12.symbol = m.symbol AND m12.month_start = m.month_start - INTERVAL 12 MONTH
LEFT JOIN months m36 ON m36.symbol = m.symbol AND m36.month_start = m.month_start - INTERVAL 36 MONTH
"""

ROLLING_RETURN_SUMMARY = f"""
WITH {MONTHLY_RETURNS},
horizons AS (SELECT *, unnest([3, 12, 36]) AS horizon_months FROM months),
rolling AS (
    SELECT h.symbol, horizon_months, h.month_start, h.end_price / base.end_price - 1 AS gain
    FROM horizons h
    JOIN months base ON base.symbol = h.symbol AND base.month_start = h.month_start - to_months(horizon_months)
)
SELECT symbol, horizon_months, count(*) AS periods,
       max(gain) AS best_return, first(month_start ORDER BY gain DESC, month_start) AS best_month,
       min(gain) AS worst_return, first(month_start ORDER BY gain, month_start) AS worst_month,
       avg(gain) AS mean_return, count(*) FILTER (gain > 0) / count(*) AS positive_share
FROM rolling
GROUP BY symbol, horizon_months
"""

CUMULATIVE_RETURNS = f"""
WITH {CLOSING_PRICES}
SELECT symbol, trade_date, price / first_value(price) OVER so_far - 1 AS cumulative_return,
       max(price) OVER so_far AS peak_price, price / peak_price - 1 AS drawdown
FROM closes
WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_date)
"""

LATEST_RETURNS_SNAPSHOT = f"""
WITH {CLOSING_PRICES},
latest AS (
    SELECT symbol, max(trade_date) AS as_of, arg_max(price, trade_date) AS last_price FROM closes GROUP BY 1
)
SELECT symbol, as_of, last_price AS price,
    last_price / arg_max(c.price, trade_date) FILTER (trade_date < date_trunc('month', as_of)) - 1
        AS mtd_return,
    last_price / arg_max(c.price, trade_date) FILTER (trade_date < date_trunc('quarter', as_of)) - 1
        AS qtd_return,
    last_price / arg_max(c.price, trade_date) FILTER (trade_date < date_trunc('year', as_of)) - 1
        AS ytd_return,
    last_price / arg_min(c.price, trade_date) - 1 AS total_return
FROM latest JOIN closes c USING (symbol)
GROUP BY symbol, as_of, last_price
"""

_MONTH_COLUMNS = ", ".join(
    f"max(monthly_return) FILTER (month(month_start) = {month}) AS m{month:02d}"
    for month in range(1, 13)
)

CALENDAR_RETURNS_TABLE = f"""
WITH {MONTHLY_RETURNS}
SELECT symbol, year(month_start)::INTEGER AS calendar_year, {_MONTH_COLUMNS},
       arg_max(end_price, end_date) / arg_min(start_price, start_date) - 1 AS year_return
FROM months
GROUP BY 1, 2
"""

MONTHLY_TOP_PERFORMERS = f"""
WITH {MONTHLY_RETURNS},
ranked AS (
    SELECT month_start, 'best' AS side, symbol, monthly_return,
           dense_rank() OVER (PARTITION BY month_start ORDER BY monthly_return DESC) AS return_rank
    FROM months WHERE symbol <> '^BENCH'
    UNION ALL
    SELECT month_start, 'worst', symbol, monthly_return,
           dense_rank() OVER (PARTITION BY month_start ORDER BY monthly_return)
    FROM months WHERE symbol <> '^BENCH'
)
SELECT * FROM ranked WHERE return_rank <= 3
"""

SUSPECT_RETURNS = f"""
WITH RECURSIVE {CLOSING_PRICES},
screened AS (
    SELECT symbol, trade_date,
           price / lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return,
           0::BIGINT AS flagged_round, false AS is_flagged
    FROM closes QUALIFY daily_return IS NOT NULL
    UNION ALL
    SELECT symbol, trade_date, daily_return, flagged_round + 1, abs(daily_return - centre) > 5 * deviation
    FROM screened JOIN (
        SELECT symbol, avg(daily_return) FILTER (NOT is_flagged) AS centre,
               stddev_samp(daily_return) FILTER (NOT is_flagged) AS deviation
        FROM screened GROUP BY symbol
        HAVING bool_or(is_flagged OR flagged_round = 0)
           AND count(DISTINCT daily_return) FILTER (NOT is_flagged) > 1
    ) USING (symbol)
    WHERE NOT is_flagged
)
SELECT symbol, trade_date, daily_return, flagged_round FROM screened WHERE is_flagged
"""

STOCK_FORMULA_REPORT = f"""
WITH {CLOSING_PRICES},
days AS (
    SELECT symbol, trade_date, price, row_number() OVER history AS day_number,
           price / lag(price) OVER history - 1 AS day_return,
           price / max(price) OVER history - 1 AS drawdown,
           price / first_value(price) OVER history AS growth,
           (trade_date - min(trade_date) OVER history) / 365.25 AS age
    FROM closes
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date AS as_of, price, day_return,
       max(price) OVER last_year AS high_52w, min(price) OVER last_year AS low_52w,
       CASE WHEN day_number >= 50 THEN avg(price) OVER (history ROWS 49 PRECEDING) END AS average_50d,
       CASE WHEN day_number >= 200 THEN avg(price) OVER (history ROWS 199 PRECEDING) END AS average_200d,
       stddev_samp(day_return) OVER last_year * sqrt(252) AS volatility_52w,
       growth - 1 AS total_return,
       CASE WHEN age >= 1 THEN pow(growth, 1 / age) - 1 END AS annual_return,
       min(drawdown) OVER history AS max_drawdown, coalesce(suspects, 0) AS suspect_days
FROM days LEFT JOIN (SELECT symbol, count(*) AS suspects FROM ({SUSPECT_RETURNS}) GROUP BY symbol) USING (symbol)
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date),
       last_year AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 363 DAYS PRECEDING)
QUALIFY lead(trade_date) OVER history IS NULL
"""

# The sorted values whose percentiles approx_return_percentiles estimates.
RETURNS_BY_DATE = f"""
SELECT trade_date, list(return_1m ORDER BY return_1m) AS sorted_returns
FROM ({DAILY_STOCK_REPORT})
WHERE symbol <> '^BENCH' AND return_1m IS NOT NULL
GROUP BY trade_date
"""
