"""DuckDB SQL equivalents of the price ingestion and data quality jobs."""

from reportflow.plans.stocks_sql import CLOSING_PRICES, SUSPECT_RETURNS

DAILY_PRICE_REFRESH = (
    f"WITH {CLOSING_PRICES} SELECT symbol, trade_date, price, fetched_at FROM closes"
)

PRICE_QUALITY_AUDIT = """
WITH days AS (
    SELECT symbol, trade_date, count(DISTINCT price) AS prices,
           trade_date - lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS gap
    FROM daily_prices WHERE isfinite(price) AND price > 0
    GROUP BY symbol, trade_date
),
spans AS (
    SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day, count(*) AS traded,
           count(*) FILTER (prices > 1) AS revised, max(gap) AS longest_gap_days
    FROM days GROUP BY symbol
),
absences AS (
    SELECT s.symbol, count(*) AS missed
    FROM spans s
    JOIN days b ON b.symbol = '^BENCH' AND b.trade_date BETWEEN first_day AND last_day
    ANTI JOIN days own ON own.symbol = s.symbol AND own.trade_date = b.trade_date
    GROUP BY s.symbol
),
fetches AS (
    SELECT symbol, count(*) AS row_count,
           count(*) - count(*) FILTER (isfinite(price) AND price > 0) AS invalid_rows
    FROM daily_prices GROUP BY symbol
)
SELECT symbol, row_count, invalid_rows, coalesce(traded, 0) AS trading_days,
       coalesce(revised, 0) AS revised_days, coalesce(missed, 0) AS missing_days, longest_gap_days
FROM fetches LEFT JOIN spans USING (symbol) LEFT JOIN absences USING (symbol)
"""

PRICE_CORRECTIONS = """
WITH fetches AS (
    SELECT symbol, trade_date, fetched_at, max(price) AS counted,
           lag(max(price)) OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at) AS earlier
    FROM daily_prices WHERE isfinite(price) AND price > 0
    GROUP BY symbol, trade_date, fetched_at
),
days AS (
    SELECT symbol, trade_date, arg_min(counted, fetched_at) AS original_price,
           arg_max(counted, fetched_at) AS final_price,
           (max(fetched_at) FILTER (counted <> earlier))::DATE - min(fetched_at)::DATE AS days_later
    FROM fetches GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, original_price, final_price AS price,
       final_price / original_price - 1 AS relative_change, days_later
FROM days
WHERE final_price <> original_price
"""

PRICE_OUTLIER_SCREEN = SUSPECT_RETURNS
