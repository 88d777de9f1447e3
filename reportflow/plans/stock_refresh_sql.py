"""DuckDB SQL for the scheduled stock job's change log: diffs each run's full report against the previous one."""

SCHEDULED_STOCK_REPORT = """
WITH runs(run_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2024-12-01'), (2, TIMESTAMP '2024-12-31'), (3, TIMESTAMP '2025-01-01'),
           (4, TIMESTAMP 'infinity')
),
closes AS (
    SELECT run_no, symbol, trade_date, price FROM daily_prices JOIN runs ON fetched_at < cutoff
    WHERE isfinite(price) AND price > 0
    QUALIFY row_number() OVER (PARTITION BY run_no, symbol, trade_date ORDER BY fetched_at DESC, price DESC) = 1
),
reports AS (
    SELECT *, [lag(price, 21) OVER history, lag(price, 63) OVER history, lag(price, 126) OVER history,
               lag(price, 252) OVER history, price] AS inputs
    FROM closes WINDOW history AS (PARTITION BY run_no, symbol ORDER BY trade_date)
),
compared AS (SELECT *, lag(inputs) OVER (PARTITION BY symbol, trade_date ORDER BY run_no) AS earlier FROM reports)
SELECT run_no, symbol, trade_date, CASE WHEN earlier IS NULL THEN 'new' ELSE 'restated' END AS change, price,
       price / inputs[1] - 1 AS return_1m, price / inputs[2] - 1 AS return_3m,
       price / inputs[3] - 1 AS return_6m, price / inputs[4] - 1 AS return_12m
FROM compared WHERE earlier IS DISTINCT FROM inputs
"""
