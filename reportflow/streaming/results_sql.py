"""DuckDB SQL for the expected results of the incremental jobs once all input has been processed."""

from reportflow.plans.metadata_sql import LATEST_REQUESTS
from reportflow.plans.products_sql import DAILY_DISTINCT_PRODUCTS
from reportflow.plans.stocks_sql import DAILY_STOCK_REPORT, MONTHLY_RETURNS
from reportflow.plans.trips_sql import (
    CANCELLATION_COUNTS,
    CANCELLATION_RATE,
    ELIGIBLE_TRIPS,
)

STREAM_CANCELLATION_RATE = f"""
WITH {ELIGIBLE_TRIPS},
counts AS (SELECT request_at AS day, {CANCELLATION_COUNTS} FROM eligible WHERE day IS NOT NULL GROUP BY day)
SELECT *, {CANCELLATION_RATE} FROM counts
"""

STREAM_DAILY_PRODUCTS = DAILY_DISTINCT_PRODUCTS

STREAM_CUSTOMERS_WITHOUT_ORDERS = """
SELECT customer_id, customer_name FROM shop_customers ANTI JOIN shop_orders USING (customer_id)
"""

STREAM_MONTHLY_RETURNS = f"""
WITH {MONTHLY_RETURNS}
SELECT symbol, month_start, start_price, end_price, monthly_return FROM months
"""

STREAM_TRAILING_RETURNS = f"""
SELECT symbol, trade_date AS as_of, price, return_1m, return_3m, return_12m
FROM ({DAILY_STOCK_REPORT})
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
"""

STREAM_METADATA_FIELDS = LATEST_REQUESTS
