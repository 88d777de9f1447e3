"""DuckDB SQL equivalents of the product reports."""

_SALES_CTE = (
    "sales AS (FROM activities WHERE sell_date IS NOT NULL AND product IS NOT NULL)"
)

DAILY_DISTINCT_PRODUCTS = """
SELECT sell_date,
       count(DISTINCT product) + bool_or(product IS NULL)::BIGINT AS num_distinct_products_sold,
       string_agg(DISTINCT product, ', ' ORDER BY product) AS distinct_products_sold
FROM activities
GROUP BY sell_date
"""

DAILY_ASSORTMENT_CHANGES = f"""
WITH {_SALES_CTE},
days AS (
    SELECT sell_date, lag(sell_date) OVER (ORDER BY sell_date) AS previous_date FROM sales GROUP BY sell_date
),
sold_before AS (SELECT days.sell_date, product FROM days JOIN sales ON sales.sell_date = previous_date),
added AS (
    SELECT sell_date, count(*) AS n, string_agg(product, ', ' ORDER BY product) AS products
    FROM (FROM sales EXCEPT FROM sold_before) GROUP BY sell_date
),
dropped AS (
    SELECT sell_date, count(*) AS n, string_agg(product, ', ' ORDER BY product) AS products
    FROM (FROM sold_before EXCEPT FROM sales) GROUP BY sell_date
)
SELECT sell_date, previous_date, coalesce(added.n, 0) AS added_count, coalesce(dropped.n, 0) AS dropped_count,
       added.products AS added_products, dropped.products AS dropped_products
FROM days LEFT JOIN added USING (sell_date) LEFT JOIN dropped USING (sell_date)
"""

MONTHLY_TOP_PRODUCTS = f"""
WITH {_SALES_CTE},
monthly AS (
    SELECT date_trunc('month', sell_date)::DATE AS month_start, product,
           count(*) AS units, count(DISTINCT sell_date) AS days_sold
    FROM sales GROUP BY 1, 2
)
SELECT *, dense_rank() OVER (PARTITION BY month_start ORDER BY units DESC) AS units_rank,
       units / sum(units) OVER (PARTITION BY month_start) AS share
FROM monthly
QUALIFY units_rank <= 3
"""

# The exact counts that approx_distinct_products estimates.
EXACT_DISTINCT_PRODUCTS = f"""
WITH {_SALES_CTE},
periods (grain, period_start, product) AS (
    SELECT 'day', sell_date, product FROM sales
    UNION ALL SELECT 'month', date_trunc('month', sell_date)::DATE, product FROM sales
    UNION ALL SELECT 'all', NULL, product FROM sales
)
SELECT grain, period_start, count(*) AS units, count(DISTINCT product) AS approx_products
FROM periods
GROUP BY grain, period_start
"""
