"""DuckDB reference queries for the customer reports."""

CUSTOMERS_WITHOUT_ORDERS = """
SELECT customer_name AS customers FROM shop_customers ANTI JOIN shop_orders USING (customer_id)
"""

CUSTOMERS_NOT_IN_ORDERS = """
WITH buyers AS (SELECT DISTINCT customer_id FROM shop_orders WHERE customer_id IS NOT NULL)
SELECT customer_name AS customers FROM shop_customers WHERE customer_id NOT IN (FROM buyers)
"""

CUSTOMER_ORDER_RECONCILIATION = """
WITH listed AS (SELECT customer_id, count(*) AS n FROM shop_customers GROUP BY customer_id),
ordered AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM shop_orders GROUP BY customer_id)
SELECT coalesce(l.customer_id, o.customer_id) AS customer_id,
       coalesce(l.n, 0) AS customer_rows, coalesce(o.n, 0) AS order_count,
       CASE WHEN coalesce(l.customer_id, o.customer_id) IS NULL THEN 'no_id'
            WHEN l.n IS NULL THEN 'unknown_customer'
            WHEN o.n IS NULL THEN 'never_ordered'
            ELSE 'ordered' END AS status
FROM listed l FULL JOIN ordered o ON l.customer_id IS NOT DISTINCT FROM o.customer_id
"""
