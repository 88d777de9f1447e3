"""DuckDB SQL equivalents of the marketing reports."""

# Requires a ``steps`` CTE. Matches each user's events to the funnel steps in chronological order.
_FUNNEL_CTES = """
paths AS (
    SELECT campaign, min(happened) FILTER (event_type = 'view') AS view_time,
           list(happened) FILTER (event_type = 'click') AS click_times,
           list(happened) FILTER (event_type = 'signup') AS signup_times,
           list(happened) FILTER (event_type = 'purchase') AS purchase_times
    FROM steps WHERE user_id IS NOT NULL GROUP BY campaign, user_id
),
to_click AS (SELECT *, list_min([t FOR t IN click_times IF t >= view_time]) AS click_time FROM paths),
to_signup AS (SELECT *, list_min([t FOR t IN signup_times IF t >= click_time]) AS signup_time FROM to_click),
funnel AS (
    SELECT campaign, count(view_time) AS n1, count(click_time) AS n2, count(signup_time) AS n3,
           count(list_min([t FOR t IN purchase_times IF t >= signup_time])) AS n4
    FROM to_signup GROUP BY campaign
)"""

_FUNNEL_COLUMNS = """
coalesce(n1, 0) AS viewed, coalesce(n2, 0) AS clicked, coalesce(n3, 0) AS signed_up, coalesce(n4, 0) AS purchased,
n2 / nullif(n1, 0) AS click_through_rate, n3 / nullif(n2, 0) AS signup_rate, n4 / nullif(n3, 0) AS purchase_rate"""

MARKETING_CAMPAIGN_REPORT = f"""
WITH steps AS (
    SELECT DISTINCT *, ts AS happened,
           CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS campaign
    FROM events
),
{_FUNNEL_CTES},
totals AS (
    SELECT campaign, min(ts)::DATE AS first_day, max(ts)::DATE AS last_day,
           count(DISTINCT user_id) AS users_reached,
           count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
           count(*) FILTER (event_type = 'view') AS views,
           count(*) FILTER (event_type = 'click') AS clicks,
           count(*) FILTER (event_type = 'signup') AS signups,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           count(*) FILTER (event_type = 'error') AS errors,
           coalesce(sum(try_cast(value AS DECIMAL(18, 2))) FILTER (event_type = 'purchase'), 0) AS revenue,
           buyers / nullif(users_reached, 0) AS conversion_rate,
           revenue::DOUBLE / nullif(purchases, 0) AS average_order_value,
           revenue::DOUBLE / nullif(users_reached, 0) AS revenue_per_user
    FROM steps GROUP BY campaign
)
SELECT totals.*, {_FUNNEL_COLUMNS}
FROM totals LEFT JOIN funnel ON totals.campaign IS NOT DISTINCT FROM funnel.campaign
"""

CAMPAIGN_FUNNEL = f"""
WITH steps AS (SELECT campaign_id AS campaign, user_id, event_type, event_at AS happened FROM campaign_events),
{_FUNNEL_CTES}
SELECT campaign_id, campaign_name, channel, spend_cents, {_FUNNEL_COLUMNS},
       spend_cents / nullif(n3, 0) AS cents_per_signup, spend_cents / nullif(n4, 0) AS cents_per_buyer
FROM campaigns LEFT JOIN funnel ON campaign = campaign_id
"""

CAMPAIGN_ATTRIBUTION = """
WITH once AS (SELECT DISTINCT * FROM campaign_events),
touches AS (
    SELECT c.campaign_id, coalesce(p.revenue_cents, 0) AS revenue,
           row_number() OVER (PARTITION BY p.event_id ORDER BY c.event_at, c.event_id) AS place,
           count(*) OVER (PARTITION BY p.event_id) AS places
    FROM (FROM once WHERE event_type = 'purchase') p
    LEFT JOIN (FROM once WHERE event_type = 'click' AND campaign_id IS NOT NULL) c
      ON c.user_id = p.user_id AND c.event_at BETWEEN p.event_at - INTERVAL 720 HOURS AND p.event_at
),
shares AS (
    SELECT 'first' AS model, campaign_id, revenue, 1::DOUBLE AS part FROM touches WHERE place = 1
    UNION ALL SELECT 'last', campaign_id, revenue, 1 FROM touches WHERE place = places
    UNION ALL SELECT 'linear', campaign_id, revenue, 1 / places FROM touches
)
SELECT model, campaign_id, fsum(part) AS purchases, fsum(part * revenue) AS revenue_cents
FROM shares GROUP BY model, campaign_id
"""

CHANNEL_MONTHLY_SPEND = """
WITH days AS (
    SELECT campaign_id, channel, spend_cents / greatest(end_date - start_date + 1, 1) AS spend,
           unnest(CASE WHEN start_date <= end_date THEN generate_series(start_date, end_date, INTERVAL 1 DAY)
                       ELSE [NULL] END) AS moment
    FROM campaigns
),
sales AS (
    SELECT DISTINCT event_id, channel, event_at AS moment, revenue_cents AS revenue
    FROM campaign_events JOIN campaigns USING (campaign_id) WHERE event_type = 'purchase'
)
SELECT channel, date_trunc('month', moment)::DATE AS month_start, count(DISTINCT campaign_id) AS campaign_count,
       coalesce(fsum(spend), 0) AS spend_cents, count(event_id) AS purchases,
       coalesce(sum(revenue), 0)::DECIMAL(38, 0) AS revenue_cents,
       CASE WHEN spend_cents > 0 THEN revenue_cents / spend_cents END AS return_on_spend
FROM (FROM days UNION ALL BY NAME FROM sales)
GROUP BY 1, 2
"""
