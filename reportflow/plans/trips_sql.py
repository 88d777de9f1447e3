"""DuckDB SQL for the cancellation reports."""

ELIGIBLE_TRIPS = """
eligible AS (
    SELECT DISTINCT * FROM trips
    WHERE client_id IN (SELECT users_id FROM trip_users WHERE user_role = 'client' AND banned = 'No')
      AND driver_id IN (SELECT users_id FROM trip_users WHERE user_role = 'driver' AND banned = 'No')
)"""

CANCELLATION_COUNTS = """
count(status) AS rated_trips, count(*) FILTER (contains(status, 'cancelled')) AS cancelled_trips"""

CANCELLATION_RATE = """
((200 * cancelled_trips + rated_trips) // nullif(2 * rated_trips, 0))::DOUBLE / 100 AS cancellation_rate"""

DAILY_CANCELLATION_RATE = f"""
WITH counts AS (
    SELECT request_at AS day, {CANCELLATION_COUNTS}
    FROM trips
    JOIN trip_users c ON c.users_id = client_id AND c.user_role = 'client' AND c.banned = 'No'
    JOIN trip_users d ON d.users_id = driver_id AND d.user_role = 'driver' AND d.banned = 'No'
    WHERE request_at BETWEEN DATE '2013-10-01' AND DATE '2013-10-03'
    GROUP BY request_at
)
SELECT day, {CANCELLATION_RATE} FROM counts
"""

TRIP_PARTY_FLAGS = """
SELECT trip_id, request_at, status,
       c.users_id IS NOT NULL AS client_found, c.banned AS client_banned,
       d.users_id IS NOT NULL AS driver_found, d.banned AS driver_banned
FROM trips
LEFT JOIN trip_users c ON c.users_id = client_id AND c.user_role = 'client'
LEFT JOIN trip_users d ON d.users_id = driver_id AND d.user_role = 'driver'
"""

TRIP_EXCLUSION_AUDIT = """
WITH standings AS (
    SELECT users_id, user_role, count(*) FILTER (banned = 'No') AS unbanned,
           CASE WHEN unbanned = count(*) THEN 'unbanned' WHEN unbanned > 0 THEN 'conflict'
                ELSE 'blocked' END AS state
    FROM trip_users
    GROUP BY users_id, user_role
)
SELECT request_at AS day,
       CASE WHEN client_id IS NULL THEN 'no_id' ELSE coalesce(c.state, 'unknown') END AS client_state,
       CASE WHEN driver_id IS NULL THEN 'no_id' ELSE coalesce(d.state, 'unknown') END AS driver_state,
       count(DISTINCT trip_id) AS trip_count,
       coalesce(sum(c.unbanned * d.unbanned), 0)::BIGINT AS report_weight
FROM trips
LEFT JOIN standings c ON c.users_id = client_id AND c.user_role = 'client'
LEFT JOIN standings d ON d.users_id = driver_id AND d.user_role = 'driver'
GROUP BY 1, 2, 3
"""

CITY_CANCELLATION_SUMMARY = f"""
WITH {ELIGIBLE_TRIPS},
dated AS (
    SELECT *, date_trunc('month', request_at)::DATE AS month_start FROM eligible WHERE request_at IS NOT NULL
),
counts AS (
    SELECT 'city_month' AS grain, city_id, month_start, {CANCELLATION_COUNTS} FROM dated GROUP BY 2, 3
    UNION ALL SELECT 'city', city_id, NULL, {CANCELLATION_COUNTS} FROM dated GROUP BY city_id
    UNION ALL SELECT 'month', NULL, month_start, {CANCELLATION_COUNTS} FROM dated GROUP BY month_start
    UNION ALL SELECT 'all', NULL, NULL, {CANCELLATION_COUNTS} FROM dated HAVING count(*) > 0
)
SELECT *, {CANCELLATION_RATE} FROM counts
"""

ROLLING_CANCELLATION_RATE = f"""
WITH {ELIGIBLE_TRIPS},
days AS (SELECT DISTINCT city_id, request_at AS day FROM eligible WHERE request_at IS NOT NULL),
counts AS (
    SELECT days.city_id, day, {CANCELLATION_COUNTS}
    FROM days JOIN eligible e
      ON e.city_id IS NOT DISTINCT FROM days.city_id AND e.request_at BETWEEN day - 6 AND day
    GROUP BY days.city_id, day
)
SELECT *, {CANCELLATION_RATE} FROM counts
"""

TOP_CANCELLING_DRIVERS = f"""
WITH {ELIGIBLE_TRIPS},
counts AS (
    SELECT city_id, driver_id, count(status) AS rated_trips,
           count(*) FILTER (status = 'cancelled_by_driver') AS cancelled_trips
    FROM eligible
    WHERE city_id IS NOT NULL
    GROUP BY city_id, driver_id
),
rates AS (SELECT *, {CANCELLATION_RATE} FROM counts WHERE rated_trips >= 10)
SELECT *, dense_rank() OVER (PARTITION BY city_id ORDER BY cancellation_rate DESC) AS rate_rank
FROM rates
QUALIFY rate_rank <= 3
"""

# The exact counts that approx_cancelling_clients estimates.
EXACT_CANCELLING_CLIENTS = """
SELECT city_id, date_trunc('month', request_at)::DATE AS month_start,
       count(DISTINCT client_id) AS approx_clients,
       count(DISTINCT client_id) FILTER (contains(status, 'cancelled')) AS approx_cancelled_clients
FROM trips
WHERE client_id IS NOT NULL AND request_at IS NOT NULL
GROUP BY 1, 2
"""
