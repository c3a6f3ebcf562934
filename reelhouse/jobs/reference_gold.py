"""Reference SQL (DuckDB dialect) for gold facts, KPIs and reports.

Each constant is a complete statement over the raw tables registered under their own names.
Surrogate keys are left out where their order among equal ids is open; the tests check keys
separately.
"""

from __future__ import annotations

from reelhouse.jobs.reference_silver import with_silver

KPI_MRR_SQL = with_silver("""
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                              ORDER BY change_date DESC, record_id DESC, new_plan DESC, change_reason DESC) AS rn
    FROM s_history WHERE change_date <= DATE '2024-12-31' AND customer_id IS NOT NULL) WHERE rn = 1
)
SELECT DATE '2024-12-31' AS as_of, count(*) AS paying_customers,
       coalesce(sum(CASE new_plan WHEN 'BASIC' THEN 7.99 WHEN 'STANDARD' THEN 13.99 WHEN 'PREMIUM' THEN 17.99 END), 0)::DECIMAL(20,2) AS mrr
FROM latest
WHERE new_plan IN ('BASIC', 'STANDARD', 'PREMIUM') AND coalesce(change_reason, '') <> 'CANCEL'
  AND customer_id IN (SELECT customer_id FROM s_customers WHERE is_active = 1)""")

PLAN_AS_OF_SESSIONS_SQL = with_silver("""
, p AS (SELECT log_id, session_id, customer_id, CAST(event_timestamp AS DATE) AS play_date FROM s_logs
        WHERE event_type = 'PLAY' AND session_id IS NOT NULL AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT p.log_id, p.session_id, p.customer_id, p.play_date, w.record_id, w.new_plan AS plan_name
FROM p LEFT JOIN LATERAL (
  SELECT record_id, new_plan FROM s_history h
  WHERE h.customer_id = p.customer_id AND h.change_date <= p.play_date
  ORDER BY h.change_date DESC, h.record_id DESC, h.new_plan DESC, h.change_reason DESC LIMIT 1) w ON TRUE""")

LATEST_PLAN_PER_CUSTOMER_SQL = with_silver("""
SELECT customer_id, record_id, new_plan AS plan_name, change_reason, change_date, payment_status FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_date DESC, record_id DESC, new_plan DESC,
                                                    change_reason DESC, payment_status DESC) AS rn
  FROM s_history WHERE change_date <= DATE '2024-12-31' AND customer_id IS NOT NULL) WHERE rn = 1""")

PLAN_TRANSITION_MATRIX_SQL = with_silver("""
, f AS (SELECT h.* FROM s_history h JOIN s_customers c ON c.customer_id = h.customer_id WHERE h.new_plan IS NOT NULL)
SELECT coalesce(old_plan, 'NONE') AS old_plan, new_plan, coalesce(change_reason, 'NONE') AS change_reason,
       count(*) AS changes, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE payment_status = 'FAILED') AS failed
FROM f GROUP BY ALL""")

REVENUE_BY_MONTH_SQL = with_silver("""
, f AS (SELECT h.* FROM s_history h JOIN s_customers c ON c.customer_id = h.customer_id
        WHERE h.new_plan IS NOT NULL AND h.change_date IS NOT NULL)
SELECT date_trunc('month', change_date)::DATE AS month, new_plan AS plan_name, count(*) AS changes,
       coalesce(sum(amount_charged) FILTER (WHERE coalesce(payment_status, '') <> 'FAILED'), 0)::DECIMAL(20,2) AS charged,
       coalesce(sum(amount_charged) FILTER (WHERE payment_status = 'FAILED'), 0)::DECIMAL(20,2) AS failed_amount,
       count(*) FILTER (WHERE payment_status = 'FAILED') AS failed_changes
FROM f GROUP BY ALL""")

PAUSED_SESSIONS_SQL = with_silver("""
SELECT session_id, count(*) AS pauses, 1 AS had_pause FROM s_logs
WHERE event_type = 'PAUSE' AND session_id IS NOT NULL GROUP BY session_id""")

TEST_ACCOUNTS_SQL = """
WITH t AS (
  SELECT customer_id, email,
         coalesce(regexp_matches(lower(trim(customer_id)), '^test($|[^\\p{L}])'), false) AS by_id,
         coalesce(regexp_matches(lower(split_part(trim(email), '@', 1)), '^test($|[^\\p{L}])'), false) AS by_email
  FROM crm_customers)
SELECT customer_id, email, count(*) AS rows,
       CASE WHEN bool_or(by_id) AND bool_or(by_email) THEN 'both' WHEN bool_or(by_id) THEN 'id' ELSE 'email' END AS matched_on
FROM t WHERE by_id OR by_email GROUP BY customer_id, email"""

APPROX_TOP_TITLES_SQL = """
WITH c AS (SELECT upper(nullif(trim(content_id), '')) AS content_id FROM erp_viewing_logs),
n AS (SELECT content_id, count(*) AS approx_events FROM c WHERE content_id IS NOT NULL GROUP BY content_id)
SELECT * FROM n WHERE approx_events > 0.01 * (SELECT sum(approx_events) FROM n)"""

REPEATED_ID_REPORT_SQL = with_silver("""
, ids AS (
  SELECT 'crm_customers' AS table_name, customer_id AS id, to_json(s_customers)::VARCHAR AS body FROM s_customers
  UNION ALL SELECT 'erp_content_catalog', content_id, to_json(s_catalog)::VARCHAR FROM s_catalog
  UNION ALL SELECT 'crm_subscription_history', record_id, to_json(s_history)::VARCHAR FROM s_history
  UNION ALL SELECT 'erp_viewing_logs', log_id, to_json(s_logs)::VARCHAR FROM s_logs
)
SELECT table_name, id, count(*) AS rows, CASE WHEN count(DISTINCT body) = 1 THEN 1 ELSE 0 END AS identical
FROM ids WHERE id IS NOT NULL GROUP BY table_name, id HAVING count(*) > 1""")

# Month bounds of the data period for the point-in-time revenue reports.
_PERIOD_MONTHS = """,
period AS (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
ranked AS (
  SELECT p.month, h.customer_id, h.new_plan, h.change_reason,
         row_number() OVER (PARTITION BY p.month, h.customer_id
                            ORDER BY h.change_date DESC, h.record_id DESC, h.new_plan DESC, h.change_reason DESC) AS rn
  FROM period p JOIN s_history h ON h.change_date <= last_day(p.month) AND h.customer_id IS NOT NULL
),
paid_month AS (
  SELECT month, customer_id, new_plan FROM ranked
  WHERE rn = 1 AND new_plan IN ('BASIC', 'STANDARD', 'PREMIUM') AND coalesce(change_reason, '') <> 'CANCEL'
)"""

MRR_BY_MONTH_SQL = with_silver(_PERIOD_MONTHS + """
SELECT month, new_plan AS plan_name, count(*) AS paying_customers,
       sum(CASE new_plan WHEN 'BASIC' THEN 7.99 WHEN 'STANDARD' THEN 13.99 ELSE 17.99 END)::DECIMAL(20,2) AS mrr
FROM paid_month WHERE customer_id IN (SELECT customer_id FROM s_customers WHERE is_active = 1)
GROUP BY month, new_plan""")

CUSTOMER_REVENUE_HISTORY_SQL = with_silver(_PERIOD_MONTHS + """
SELECT h.customer_id, min(h.change_date) AS first_change, max(h.change_date) AS last_change, count(*) AS changes,
       coalesce(sum(h.amount_charged) FILTER (WHERE coalesce(h.payment_status, '') <> 'FAILED'), 0)::DECIMAL(20,2) AS charged,
       coalesce((SELECT count(*) FROM paid_month pm WHERE pm.customer_id = h.customer_id), 0)::INTEGER AS paying_months
FROM s_history h WHERE h.customer_id IS NOT NULL GROUP BY h.customer_id""")

RATING_SUMMARY_BY_CONTENT_SQL = with_silver("""
, r AS (SELECT DISTINCT * FROM s_logs WHERE event_type = 'RATE' AND rating_given BETWEEN 1 AND 5)
SELECT content_id, count(*) AS ratings, avg(rating_given::DOUBLE) AS avg_rating,
       count(*) FILTER (WHERE rating_given = 1) AS r1, count(*) FILTER (WHERE rating_given = 2) AS r2,
       count(*) FILTER (WHERE rating_given = 3) AS r3, count(*) FILTER (WHERE rating_given = 4) AS r4,
       count(*) FILTER (WHERE rating_given = 5) AS r5, count(DISTINCT customer_id) AS raters
FROM r GROUP BY content_id""")

CUSTOMER_PLAN_INTERVALS_SQL = with_silver("""
, c AS (SELECT DISTINCT customer_id, record_id, new_plan, change_reason, change_date FROM s_history
        WHERE customer_id IS NOT NULL AND change_date IS NOT NULL),
w AS (
  SELECT customer_id, change_date, record_id, new_plan, change_reason FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, change_date ORDER BY record_id DESC NULLS LAST,
                                 new_plan DESC NULLS LAST, change_reason DESC NULLS LAST) AS rn FROM c) WHERE rn = 1
)
SELECT c.customer_id, c.record_id, c.new_plan AS plan_name, c.change_reason, c.change_date AS valid_from,
       CASE WHEN c.record_id IS NOT DISTINCT FROM w.record_id AND c.new_plan IS NOT DISTINCT FROM w.new_plan
                 AND c.change_reason IS NOT DISTINCT FROM w.change_reason
            THEN (SELECT min(x.change_date) FROM c x WHERE x.customer_id = c.customer_id AND x.change_date > c.change_date)
            ELSE c.change_date END AS valid_to
FROM c JOIN w ON w.customer_id = c.customer_id AND w.change_date = c.change_date""")

STREAM_HOURLY_VIEWING_SQL = with_silver("""
SELECT date_trunc('hour', event_timestamp) AS hour_start, event_type, count(*) AS events,
       count(DISTINCT session_id) AS sessions, count(DISTINCT customer_id) AS customers
FROM s_logs WHERE event_timestamp IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2""")

ACCOUNT_PLAN_MISMATCHES_SQL = with_silver("""
, prices(plan, price) AS (VALUES ('FREE', 0.00), ('BASIC', 7.99), ('STANDARD', 13.99), ('PREMIUM', 17.99)),
latest AS (
  SELECT customer_id, new_plan AS history_plan FROM s_history WHERE change_date <= DATE '2024-12-31' AND customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_date DESC, record_id DESC, new_plan DESC NULLS LAST) = 1),
compared AS (
  SELECT DISTINCT c.customer_id, c.plan_name AS account_plan, c.monthly_price AS account_price, history_plan,
         price::DECIMAL(10,2) AS history_price
  FROM s_customers c LEFT JOIN latest USING (customer_id) LEFT JOIN prices ON plan = history_plan WHERE c.customer_id IS NOT NULL)
SELECT *, (account_plan IS DISTINCT FROM history_plan)::INTEGER AS plan_differs,
       (account_price IS DISTINCT FROM history_price)::INTEGER AS price_differs
FROM compared WHERE account_plan IS DISTINCT FROM history_plan OR account_price IS DISTINCT FROM history_price""")

# One row for each second at which something plays would be long; starts of streams and dates are enough for the peak.
PEAK_CONCURRENT_STREAMS_SQL = with_silver("""
, streams AS (
  SELECT session_id, min(event_timestamp) FILTER (WHERE event_type = 'PLAY') AS started,
         max(duration_seconds) FILTER (WHERE event_type = 'STOP') AS seconds
  FROM s_logs WHERE session_id IS NOT NULL GROUP BY session_id),
spans AS (SELECT session_id, started, started + to_seconds(seconds) AS ended FROM streams WHERE started IS NOT NULL AND seconds > 0),
days AS (
  SELECT s.*, unnest(generate_series(started::DATE, (ended - INTERVAL 1 SECOND)::DATE, INTERVAL 1 DAY))::DATE AS date FROM spans s),
moments AS (SELECT DISTINCT date, greatest(started, date::TIMESTAMP) AS moment FROM days),
counted AS (
  SELECT m.date, m.moment, count(*) AS playing FROM moments m JOIN days d ON d.date = m.date AND d.started <= m.moment AND d.ended > m.moment
  GROUP BY ALL)
SELECT date, (SELECT count(*) FROM days d WHERE d.date = c.date) AS streams, max(playing) AS peak,
       arg_min(moment, (-playing, moment)) AS peak_at
FROM counted c GROUP BY date""")
