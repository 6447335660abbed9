"""Expected results of the plan change log jobs, stated as SQL (DuckDB dialect)."""

from __future__ import annotations

# Unique changes, the plan before each, and the changes that alter the plan.
CHANGE_CTES = """
WITH c AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY recorded_at) AS rn FROM plan_changes)
  WHERE rn = 1
),
seq AS (
  SELECT *, lag(plan) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS prev_plan FROM c
),
kept AS (SELECT * FROM seq WHERE plan IS DISTINCT FROM prev_plan)
"""

PERIODS_FROM_CHANGES_SQL = (
    CHANGE_CTES
    + """
SELECT user_id, change_id, plan, from_ts, to_ts FROM (
  SELECT user_id, change_id, plan, changed_at AS from_ts,
         lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS to_ts
  FROM kept
) WHERE plan IS NOT NULL
"""
)

LIFECYCLE_EVENTS_FROM_CHANGES_SQL = (
    CHANGE_CTES
    + """
SELECT user_id, change_id, changed_at AS action_at, plan,
  CASE WHEN plan IS NULL THEN 'Cancelled'
       WHEN prev_plan IS NULL THEN 'Subscribed'
       WHEN r > pr THEN 'Upgraded'
       WHEN r < pr THEN 'Downgraded' END AS action
FROM (
  SELECT *,
    CASE plan WHEN 'Mobile' THEN 1 WHEN 'Basic' THEN 2 WHEN 'Standard' THEN 3 WHEN 'Premium' THEN 4 END AS r,
    CASE prev_plan WHEN 'Mobile' THEN 1 WHEN 'Basic' THEN 2 WHEN 'Standard' THEN 3 WHEN 'Premium' THEN 4 END AS pr
  FROM kept
)
"""
)

# Every month's view of the log is worked out on its own.
RESTATED_EVENT_COUNTS_SQL = """
WITH months AS (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
c AS (SELECT DISTINCT * FROM plan_changes),
views AS (
  SELECT month, 'reported' AS view, c.* FROM months JOIN c ON recorded_at < month + INTERVAL 1 MONTH
  UNION ALL SELECT month, 'restated', c.* FROM months CROSS JOIN c
),
seq AS (
  SELECT *, lag(plan) OVER (PARTITION BY month, view, user_id ORDER BY changed_at, change_id) AS prev_plan FROM views
),
ranked AS (
  SELECT *,
    CASE plan WHEN 'Mobile' THEN 1 WHEN 'Basic' THEN 2 WHEN 'Standard' THEN 3 WHEN 'Premium' THEN 4 END AS r,
    CASE prev_plan WHEN 'Mobile' THEN 1 WHEN 'Basic' THEN 2 WHEN 'Standard' THEN 3 WHEN 'Premium' THEN 4 END AS pr
  FROM seq WHERE plan IS DISTINCT FROM prev_plan AND date_trunc('month', changed_at) = month
),
events AS (
  SELECT month, view, CASE WHEN plan IS NULL THEN 'Cancelled' WHEN prev_plan IS NULL THEN 'Subscribed'
                           WHEN r > pr THEN 'Upgraded' WHEN r < pr THEN 'Downgraded' END AS action
  FROM ranked
)
SELECT m.month, a.action, count(*) FILTER (WHERE view = 'reported') AS reported, count(*) FILTER (WHERE view = 'restated') AS restated
FROM months m CROSS JOIN (SELECT unnest(['Subscribed', 'Upgraded', 'Downgraded', 'Cancelled']) AS action) a
LEFT JOIN events e ON e.month = m.month AND e.action = a.action
GROUP BY m.month, a.action
"""

SUBSCRIBER_BILLS_SQL = (
    CHANGE_CTES
    + """
, periods AS (
  SELECT user_id, plan, changed_at AS from_ts, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS to_ts FROM kept
),
months AS (SELECT unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month),
spent AS (
  SELECT user_id, month, plan,
         epoch_us(least(coalesce(to_ts::TIMESTAMP, month + INTERVAL 1 MONTH), month + INTERVAL 1 MONTH)) - epoch_us(greatest(from_ts::TIMESTAMP, month)) AS us
  FROM periods JOIN months ON from_ts::TIMESTAMP < month + INTERVAL 1 MONTH AND (to_ts IS NULL OR to_ts::TIMESTAMP > month)
  WHERE plan IS NOT NULL
)
SELECT user_id, month::DATE AS month, plan, sum(us) / any_value(epoch_us(month + INTERVAL 1 MONTH) - epoch_us(month)) AS share,
       any_value(monthly_fee) * sum(us) / any_value(epoch_us(month + INTERVAL 1 MONTH) - epoch_us(month)) AS amount
FROM spent JOIN plan_catalog USING (plan) WHERE us > 0 AND monthly_fee IS NOT NULL GROUP BY user_id, month, plan
"""
)
