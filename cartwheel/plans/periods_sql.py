"""Expected results of the period-based jobs, stated as SQL (DuckDB dialect).

Each constant states what one job returns as plain SQL over the raw tables,
written independently of the Spark code: a row-number window picks current
versions, days are parsed by splitting the text, and neighbours come from one
plain ``lag``/``lead`` window per user. Tests run the job and the constant on
the same small tables and compare the rows.
"""

from __future__ import annotations

_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def _day(col: str) -> str:
    month = f"list_position({_MONTHS}, lower(split_part({col}, '-', 2)))"
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') AND {month} IS NOT NULL "
        f"THEN TRY_CAST(printf('20%s-%02d-%02d', split_part({col}, '-', 3), {month}, "
        f"CAST(split_part({col}, '-', 1) AS INTEGER)) AS DATE) END"
    )


# Current versions with their days parsed, then valid periods, neighbours,
# start/end classification and the event log.
PERIOD_CTES = f"""
WITH cur AS (
  SELECT period_id, user_id, from_date, to_date, plan, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY updated_at DESC) AS rn FROM plan_periods)
  WHERE rn = 1
),
days AS (
  SELECT *, {_day('from_date')} AS f, {_day('to_date')} AS t FROM cur
),
periods AS (
  SELECT period_id, user_id, f AS from_date, t AS to_date, plan
  FROM days WHERE f IS NOT NULL AND (to_date IS NULL OR t IS NOT NULL)
),
ranked AS (
  SELECT *, CASE plan WHEN 'Mobile' THEN 1 WHEN 'Basic' THEN 2 WHEN 'Standard' THEN 3 WHEN 'Premium' THEN 4 END AS plan_rank
  FROM periods
),
nb AS (
  SELECT *,
    lag(period_id) OVER w AS prev_period_id,
    lag(to_date) OVER w AS prev_to_date,
    lag(plan_rank) OVER w AS prev_rank,
    lag(plan) OVER w AS prev_plan,
    lead(from_date) OVER w AS next_from_date,
    row_number() OVER w AS seq
  FROM ranked
  WINDOW w AS (PARTITION BY user_id ORDER BY from_date, period_id)
),
cls AS (
  SELECT *,
    CASE WHEN prev_to_date IS NULL OR prev_to_date < from_date THEN 'Subscribed'
         WHEN plan_rank > prev_rank THEN 'Upgraded'
         WHEN plan_rank < prev_rank THEN 'Downgraded' END AS start_action,
    (to_date IS NOT NULL AND (next_from_date IS NULL OR next_from_date > to_date)) AS cancelled
  FROM nb
),
events AS (
  SELECT user_id, period_id, from_date AS action_date, start_action AS action, seq, 0 AS kind FROM cls
  UNION ALL
  SELECT user_id, period_id, to_date AS action_date, 'Cancelled' AS action, seq, 1 AS kind FROM cls WHERE cancelled
),
months AS (
  SELECT CAST(m AS DATE) AS month FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS r(m)
)
"""

CURRENT_PERIODS_SQL = PERIOD_CTES + "SELECT period_id, user_id, from_date, to_date, plan, updated_at FROM cur"

PERIOD_DATE_PARSE_SQL = PERIOD_CTES + "SELECT period_id, user_id, from_date, to_date, plan FROM periods"

PERIOD_QUARANTINE_SQL = (
    PERIOD_CTES
    + "SELECT period_id, user_id, from_date, to_date FROM days WHERE f IS NULL OR (to_date IS NOT NULL AND t IS NULL)"
)

PLAN_RANKS_SQL = PERIOD_CTES + "SELECT period_id, plan, plan_rank FROM ranked"

PERIOD_NEIGHBORS_SQL = (
    PERIOD_CTES
    + "SELECT period_id, user_id, from_date, to_date, plan_rank, prev_to_date, prev_rank, next_from_date FROM nb"
)

LIFECYCLE_START_EVENTS_SQL = (
    PERIOD_CTES + "SELECT user_id, period_id, action_date, action FROM events WHERE kind = 0"
)

LIFECYCLE_END_EVENTS_SQL = PERIOD_CTES + "SELECT user_id, period_id, action_date, action FROM events WHERE kind = 1"

LIFECYCLE_EVENTS_SQL = PERIOD_CTES + "SELECT user_id, period_id, action_date, action FROM events"

PLANS_AS_OF_SQL = (
    PERIOD_CTES
    + "SELECT user_id, period_id, plan, from_date, to_date FROM periods "
    + "WHERE from_date <= DATE '2024-06-30' AND (to_date IS NULL OR to_date >= DATE '2024-06-30')"
)

DAYS_TO_UPGRADE_SQL = (
    PERIOD_CTES
    + """
SELECT u.user_id, u.period_id, s.from_date AS subscribed_on, u.from_date AS upgraded_on,
       CAST(u.from_date - s.from_date AS INTEGER) AS days
FROM cls u
JOIN cls s ON s.user_id = u.user_id AND s.start_action = 'Subscribed' AND s.seq < u.seq
WHERE u.start_action = 'Upgraded'
  AND NOT EXISTS (SELECT 1 FROM cls s2 WHERE s2.user_id = u.user_id AND s2.start_action = 'Subscribed'
                  AND s2.seq > s.seq AND s2.seq < u.seq)
"""
)

SUBSCRIPTION_SPELLS_SQL = (
    PERIOD_CTES
    + """
, spelled AS (
  SELECT *, sum(CASE WHEN start_action = 'Subscribed' THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS spell_no
  FROM cls
)
SELECT user_id,
       arg_min(period_id, seq) AS first_period_id,
       arg_min(from_date, seq) AS started_on,
       CAST(count(*) AS INTEGER) AS periods,
       CAST(count(*) FILTER (WHERE start_action = 'Upgraded') AS INTEGER) AS upgrades,
       CAST(count(*) FILTER (WHERE start_action = 'Downgraded') AS INTEGER) AS downgrades,
       arg_max(plan, seq) AS last_plan,
       arg_max_null(CASE WHEN cancelled THEN to_date END, seq) AS ended_on
FROM spelled GROUP BY user_id, spell_no
"""
)

PLAN_TRANSITION_MATRIX_SQL = (
    PERIOD_CTES
    + """
SELECT prev_plan AS from_plan, plan AS to_plan, count(*) AS transitions
FROM cls WHERE start_action IS DISTINCT FROM 'Subscribed'
GROUP BY prev_plan, plan
"""
)

MONTHLY_LIFECYCLE_COUNTS_SQL = (
    PERIOD_CTES
    + """
SELECT CAST(date_trunc('month', action_date) AS DATE) AS month, action, count(*) AS events
FROM events GROUP BY 1, 2
"""
)

ACTIVE_SUBSCRIBERS_BY_MONTH_SQL = (
    PERIOD_CTES
    + """
SELECT month, plan, count(DISTINCT user_id) AS subscribers
FROM months JOIN periods ON from_date <= month AND (to_date IS NULL OR to_date >= month)
GROUP BY month, plan
"""
)

MONTHLY_PLAN_REVENUE_SQL = (
    PERIOD_CTES
    + """
SELECT m.month,
       count(c.monthly_fee) AS active_periods,
       CAST(coalesce(sum(CAST(c.monthly_fee AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue
FROM months m
LEFT JOIN periods p ON p.from_date <= m.month AND (p.to_date IS NULL OR p.to_date >= m.month)
LEFT JOIN plan_catalog c ON c.plan = p.plan
GROUP BY m.month
"""
)

OVERLAPPING_PERIODS_SQL = (
    PERIOD_CTES
    + """
SELECT user_id, period_id, from_date, prev_period_id, prev_to_date,
       (prev_to_date IS NULL OR (to_date IS NOT NULL AND prev_to_date >= to_date)) AS nested
FROM nb WHERE seq > 1 AND (prev_to_date IS NULL OR prev_to_date > from_date)
"""
)

WINBACKS_BY_MONTH_SQL = (
    PERIOD_CTES
    + """
SELECT CAST(date_trunc('month', from_date) AS DATE) AS month, count(*) AS winbacks, count(DISTINCT user_id) AS users
FROM cls WHERE start_action = 'Subscribed' AND seq > 1
GROUP BY 1
"""
)

USER_LATEST_STATUS_SQL = (
    PERIOD_CTES
    + """
SELECT user_id,
       arg_max_null(action, (action_date, seq, kind)) AS last_action,
       max(action_date) AS last_action_date,
       arg_max_null(action, (action_date, seq, kind)) IS DISTINCT FROM 'Cancelled' AS active
FROM events GROUP BY user_id
"""
)

MONTHLY_CHURN_RATE_SQL = (
    PERIOD_CTES
    + """
, act AS (
  SELECT month, count(DISTINCT user_id) AS subscribers
  FROM months JOIN periods ON from_date <= month AND (to_date IS NULL OR to_date >= month)
  GROUP BY month
),
can AS (
  SELECT CAST(date_trunc('month', action_date) AS DATE) AS month, count(*) AS cancellations
  FROM events WHERE kind = 1 GROUP BY 1
)
SELECT m.month, coalesce(a.subscribers, 0) AS subscribers, coalesce(c.cancellations, 0) AS cancellations,
       CASE WHEN coalesce(a.subscribers, 0) > 0 THEN coalesce(c.cancellations, 0) / a.subscribers END AS churn_rate
FROM months m LEFT JOIN act a ON a.month = m.month LEFT JOIN can c ON c.month = m.month
"""
)

SUBSCRIBER_RETENTION_COHORTS_SQL = (
    PERIOD_CTES
    + """
, cohorts AS (SELECT user_id, date_trunc('month', min(from_date))::DATE AS cohort FROM periods GROUP BY user_id),
active AS (SELECT DISTINCT user_id, month FROM periods JOIN months ON from_date <= month AND (to_date IS NULL OR to_date >= month))
SELECT cohort, m.month, count(*) AS subscribers, count(a.user_id) AS retained, count(a.user_id) / count(*) AS retention
FROM cohorts c JOIN months m ON m.month > c.cohort LEFT JOIN active a ON a.user_id = c.user_id AND a.month = m.month
WHERE cohort >= DATE '2022-01-01'
GROUP BY cohort, m.month
"""
)

TIME_TO_CANCELLATION_SQL = (
    PERIOD_CTES
    + """
, spelled AS (
  SELECT *, sum(CASE WHEN start_action = 'Subscribed' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS spell_no
  FROM cls
),
spells AS (
  SELECT arg_min(plan, seq) AS plan, arg_min(from_date, seq) AS started_on, arg_max_null(CASE WHEN cancelled THEN to_date END, seq) AS ended_on,
         (SELECT max(updated_at)::TIMESTAMP::DATE FROM plan_periods) AS seen
  FROM spelled GROUP BY user_id, spell_no
),
lasted AS (
  SELECT plan, coalesce(ended_on <= seen, false) AS ended, CASE WHEN ended_on <= seen THEN ended_on - started_on ELSE seen - started_on END AS days FROM spells
),
counts AS (
  SELECT e.plan, e.days, (SELECT count(*) FROM lasted l WHERE l.plan = e.plan AND l.days >= e.days) AS at_risk, count(*) AS cancelled
  FROM lasted e WHERE ended AND days >= 0 GROUP BY e.plan, e.days
)
SELECT plan, CAST(days AS INTEGER) AS days, at_risk, cancelled,
       product(1 - cancelled / at_risk) OVER (PARTITION BY plan ORDER BY days ROWS UNBOUNDED PRECEDING) AS survival
FROM counts
"""
)
