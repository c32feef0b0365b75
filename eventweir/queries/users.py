"""User activity, retention and conversion reports on the event history."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import engagement, linking, users
from eventweir.plans import audiences
from eventweir.queries.sql_parts import HISTORY_CTE, dates_between, truncate_to_week
from eventweir.sources.scratch import new_scratch_path
from eventweir.sources.tables import event_history

_SIGNUPS_CTE = f"""
{HISTORY_CTE},
signed_up AS (
    SELECT user_id, event_id, event_ts AS signup_ts, platform, method,
           count(*) OVER (PARTITION BY user_id) - 1 AS repeats
    FROM typed WHERE event_name = 'signup'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) = 1)"""


def first_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest signup and number of repeat signups."""
    return users.first_signups(event_history(spark, data_dir))


FIRST_SIGNUPS_SQL = f"WITH {_SIGNUPS_CTE} SELECT * FROM signed_up"


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts."""
    return users.rolling_active_users(event_history(spark, data_dir))


ACTIVE_USERS_SQL = f"""
SELECT activity_date,
       count(DISTINCT user_id) FILTER (event_date = activity_date) AS dau,
       count(DISTINCT user_id) FILTER (event_date > activity_date - 7) AS wau,
       count(DISTINCT user_id) AS mau, dau / nullif(mau, 0) AS stickiness
FROM (SELECT {dates_between("min(event_date)", "max(event_date)")} AS activity_date
      FROM event_history)
LEFT JOIN event_history ON event_date <= activity_date AND event_date > activity_date - 28
GROUP BY activity_date"""


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly signup cohort by weeks since signup."""
    return users.signup_cohort_retention(event_history(spark, data_dir))


RETENTION_SQL = f"""
WITH {_SIGNUPS_CTE},
members AS (
    SELECT *, {dates_between("cohort_week", "last_date", 7)} AS week_start
    FROM (SELECT user_id, {truncate_to_week("signup_ts")} AS cohort_week,
                 (SELECT max(event_date) FROM history) AS last_date FROM signed_up)),
active AS (
    SELECT DISTINCT user_id, {truncate_to_week("event_date")} AS week_start, true AS is_active
    FROM history WHERE event_name <> 'signup')
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS week_no,
       count(*) AS cohort_users, count(is_active) AS retained_users,
       retained_users / cohort_users AS retention
FROM members LEFT JOIN active USING (user_id, week_start) GROUP BY cohort_week, week_no"""


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, resurrected and churned users per week."""
    return users.weekly_growth_accounting(event_history(spark, data_dir))


GROWTH_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, {truncate_to_week("event_date")} AS seen FROM event_history),
states AS (
    SELECT week_start, bool_or(seen = week_start) AS here, bool_or(seen = week_start - 7) AS lately,
           bool_or(seen < week_start) AS ever
    FROM (SELECT {dates_between("min(seen)", "max(seen)", 7)} AS week_start FROM active)
    JOIN active ON seen <= week_start GROUP BY week_start, user_id)
SELECT week_start, count(*) FILTER (here) AS active_users,
       count(*) FILTER (here AND NOT ever) AS new_users,
       count(*) FILTER (here AND lately) AS retained_users,
       count(*) FILTER (here AND ever AND NOT lately) AS resurrected_users,
       count(*) FILTER (lately AND NOT here) AS churned_users
FROM states GROUP BY week_start"""


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's active days, streaks and longest inactivity gap."""
    return users.activity_streaks(event_history(spark, data_dir))


STREAKS_SQL = """
WITH days AS (
    SELECT *,
           event_date - lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date) - 1 AS away
    FROM (SELECT DISTINCT user_id, event_date FROM event_history)),
runs AS (
    SELECT user_id, count(*) AS size, min(event_date) AS since, max(away) AS away,
           max(event_date) = (SELECT max(event_date) FROM days) AS is_current
    FROM (SELECT *, count(*) FILTER (away > 0)
                    OVER (PARTITION BY user_id ORDER BY event_date) AS run
          FROM days)
    GROUP BY user_id, run)
SELECT user_id, sum(size)::INTEGER AS active_days, max(size)::INTEGER AS longest_streak,
       first(since ORDER BY size DESC, since) AS longest_start,
       coalesce(max(size) FILTER (is_current), 0)::INTEGER AS current_streak,
       coalesce(max(away), 0)::INTEGER AS longest_absence
FROM runs GROUP BY user_id"""


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 24-hour activation and 7-day purchase conversion per signup method and platform."""
    return users.signup_conversion(event_history(spark, data_dir))


CONVERSION_SQL = f"""
WITH {_SIGNUPS_CTE},
waits AS (
    SELECT method, s.platform,
           min(epoch(event_ts - signup_ts)) FILTER (event_name = 'feature_use') AS to_use,
           min(epoch(event_ts - signup_ts)) FILTER (event_name = 'purchase') AS to_buy
    FROM signed_up AS s JOIN history USING (user_id)
    WHERE event_ts BETWEEN signup_ts AND signup_ts + INTERVAL 168 HOUR
      AND signup_ts + INTERVAL 168 HOUR <= (SELECT max(event_ts) FROM history)
    GROUP BY user_id, method, s.platform)
SELECT method, platform, count(*) AS signups, count(*) FILTER (to_use <= 86400) AS activated_users,
       count(to_buy) AS buyers, buyers / signups AS conversion_rate,
       median(to_buy) AS median_seconds
FROM waits GROUP BY method, platform"""


def sample_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for a deterministic 10% sample of users."""
    return users.sample_user_events(event_history(spark, data_dir))


def link_users_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components linked by shared session IDs."""
    return linking.link_users_by_session(event_history(spark, data_dir))


LINKED_USERS_SQL = """
WITH RECURSIVE
visits AS (SELECT DISTINCT session_id, user_id FROM event_history WHERE session_id <> 'undefined'),
links AS (
    SELECT DISTINCT a.user_id AS reached, b.user_id AS neighbour
    FROM visits AS a JOIN visits AS b USING (session_id)),
reach AS (
    SELECT user_id, user_id AS reached FROM event_history
    UNION
    SELECT user_id, neighbour FROM reach JOIN links USING (reached))
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id"""


def daily_user_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily activity snapshots for recently active users and return the snapshot table."""
    path = new_scratch_path(spark, "snapshots")
    return audiences.store_user_snapshots(event_history(spark, data_dir), path)


USER_SNAPSHOTS_SQL = f"""
WITH {HISTORY_CTE},
wanted AS (
    SELECT DISTINCT user_id, event_date + unnest(range(28))::INT AS snapshot_date
    FROM (SELECT DISTINCT user_id, event_date FROM history)),
past AS (
    SELECT *, snapshot_date - event_date AS age FROM wanted JOIN typed USING (user_id)
    WHERE age >= 0 AND snapshot_date <= (SELECT max(event_date) FROM history))
SELECT user_id, snapshot_date, count(*) FILTER (age < 7) AS events_7d,
       count(*) FILTER (age < 28) AS events_28d,
       (count(DISTINCT age) FILTER (age < 28))::INT AS active_days_28d,
       count(DISTINCT session_id) FILTER (age < 28 AND event_name <> 'signup') AS sessions_28d,
       count(DISTINCT feature_name) FILTER (age < 28 AND event_name = 'feature_use')
           AS features_28d,
       count(*) FILTER (event_name = 'purchase') AS purchases_to_date,
       max(age)::INT AS tenure_days, min(age)::INT AS idle_days
FROM past GROUP BY ALL"""


def feature_retention_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention odds ratios for first-week feature adoption, stratified by active days."""
    return engagement.feature_retention_drivers(event_history(spark, data_dir))


RETENTION_DRIVERS_SQL = f"""
WITH {_SIGNUPS_CTE},
aged AS (
    SELECT typed.*, event_date - signup_ts::DATE AS age FROM typed JOIN signed_up USING (user_id)
    WHERE signup_ts::DATE + 27 <= (SELECT max(event_date) FROM history)),
counted AS (
    SELECT user_id, count(DISTINCT age) FILTER (age BETWEEN 0 AND 6) AS stratum,
           bool_or(age BETWEEN 14 AND 27 AND event_name <> 'signup') AS stays,
           coalesce(list(feature_name) FILTER (age BETWEEN 0 AND 6 AND event_name = 'feature_use'
                                               AND feature_name IS NOT NULL), []) AS tried
    FROM aged GROUP BY user_id),
cells AS (
    SELECT feature_name, count(*) AS n,
           count(*) FILTER (adopts AND stays) AS a, count(*) FILTER (adopts AND NOT stays) AS b,
           count(*) FILTER (NOT adopts AND stays) AS c, n - a - b - c AS d
    FROM (SELECT *, list_contains(tried, feature_name) AS adopts
          FROM counted, (SELECT DISTINCT unnest(tried) AS feature_name FROM counted))
    GROUP BY feature_name, stratum)
SELECT feature_name, sum(a + b)::BIGINT AS adopters, sum(a)::BIGINT AS retained_adopters,
       sum(c + d)::BIGINT AS others, sum(c)::BIGINT AS retained_others,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM cells GROUP BY ALL"""
