"""Revenue and purchase attribution reports on the event history."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import attribution, revenue
from eventweir.queries.sql_parts import HISTORY_CTE, dates_between, truncate_to_week
from eventweir.sources.tables import event_history


def purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, buyers and revenue by date, plan and currency."""
    return revenue.purchase_revenue(event_history(spark, data_dir))


REVENUE_SQL = f"""
WITH {HISTORY_CTE}
SELECT event_date, plan, currency, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       sum(amount)::DECIMAL(22, 2) AS total_amount
FROM typed WHERE event_name = 'purchase' GROUP BY ALL"""


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute USD revenue and lifetime value for each weekly cohort by cohort age."""
    return revenue.cohort_lifetime_value(event_history(spark, data_dir))


LIFETIME_VALUE_SQL = f"""
WITH {HISTORY_CTE},
spending AS (
    SELECT user_id, {truncate_to_week("event_date")} AS spent_in,
           min({truncate_to_week("event_date")}) OVER (PARTITION BY user_id) AS cohort_week,
           max(event_date) OVER () AS last_date,
           CASE WHEN event_name = 'purchase' AND currency = 'USD' THEN amount END AS dollars
    FROM typed),
weeks AS (
    SELECT cohort_week, {dates_between("cohort_week", "last_date", 7)} AS week_start
    FROM (SELECT DISTINCT cohort_week, last_date FROM spending))
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS week_no,
       count(DISTINCT user_id) AS cohort_users,
       coalesce(sum(dollars) FILTER (spent_in = week_start), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(sum(dollars) FILTER (spent_in <= week_start), 0)::DECIMAL(22, 2)
           AS cumulative_revenue,
       cumulative_revenue::DOUBLE / cohort_users AS value_per_user
FROM weeks JOIN spending USING (cohort_week) GROUP BY cohort_week, week_no"""


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's plan history with validity periods (SCD Type 2)."""
    return revenue.plan_history(event_history(spark, data_dir))


PLAN_HISTORY_SQL = f"""
WITH {HISTORY_CTE},
bought AS (
    SELECT *, lag(plan) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS held
    FROM typed WHERE event_name = 'purchase' AND plan IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (plan IS DISTINCT FROM held)
              OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS period_no
    FROM bought),
periods AS (
    SELECT user_id, period_no::INTEGER AS period_no, plan, lag(plan) OVER turns AS previous_plan,
           min(event_ts) AS valid_from, lead(min(event_ts)) OVER turns AS valid_to,
           count(*) AS purchases
    FROM numbered GROUP BY user_id, period_no, plan
    WINDOW turns AS (PARTITION BY user_id ORDER BY period_no))
SELECT *, (SELECT count(*) FROM history
           WHERE history.user_id = periods.user_id AND event_name = 'feature_use'
             AND event_ts >= valid_from AND coalesce(event_ts < valid_to, true)) AS feature_uses
FROM periods"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's first-touch and last-touch features in a 7-day lookback window."""
    return attribution.purchase_attribution(event_history(spark, data_dir))


ATTRIBUTION_SQL = f"""
WITH {HISTORY_CTE}
SELECT p.event_id, p.user_id, p.event_ts AS purchase_ts, count(t.event_id) AS touches,
       first(t.feature_name ORDER BY t.event_ts, t.event_id) AS first_feature,
       last(t.feature_name ORDER BY t.event_ts, t.event_id) AS last_feature,
       max(t.event_ts) AS last_touch_ts
FROM history AS p LEFT JOIN (SELECT * FROM uses WHERE feature_name <> 'checkout') AS t
  ON t.user_id = p.user_id AND t.event_ts < p.event_ts
 AND t.event_ts >= p.event_ts - INTERVAL 168 HOUR
WHERE p.event_name = 'purchase' GROUP BY p.event_id, p.user_id, p.event_ts"""


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's removal effect: the drop in purchase probability without it."""
    return attribution.markov_attribution(event_history(spark, data_dir))
