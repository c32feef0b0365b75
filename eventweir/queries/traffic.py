"""Traffic volume reports on the event history."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import traffic
from eventweir.queries.sql_parts import HISTORY_CTE
from eventweir.sources.tables import event_history


def event_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and sessions by date, event type and platform, with all subtotals."""
    return traffic.event_cube(event_history(spark, data_dir))


EVENT_CUBE_SQL = """
SELECT grouping(event_date, event_name, platform)::INTEGER AS level, event_date, event_name,
       platform, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, session_id)) AS sessions
FROM event_history GROUP BY CUBE (event_date, event_name, platform) HAVING count(*) > 0"""


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's event count with the same hour's median over the previous 7 days."""
    return traffic.hourly_volume_anomalies(event_history(spark, data_dir))


VOLUME_ANOMALIES_SQL = f"""
WITH {HISTORY_CTE},
hours AS (
    SELECT hour_start, count(event_id) AS events
    FROM (SELECT unnest(generate_series(date_trunc('hour', min(event_ts)), max(event_ts),
                                        INTERVAL 1 HOUR)) AS hour_start FROM history)
    LEFT JOIN history ON date_trunc('hour', event_ts) = hour_start GROUP BY hour_start)
SELECT hour_start, events,
       CASE WHEN count(*) OVER past = 7 THEN (median(events) OVER past)::BIGINT END AS baseline,
       CASE WHEN baseline IS NULL OR baseline < 5 THEN 'unknown'
            WHEN events < baseline / 4 THEN 'drop'
            WHEN events > baseline * 4 THEN 'surge' ELSE 'normal' END AS status
FROM hours
WINDOW past AS (PARTITION BY hour(hour_start) ORDER BY hour_start
                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""


def automated_traffic_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who sent at least 30 events within one minute."""
    return traffic.automated_traffic_users(event_history(spark, data_dir))


AUTOMATED_USERS_SQL = f"""
WITH {HISTORY_CTE}
SELECT user_id, max(pace) AS peak_events, first(event_ts ORDER BY pace DESC, event_ts) AS peak_at,
       count(*) FILTER (pace >= 30) AS fast_events, count(*) AS events
FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY event_ts
                               RANGE INTERVAL 59 SECOND PRECEDING) AS pace FROM history)
GROUP BY user_id HAVING max(pace) >= 30"""
