"""Session reports on the event history."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import journeys, sessions
from eventweir.queries.sql_parts import HISTORY_CTE
from eventweir.sources.tables import event_history

_SESSIONS_CTE = f"""
{HISTORY_CTE},
steps AS (
    SELECT *, coalesce(CASE WHEN event_name = 'feature_use' THEN 'feature:' || feature_name END,
                       event_name) AS step
    FROM typed WHERE event_name <> 'signup'),
spans AS (
    SELECT user_id, session_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
           first(platform ORDER BY event_ts, event_id) AS platform, count(*) AS events,
           count(*) FILTER (event_name = 'feature_use') AS feature_uses,
           count(*) FILTER (event_name = 'purchase') AS purchases,
           string_agg(event_name, ' ' ORDER BY event_ts, event_id) AS story
    FROM history WHERE event_name <> 'signup' GROUP BY user_id, session_id)"""


def summarize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session."""
    return sessions.summarize_sessions(event_history(spark, data_dir))


SESSION_SUMMARIES_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT user_id, session_id, start_ts, end_ts,
       date_diff('second', start_ts, end_ts) AS duration_seconds, platform, events, feature_uses,
       purchases,
       regexp_full_match(story, 'login( feature_use)+( purchase)? logout') AS well_ordered
FROM spans"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement metrics per day and platform."""
    return sessions.daily_activity(event_history(spark, data_dir))


DAILY_ACTIVITY_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT start_ts::DATE AS session_date, platform, count(*) AS sessions,
       count(DISTINCT user_id) AS active_users,
       active_users / (SELECT count(DISTINCT user_id) FROM history) AS active_rate,
       sessions / active_users AS sessions_per_user,
       avg(feature_uses) AS feature_uses_per_session,
       avg((purchases > 0)::INTEGER) AS purchase_share
FROM spans GROUP BY session_date, platform"""


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that overlap another session of the same user."""
    return sessions.overlapping_sessions(event_history(spark, data_dir))


OVERLAPS_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT a.user_id, a.session_id, a.start_ts, a.end_ts, count(*) AS overlapping_sessions
FROM spans AS a JOIN spans AS b
  ON a.user_id = b.user_id AND a.session_id <> b.session_id
 AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts
GROUP BY ALL"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions in each hour."""
    return sessions.peak_concurrent_sessions(event_history(spark, data_dir))


PEAK_SESSIONS_SQL = f"""
WITH {_SESSIONS_CTE},
moments AS (
    SELECT start_ts AS moment FROM spans
    UNION
    SELECT unnest(generate_series(date_trunc('hour', min(start_ts)), max(end_ts), INTERVAL 1 HOUR))
    FROM spans),
loads AS (
    SELECT moment, count(start_ts) AS open_sessions, count(*) FILTER (start_ts = moment) AS started
    FROM moments LEFT JOIN spans ON moment >= start_ts AND moment <= end_ts GROUP BY moment)
SELECT date_trunc('hour', moment) AS hour_start, sum(started)::BIGINT AS sessions_started,
       max(open_sessions) AS peak_sessions,
       first(moment ORDER BY open_sessions DESC, moment) AS peak_at
FROM loads GROUP BY hour_start"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the login-to-logout session funnel for each platform."""
    return journeys.session_funnel(event_history(spark, data_dir))


FUNNEL_SQL = f"""
WITH {_SESSIONS_CTE},
tried AS (
    SELECT *, ['login', 'feature_use', 'purchase', 'logout'] AS funnel,
           unnest([1, 2, 3, 4]) AS step_no
    FROM spans)
SELECT platform, step_no, funnel[step_no] AS step_name,
       count(*) FILTER (story LIKE '%' || array_to_string(funnel[:step_no], '%') || '%')
           AS sessions,
       sessions / nullif(count(*) FILTER (
           story LIKE concat('%', array_to_string(funnel[:step_no - 1], '%'), '%')), 0) AS step_rate
FROM tried GROUP BY platform, step_no, step_name"""


def step_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutive session steps."""
    return journeys.step_transitions(event_history(spark, data_dir))


TRANSITIONS_SQL = f"""
WITH {_SESSIONS_CTE},
moves AS (
    SELECT user_id, step AS from_step, lead(step, 1, 'end') OVER visit AS to_step,
           date_diff('second', event_ts, lead(event_ts) OVER visit) AS gap
    FROM steps WINDOW visit AS (PARTITION BY user_id, session_id ORDER BY event_ts, event_id)
    UNION ALL
    SELECT user_id, 'start', first(step ORDER BY event_ts, event_id), NULL
    FROM steps GROUP BY user_id, session_id)
SELECT from_step, to_step, count(*) AS transitions, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS probability,
       avg(gap) AS mean_gap_seconds
FROM moves GROUP BY from_step, to_step"""


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common session paths on each platform."""
    return journeys.top_session_paths(event_history(spark, data_dir))


TOP_PATHS_SQL = f"""
WITH {_SESSIONS_CTE},
changes AS (
    SELECT * FROM steps
    QUALIFY step IS DISTINCT FROM
            lag(step) OVER (PARTITION BY user_id, session_id ORDER BY event_ts, event_id)),
paths AS (
    SELECT user_id, first(platform ORDER BY event_ts, event_id) AS platform,
           string_agg(step, '>' ORDER BY event_ts, event_id) AS path
    FROM changes GROUP BY user_id, session_id)
SELECT platform,
       (row_number() OVER (PARTITION BY platform ORDER BY count(*) DESC, path))::INTEGER
           AS path_rank,
       path, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY platform) AS share
FROM paths GROUP BY platform, path QUALIFY path_rank <= 50"""
