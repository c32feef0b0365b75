"""Run the streaming jobs by replaying the event feed or history, with mid-replay restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventweir.functions.times import end_of_day
from eventweir.queries.sql_parts import (
    CLEAN_COLUMNS,
    FAILED_RULES_SQL,
    FEED_CTE,
    HISTORY_CTE,
    json_amount_field,
    as_json,
    json_field,
)
from eventweir.schema import ENVELOPE_SCHEMA
from eventweir.sources import tables
from eventweir.sources.dated_table import clean_table
from eventweir.sources.scratch import new_scratch_path
from eventweir.streaming import activity, feed
from eventweir.streaming.checkouts import CheckoutMonitor
from eventweir.streaming.logins import LoginMonitor
from eventweir.streaming.monitor import AlertMonitor
from eventweir.streaming.runner import replay

# Builds a streaming job from an input stream and an output directory for its tables.
Job = Callable[[DataFrame, str], DataStreamWriter]


def _replay_feed(spark: SparkSession, data_dir: str, job: Job) -> str:
    deliveries = tables.event_feed(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    replay(
        deliveries,
        F.col("delivery_id"),
        lambda stream: job(stream, output_dir),
        f"{output_dir}/progress",
    )
    return output_dir


def _replay_history(spark: SparkSession, data_dir: str, job: Job, *columns: str) -> str:
    events = tables.event_history(spark, data_dir).select(
        "event_date", "event_ts", *columns
    )
    output_dir = new_scratch_path(spark, "stream")
    epoch_day = F.unix_date("event_date")
    replay(
        events,
        epoch_day,
        lambda stream: job(stream, output_dir),
        f"{output_dir}/progress",
    )
    return output_dir


def clean_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the clean table, excluding events more than three days late."""
    output_dir = _replay_feed(
        spark,
        data_dir,
        lambda stream, path: feed.clean_stream(stream, f"{path}/clean", f"{path}/late"),
    )
    return clean_table(spark, f"{output_dir}/clean").read()


_ON_TIME_CTE = f"""
{FEED_CTE},
in_time AS (
    SELECT * FROM checked WHERE is_valid AND received_at <= event_ts + INTERVAL 72 HOUR
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id) = 1)"""

STREAMED_EVENTS_SQL = f"WITH {_ON_TIME_CTE} SELECT {CLEAN_COLUMNS} FROM in_time"


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the quarantined deliveries."""
    output_dir = _replay_feed(
        spark,
        data_dir,
        lambda stream, path: feed.quarantine_stream(
            stream, f"{path}/quarantine", f"{path}/accepted"
        ),
    )
    quarantine = feed.quarantined_deliveries_log(
        spark, f"{output_dir}/quarantine"
    ).read()
    return quarantine.select(
        "delivery_id",
        "failed_rules",
        "received_at",
        *ENVELOPE_SCHEMA.names,
        "properties",
    )


QUARANTINE_SQL = f"""
WITH {FEED_CTE}
SELECT delivery_id, failed_rules, feed.* EXCLUDE (delivery_id, properties_json)
FROM (SELECT delivery_id, concat_ws(',', {FAILED_RULES_SQL}) AS failed_rules
      FROM checked WHERE NOT is_valid)
JOIN feed USING (delivery_id)"""


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the hourly event counts."""
    output_dir = _replay_feed(
        spark,
        data_dir,
        lambda stream, path: feed.hourly_counts_stream(stream, f"{path}/counts"),
    )
    return (
        feed.hourly_counts_table(spark, f"{output_dir}/counts")
        .read()
        .drop("event_date")
    )


HOURLY_COUNTS_SQL = f"""
WITH {_ON_TIME_CTE}
SELECT date_trunc('hour', event_ts) AS hour_start, event_name, platform, count(*) AS events,
       count(*) FILTER (received_at > event_ts + INTERVAL 1 HOUR) AS late_events
FROM in_time GROUP BY ALL"""


def stream_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the daily revenue table."""
    output_dir = _replay_feed(
        spark,
        data_dir,
        lambda stream, path: feed.revenue_stream(stream, f"{path}/revenue"),
    )
    return feed.revenue_table(spark, f"{output_dir}/revenue").read()


DAILY_REVENUE_SQL = f"""
WITH {FEED_CTE}
SELECT event_date, {json_field("payload", "currency")} AS currency, count(*) AS purchases,
       sum({json_amount_field("payload")})::DECIMAL(22, 2) AS total_amount
FROM (SELECT *, {as_json("properties")} AS payload FROM delivered WHERE event_name = 'purchase')
GROUP BY ALL"""


def stream_live_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history and count distinct users in 1-hour windows sliding every 15 minutes."""
    output_dir = _replay_history(
        spark,
        data_dir,
        lambda stream, path: activity.live_users_stream(stream, f"{path}/live"),
        "user_id",
        "platform",
    )
    return activity.read_live_users(spark, f"{output_dir}/live")


LIVE_USERS_SQL = f"""
WITH {HISTORY_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, platform, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM history)
GROUP BY window_start, platform"""


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the history by inactivity gap, including visits still open when the replay ends."""
    output_dir = _replay_history(
        spark,
        data_dir,
        lambda stream, path: activity.visits_stream(stream, f"{path}/visits"),
        "user_id",
        "event_name",
    )
    return activity.read_visits(spark, f"{output_dir}/visits")


VISITS_SQL = f"""
WITH {HISTORY_CTE},
pauses AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
    FROM history WHERE event_name <> 'signup')
SELECT user_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events,
       count(*) FILTER (event_name = 'purchase') AS purchases
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM pauses)
GROUP BY user_id, visit"""


def _replay_history_alerts(
    spark: SparkSession, data_dir: str, monitor_cls: type[AlertMonitor]
) -> DataFrame:
    """Replay the history through a monitor and return its alerts.

    The history is replayed in whole days, so each date is marked complete as it arrives.
    """
    output_dir = new_scratch_path(spark, "stream")
    monitor = monitor_cls(spark, f"{output_dir}/alerts")
    replay(
        tables.event_history(spark, data_dir).drop("event_time", "schema_version"),
        F.unix_date("event_date"),
        monitor.stream,
        f"{output_dir}/progress",
        arrived=lambda epoch_day: monitor.judge_through(end_of_day(epoch_day)),
    )
    monitor.close_input()
    return monitor.alerts()


def stream_abandoned_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history and return checkouts not followed by a purchase within 30 minutes."""
    return _replay_history_alerts(spark, data_dir, CheckoutMonitor)


ABANDONED_CHECKOUTS_SQL = f"""
WITH {HISTORY_CTE}
SELECT event_id, user_id, session_id, platform, event_ts AS checkout_ts
FROM uses AS c
WHERE feature_name = 'checkout'
  AND event_ts + INTERVAL 30 MINUTE < (SELECT max(event_ts) FROM history)
  AND NOT EXISTS (
      SELECT 1 FROM history AS p
      WHERE p.event_name = 'purchase' AND p.user_id = c.user_id AND p.session_id = c.session_id
        AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 30 MINUTE)"""


def stream_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history and return successful logins after 3 or more failures within 30 minutes."""
    return _replay_history_alerts(spark, data_dir, LoginMonitor)


LOGIN_ALERTS_SQL = f"""
WITH {HISTORY_CTE},
attempts AS (
    SELECT *, count(*) FILTER (success) OVER (PARTITION BY user_id ORDER BY event_ts, event_id
                                              ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS run
    FROM typed WHERE event_name = 'login' AND success IS NOT NULL)
SELECT won.event_id, user_id, won.session_id, won.platform, won.event_ts AS login_ts,
       count(*) AS failures, min(lost.event_ts) AS first_failure_ts
FROM attempts AS won JOIN attempts AS lost USING (user_id, run)
WHERE won.success AND NOT lost.success AND lost.event_ts >= won.event_ts - INTERVAL 30 MINUTE
GROUP BY ALL HAVING failures >= 3"""
