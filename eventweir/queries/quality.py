"""Data quality reports on raw lines, deliveries and stored events."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import audits, feed_quality, traffic
from eventweir.plans.refresh import audit_raw_lines
from eventweir.queries.sql_parts import (
    FAILED_RULES_SQL,
    FEED_CTE,
    HISTORY_CTE,
    RAW_CTE,
    RULES,
)
from eventweir.schema import ENVELOPE_SCHEMA
from eventweir.sources import tables
from eventweir.sources.scratch import new_scratch_path


def audit_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected raw lines and return every line that violates the event schema."""
    return audit_raw_lines(
        tables.event_lines(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


_UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
VIOLATIONS_SQL = f"""
WITH {RAW_CTE}
SELECT landing_date, raw_line,
       concat_ws(',', {FAILED_RULES_SQL},
           CASE WHEN line IS NULL THEN 'malformed_line' END,
           CASE WHEN {RULES["require_event_id"]} AND NOT regexp_full_match(event_id, '{_UUID_PATTERN}')
                THEN 'non_uuid_id' END,
           CASE WHEN strftime(event_ts, '%Y-%m-%dT%H:%M:%S') <> event_time[:19]
                THEN 'non_utc_time' END,
           CASE WHEN json_type(line, '$.properties') IS DISTINCT FROM 'OBJECT'
                THEN 'bad_payload' END) AS violations,
       NOT is_valid AS rejected
FROM checked WHERE violations <> ''"""


def check_feature_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `feature_use` events whose action is not allowed by the feature catalog."""
    history = tables.event_history(spark, data_dir)
    return audits.check_feature_actions(
        history, tables.feature_catalog(spark, data_dir)
    )


FORBIDDEN_ACTIONS_SQL = f"""
WITH {HISTORY_CTE}
SELECT event_id, event_date, user_id, feature_name, action, listed
FROM (SELECT *, (feature_name IN (SELECT feature_name FROM feature_catalog)) IS TRUE AS listed
      FROM typed WHERE event_name = 'feature_use') AS used
WHERE NOT EXISTS (SELECT 1 FROM feature_catalog AS pair
                  WHERE pair.feature_name = used.feature_name AND pair.action_name = used.action)
  AND (listed OR action IS NULL
       OR action NOT IN ('view', 'click', 'create', 'update', 'delete', 'refresh'))"""


def audit_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys that are missing or have the wrong type in stored events."""
    return audits.audit_payloads(tables.event_history(spark, data_dir))


PAYLOAD_PROBLEMS_SQL = f"""
WITH {HISTORY_CTE},
expected AS (
    SELECT event_id, event_name, payload, unnest(map_entries(CASE event_name
        WHEN 'signup' THEN MAP {{'method': method}}
        WHEN 'login' THEN MAP {{'success': success::VARCHAR}}
        WHEN 'purchase' THEN MAP {{'amount': regexp_extract(json_type(payload, '$.amount'),
            'BIGINT|DOUBLE').nullif(''), 'currency': currency, 'plan': plan}}
        WHEN 'feature_use' THEN map_concat(
            MAP {{'feature_name': feature_name, 'action': action,
                 'duration_ms': duration_ms::VARCHAR}},
            CASE WHEN feature_name IN ('notes', 'profile')
                 THEN MAP {{'object_type': object_type, 'object_id': object_id}} END)
        END)) AS entry
    FROM typed)
SELECT event_id, entry.key AS payload_key, event_name,
       CASE WHEN json_type(payload, '$.' || entry.key) <> 'NULL'
            THEN 'wrong_type' ELSE 'missing' END AS problem
FROM expected WHERE entry.value IS NULL"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys and types per event type, with first and last seen dates."""
    return audits.payload_schema_drift(tables.event_history(spark, data_dir))


PAYLOAD_DRIFT_SQL = f"""
WITH {HISTORY_CTE},
members AS (
    SELECT event_name, event_date, entry.key AS payload_key,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type
    FROM typed, json_each(payload) AS entry WHERE json_type(payload) = 'OBJECT')
SELECT event_name, payload_key, json_type, count(*) AS events, min(event_date) AS first_date,
       max(event_date) AS last_date, count(*) / any_value(total) AS share,
       count(*) OVER (PARTITION BY event_name, payload_key) > 1 AS mixed
FROM members
JOIN (SELECT event_name, count(*) AS total FROM history GROUP BY ALL) USING (event_name)
GROUP BY event_name, payload_key, json_type"""


def double_fired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored events that a client fired again with a new event ID."""
    return traffic.double_fired_events(tables.event_history(spark, data_dir))


DOUBLE_FIRED_SQL = f"""
WITH {HISTORY_CTE}
SELECT event_id, lag(event_id) OVER alike AS previous_event_id, user_id, event_name, event_ts,
       date_diff('second', lag(event_ts) OVER alike, event_ts) AS gap_seconds
FROM history
WINDOW alike AS (PARTITION BY user_id, session_id, event_name, platform, properties_json
                 ORDER BY event_ts, event_id)
QUALIFY gap_seconds <= 2"""


def rule_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's daily failure rate for each validation rule."""
    return feed_quality.rule_failure_rates(tables.event_feed(spark, data_dir))


RULE_FAILURES_SQL = f"""
WITH {FEED_CTE}
SELECT received_date, rule_name, count(*) AS total_rows,
       count(*) FILTER (list_contains(failed, rule_name)) AS failed_rows,
       count(*) FILTER (failed = [rule_name]) AS sole_failures,
       failed_rows / total_rows AS failure_rate
FROM (SELECT received_at::DATE AS received_date, list_distinct([{FAILED_RULES_SQL}]) AS failed,
             unnest({list(RULES)}) AS rule_name
      FROM checked)
GROUP BY received_date, rule_name"""


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event IDs in the feed and whether their records conflict."""
    return feed_quality.duplicate_event_report(tables.event_feed(spark, data_dir))


DUPLICATES_SQL = f"""
WITH {FEED_CTE}
SELECT event_id, count(*) AS copies,
       count(DISTINCT (event_name, platform, user_id, event_time, session_id, properties))
           AS versions,
       versions > 1 AS conflicting, count(DISTINCT event_date) AS event_dates,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM checked WHERE is_valid GROUP BY event_id HAVING count(*) > 1"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the feed's arrival lag, in days, per platform."""
    return feed_quality.late_arrival_profile(tables.event_feed(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH {FEED_CTE}
SELECT *, sum(events) OVER (PARTITION BY platform ORDER BY lag_days)
          / sum(events) OVER (PARTITION BY platform) AS cumulative_share
FROM (SELECT platform, (received_at::DATE - event_date)::INTEGER AS lag_days, count(*) AS events
      FROM delivered GROUP BY ALL)"""


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the eight fields sent by the producer."""
    return feed_quality.profile_feed_columns(tables.event_feed(spark, data_dir))


FEED_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(cell) AS null_rows,
           count(*) FILTER (trim(cell, ' ') = '') AS blank_rows,
           count(DISTINCT cell) AS distinct_values, max(length(cell))::INTEGER AS max_length,
           first(cell ORDER BY alike DESC, cell) AS top_value, coalesce(max(alike), 0) AS top_rows
    FROM (SELECT {name}::VARCHAR AS cell, count({name}) OVER (PARTITION BY {name}) AS alike
          FROM event_feed)""" for name in [*ENVELOPE_SCHEMA.names, "properties"])


def reconcile_feed_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether delivered events match, differ from or are missing from the history."""
    feed = tables.event_feed(spark, data_dir)
    history = tables.event_history(spark, data_dir)
    return feed_quality.reconcile_feed_with_history(feed, history)


RECONCILIATION_SQL = f"""
WITH {FEED_CTE}, {HISTORY_CTE}
SELECT event_id, d.event_date AS feed_date, h.event_date AS stored_date,
       CASE WHEN h.event_date IS NULL THEN 'missing'
            WHEN (d.event_name, d.event_ts, d.user_id, d.session_id, d.platform)
               = (h.event_name, h.event_ts, h.user_id, h.session_id, h.platform) THEN 'same'
            ELSE 'different' END AS status
FROM delivered AS d LEFT JOIN history AS h USING (event_id)
WHERE h.event_date IS NOT NULL OR d.event_date <= (SELECT max(event_date) FROM history)"""
