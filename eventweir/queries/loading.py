"""Incremental loads and maintenance jobs that run on scratch copies of the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventweir.plans import loading, maintenance, retention, summaries
from eventweir.queries.cleaning import prepare_raw_zone
from eventweir.queries.sql_parts import (
    CLEAN_COLUMNS,
    FEED_CTE,
    HISTORY_CTE,
    RAW_CTE,
    parse_timestamp_sql,
    passes_rules,
    to_utc,
)
from eventweir.schema import BIGINT
from eventweir.sources import tables
from eventweir.sources.dated_table import clean_table, write_clean_parquet
from eventweir.sources.scratch import new_scratch_path


def _copy_history_table(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "clean")
    write_clean_parquet(tables.event_history(spark, data_dir), path)
    return path


def load_landing_days(
    spark: SparkSession, data_dir: str, first_run_date: date = date(2026, 5, 11)
) -> DataFrame:
    """Load the landing days before `first_run_date`, resume with the rest and return the ledger."""
    raw_path = prepare_raw_zone(spark, data_dir)
    base_path = new_scratch_path(spark, "loads")
    for cutoff in (first_run_date, date.max):
        loading.load_landing_days(
            spark, raw_path, f"{base_path}/clean", f"{base_path}/ledger", cutoff
        )
    return loading.read_ledger(spark, f"{base_path}/ledger")


_LANDING_DAYS_CTE = """
days AS (
    SELECT landing_date, count(is_valid) AS raw_rows, count(*) FILTER (is_valid) AS valid_rows
    FROM (SELECT DISTINCT landing_date FROM event_lines) LEFT JOIN checked USING (landing_date)
    GROUP BY ALL)"""

LEDGER_SQL = f"""
WITH {RAW_CTE}, {_LANDING_DAYS_CTE},
firsts AS (SELECT min(landing_date) AS first_day FROM checked WHERE is_valid GROUP BY event_id)
SELECT *, (SELECT count(*) FROM firsts WHERE first_day = landing_date) AS inserted_rows,
          (SELECT count(*) FROM firsts WHERE first_day <= landing_date) AS table_rows
FROM days"""


def gate_landing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or quarantine each landing day by its invalid row rate and return the decisions."""
    lines = tables.event_lines(spark, data_dir)
    base_path = new_scratch_path(spark, "gate")
    return loading.gate_landing_days(
        lines, f"{base_path}/clean", f"{base_path}/quarantine"
    )


GATE_DECISIONS_SQL = f"""
WITH {RAW_CTE}, {_LANDING_DAYS_CTE},
judged AS (
    SELECT landing_date, raw_rows, raw_rows - valid_rows AS rejected_rows,
           CASE WHEN rejected_rows * 20 > raw_rows THEN 'held' ELSE 'published' END AS status
    FROM days),
firsts AS (
    SELECT min(landing_date) AS first_day FROM checked JOIN judged USING (landing_date)
    WHERE is_valid AND status = 'published' GROUP BY event_id)
SELECT *, (SELECT count(*) FROM firsts WHERE first_day = landing_date) AS published_rows
FROM judged"""


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the history and return the merged table."""
    path = _copy_history_table(spark, data_dir)
    loading.merge_new_events(tables.event_feed(spark, data_dir), path)
    return loading.read_with_origin(spark, path)


_MERGED_CTE = f"""
{FEED_CTE}, {HISTORY_CTE},
merged AS (
    SELECT {CLEAN_COLUMNS}, 'stored' AS origin FROM history
    UNION ALL
    SELECT {CLEAN_COLUMNS}, 'new' FROM delivered ANTI JOIN history USING (event_id))"""

MERGED_EVENTS_SQL = f"WITH {_MERGED_CTE} SELECT * FROM merged"


def recover_rejected_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the events that were rejected only for their timestamp format."""
    path = new_scratch_path(spark, "recovered")
    loading.add_recovered_events(tables.event_feed(spark, data_dir), path)
    return clean_table(spark, path, delivery_id=BIGINT).read()


_EXTENDED_TS_SQL = parse_timestamp_sql(
    r"(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)"
)
RECOVERED_EVENTS_SQL = f"""
WITH {FEED_CTE},
reread AS (
    SELECT * REPLACE ({_EXTENDED_TS_SQL} AS event_ts, ({_EXTENDED_TS_SQL})::DATE AS event_date)
    FROM checked)
SELECT {CLEAN_COLUMNS}, delivery_id FROM reread ANTI JOIN delivered USING (event_id)
WHERE {passes_rules()}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id) = 1"""


def upgrade_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed events of all supported schema versions into one clean table and return it."""
    path = new_scratch_path(spark, "upgraded")
    loading.add_upgraded_events(tables.event_feed(spark, data_dir), path)
    return clean_table(spark, path, source_version=BIGINT, delivery_id=BIGINT).read()


# In this feed, later versions still use the version 1 payload schema.
UPGRADED_EVENTS_SQL = f"""
WITH {FEED_CTE}
SELECT {CLEAN_COLUMNS}, source_version, delivery_id
FROM (SELECT * REPLACE (1::BIGINT AS schema_version), schema_version AS source_version FROM checked)
WHERE source_version IN (1, 2, 3) AND {passes_rules()}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY source_version, delivery_id) = 1"""


def upgrade_versioned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a feed, converting its versioned payloads to schema version 1, and return the table."""
    path = new_scratch_path(spark, "upgraded")
    loading.add_upgraded_events(tables.read_versioned_feed(spark, data_dir), path)
    return clean_table(spark, path, source_version=BIGINT, delivery_id=BIGINT).read()


def erase_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests to a copy of the history and return the remaining events."""
    path = _copy_history_table(spark, data_dir)
    requests = tables.erasure_requests(spark, data_dir)
    maintenance.erase_user_events(requests, path, new_scratch_path(spark, "receipts"))
    return clean_table(spark, path).read()


REMAINING_EVENTS_SQL = f"""
WITH {HISTORY_CTE}
SELECT {CLEAN_COLUMNS} FROM history
WHERE NOT EXISTS (SELECT 1 FROM erasure_requests AS request
                  WHERE request.user_id = history.user_id AND {to_utc("requested_at")} >= event_ts)"""


def _build_summary_with_feed(
    spark: SparkSession, data_dir: str, summary: summaries.SummarySpec
) -> str:
    path = new_scratch_path(spark, "summary")
    history = tables.event_history(spark, data_dir)
    table = summaries.SummaryTable(spark, path, summary)
    table.build(history)
    table.fold(tables.event_feed(spark, data_dir))
    return path


def upsert_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table from the history, upsert the feed and return the table."""
    return summaries.read_sessions(
        spark, _build_summary_with_feed(spark, data_dir, summaries.SESSION_SUMMARY)
    )


SESSION_TABLE_SQL = f"""
WITH {_MERGED_CTE}
SELECT user_id, session_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events,
       count(*) FILTER (event_name = 'feature_use') AS feature_uses,
       count(*) FILTER (event_name = 'purchase') AS purchases,
       CASE WHEN bool_and(origin = 'new') THEN 'inserted'
            WHEN bool_or(origin = 'new') THEN 'updated' ELSE 'unchanged' END AS status
FROM merged WHERE event_name <> 'signup' GROUP BY user_id, session_id"""


def upsert_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user profiles from the history, upsert the feed and return the table."""
    return summaries.read_profiles(
        spark, _build_summary_with_feed(spark, data_dir, summaries.PROFILE_SUMMARY)
    )


USER_PROFILES_SQL = f"""
WITH {_MERGED_CTE}
SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       min(event_ts) FILTER (event_name = 'signup') AS signup_ts, count(*) AS events,
       count(*) FILTER (event_name = 'purchase') AS purchases,
       count(DISTINCT event_date) AS active_days,
       last(platform ORDER BY event_ts, event_id) AS last_platform
FROM merged GROUP BY user_id"""


EXPIRY_CUTOFFS = (date(2026, 3, 9), date(2026, 3, 23))


def expire_old_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two retention cutoffs to a copy of the history; return all-time monthly user activity."""
    clean_path = _copy_history_table(spark, data_dir)
    summary_path = new_scratch_path(spark, "months")
    for cutoff in EXPIRY_CUTOFFS:
        retention.expire_old_events(spark, clean_path, summary_path, cutoff)
    return retention.monthly_activity(spark, clean_path, summary_path)


MONTHLY_ACTIVITY_SQL = f"""
WITH {HISTORY_CTE}
SELECT user_id, date_trunc('month', event_date)::DATE AS month_start,
       count(*) FILTER (event_date < '{EXPIRY_CUTOFFS[-1]}') AS expired_events,
       count(*) - expired_events AS live_events,
       count(*) FILTER (event_name = 'purchase') AS purchases,
       count(DISTINCT event_date)::INT AS active_days, count(DISTINCT platform)::INT AS platforms,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM history GROUP BY user_id, month_start"""
