"""Queries that convert source tables into events, raw files and fault-injected test data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.operators import envelope, faults
from eventweir.plans import export, loading
from eventweir.queries.sql_parts import CLEAN_COLUMNS, FEED_CTE, RULES, as_json, to_utc
from eventweir.schema import BIGINT, CLEAN_EVENTS_SCHEMA, ENVELOPE_SCHEMA
from eventweir.sources import raw_zone, tables
from eventweir.sources.dated_table import clean_table
from eventweir.sources.scratch import new_scratch_path

_APP_LOG_CTE = f"""
log AS (
    SELECT * REPLACE ({to_utc("logged_at")} AS logged_at), 1::BIGINT AS schema_version,
           strftime({to_utc("logged_at")}, '%Y-%m-%dT%H:%M:%SZ') AS event_time,
           concat(h[1:8], '-', h[9:12], '-3', h[14:16], '-8', h[18:20], '-', h[21:32]) AS event_id
    FROM (SELECT *, md5('app_log:' || log_id) AS h FROM app_log))"""


def to_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each app log row to an event envelope with a deterministic id."""
    events = envelope.app_log_envelopes(tables.app_log(spark, data_dir))
    return events.select("log_id", *ENVELOPE_SCHEMA.names)


ENVELOPES_SQL = f"""
WITH {_APP_LOG_CTE}
SELECT log_id, event_id, event_name, event_time, user_id, session_id, platform, schema_version
FROM log"""


def pack_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON event payload for each app log row."""
    events = envelope.app_log_payloads(tables.app_log(spark, data_dir))
    return events.select("log_id", "event_name", "properties_json")


_OBJECT_TYPE_SQL = (
    "CASE feature_name WHEN 'notes' THEN 'note' WHEN 'profile' THEN 'profile_item' END"
)
_PAYLOAD_SQL = f"""
concat('{{', CASE event_name
    WHEN 'signup' THEN '"method":' || to_json(signup_method)
    WHEN 'login' THEN '"success":' || login_success
    WHEN 'feature_use' THEN concat_ws(',',
        '"feature_name":' || to_json(feature_name), '"action":' || to_json(action_name),
        '"duration_ms":' || duration_ms, '"object_type":' || to_json({_OBJECT_TYPE_SQL}),
        '"object_id":' || to_json({_OBJECT_TYPE_SQL} || '_' || object_no))
    WHEN 'purchase' THEN concat_ws(',', '"amount":' || amount,
        '"currency":' || to_json(currency), '"plan":' || to_json(plan_name))
END, '}}')"""
PACKED_PAYLOADS_SQL = (
    f"SELECT log_id, event_name, {_PAYLOAD_SQL} AS properties_json FROM app_log"
)


def assign_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app log's session ids, filling in any that are missing."""
    sessionized_log = envelope.assign_session_ids(
        tables.app_log(spark, data_dir), "logged_at"
    )
    return sessionized_log.select(
        "log_id", "user_id", "logged_at", "session_id", "assigned"
    )


def _with_session_ids(source: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(new_id, session_id) AS session_id), new_id IS NOT NULL AS assigned
    FROM {source} LEFT JOIN (
        SELECT log_id, concat_ws('-', 'sess', user_id, started::DATE, dense_rank()
                   OVER (PARTITION BY user_id, started::DATE ORDER BY started)) AS new_id
        FROM (SELECT *, max(CASE WHEN pause <= INTERVAL 30 MINUTE THEN NULL ELSE logged_at END)
                     OVER (PARTITION BY user_id ORDER BY logged_at) AS started
              FROM (SELECT *, logged_at - lag(logged_at)
                           OVER (PARTITION BY user_id ORDER BY logged_at) AS pause
                    FROM {source}
                    WHERE user_id IS NOT NULL AND logged_at IS NOT NULL
                      AND coalesce(trim(session_id, ' '), '') = ''))) USING (log_id)"""


SESSION_IDS_SQL = f"""
WITH {_APP_LOG_CTE}
SELECT log_id, user_id, logged_at, session_id, assigned FROM ({_with_session_ids("log")})"""


def import_app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the app log into a new clean table and return the table."""
    path = new_scratch_path(spark, "imported")
    loading.import_app_log(tables.app_log(spark, data_dir), path)
    return (
        clean_table(spark, path, log_id=BIGINT)
        .read()
        .select("log_id", *CLEAN_EVENTS_SCHEMA.names)
    )


IMPORTED_LOG_SQL = f"""
WITH {_APP_LOG_CTE},
labelled AS (
    SELECT * REPLACE (lower(trim(event_name, ' ')) AS event_name,
                      lower(trim(platform, ' ')) AS platform),
           date_trunc('second', logged_at) AS event_ts, logged_at::DATE AS event_date
    FROM log),
kept AS (
    SELECT *, {_PAYLOAD_SQL} AS properties_json FROM labelled
    WHERE logged_at IS NOT NULL AND user_id IS NOT NULL
      AND {RULES["allow_event_names"]} AND {RULES["allow_platforms"]})
SELECT log_id, {CLEAN_COLUMNS} FROM ({_with_session_ids("kept")})"""


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event history with 1% of rows corrupted; `source_id` is the original event id."""
    events = tables.event_history(spark, data_dir).withColumn(
        "source_id", F.col("event_id")
    )
    events_with_faults = faults.inject_faults(events, "source_id")
    return events_with_faults.select(
        "source_id", "fault", *ENVELOPE_SCHEMA.names, "properties_json"
    )


def inject_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event history plus exact duplicates of 1% of each date's events."""
    return faults.inject_retries(
        tables.event_history(spark, data_dir), "event_id", "event_date"
    )


def export_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the app log to a raw zone with injected faults and retries; return daily counts."""
    return export.export_raw_zone(
        tables.app_log(spark, data_dir), new_scratch_path(spark, "raw")
    )


def write_raw_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed to a raw zone and read the events back."""
    path = new_scratch_path(spark, "raw")
    export.archive_feed(tables.event_feed(spark, data_dir), path)
    return raw_zone.read_raw_events(spark, path).drop("corrupt_record")


ARCHIVED_FEED_SQL = f"""
WITH {FEED_CTE}
SELECT received_at::DATE AS landing_date, event_id, event_name, event_time, user_id, session_id,
       platform, schema_version,
       nullif(json({as_json("properties")})::VARCHAR, 'null') AS properties_json
FROM feed"""
