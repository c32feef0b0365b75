"""Queries that read and clean the raw zone, both end to end and one step at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.json_values import canonical_json
from eventweir.operators import cleaning, rules, schema_inference, traffic
from eventweir.plans.refresh import refresh_clean_table
from eventweir.queries.sql_parts import (
    CLEAN_COLUMNS,
    RAW_CTE,
    RULES,
    as_json,
    dates_between,
)
from eventweir.sources import dated_table, raw_zone, tables
from eventweir.sources.scratch import new_scratch_path


def prepare_raw_zone(spark: SparkSession, data_dir: str) -> str:
    """Write `event_lines` as daily JSONL partitions to a new scratch path and return the path."""
    path = new_scratch_path(spark, "raw")
    raw_zone.write_lines(tables.event_lines(spark, data_dir), path)
    return path


def _read_raw_events(
    spark: SparkSession, data_dir: str, with_payload: bool = True
) -> DataFrame:
    return raw_zone.parse_lines(tables.event_lines(spark, data_dir), with_payload)


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw files as typed rows, including the landing date and any corrupt record."""
    return raw_zone.read_raw_events(spark, prepare_raw_zone(spark, data_dir))


RAW_EVENTS_SQL = f"""
WITH {RAW_CTE}
SELECT landing_date, event_id, event_name, event_time, user_id, session_id, platform,
       schema_version, properties_json,
       CASE WHEN line IS NULL
              OR user_id IS NULL AND json_type(line, '$.user_id') <> 'NULL'
              OR schema_version IS NULL AND json_type(line, '$.schema_version') <> 'NULL'
            THEN raw_line END AS corrupt_record
FROM raw"""


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged type of every field path in the raw files."""
    lines = raw_zone.read_lines(spark, prepare_raw_zone(spark, data_dir))
    return schema_inference.infer_raw_schema(lines)


def raw_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema drift between consecutive landing days, as reported by the cleaning job."""
    lines = raw_zone.read_lines(spark, prepare_raw_zone(spark, data_dir))
    return schema_inference.raw_schema_changes(lines)


def daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per landing day."""
    return traffic.daily_row_counts(tables.event_lines(spark, data_dir))


DAILY_ROW_COUNTS_SQL = f"""
SELECT landing_date, count(*) FILTER (trim(raw_line, ' ') <> '') AS raw_rows
FROM (SELECT {dates_between("min(landing_date)", "max(landing_date)")} AS landing_date
      FROM event_lines)
LEFT JOIN event_lines USING (landing_date)
GROUP BY ALL"""


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh from raw files to Parquet and return the resulting table."""
    clean_path = new_scratch_path(spark, "clean")
    refresh_clean_table(spark, prepare_raw_zone(spark, data_dir), clean_path)
    return dated_table.clean_table(spark, clean_path).read()


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid row per event id, without writing the clean table."""
    return cleaning.clean_events(_read_raw_events(spark, data_dir))


def write_clean_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned events partitioned by event date and read them back."""
    path = new_scratch_path(spark, "clean")
    dated_table.write_clean_parquet(dedupe_events(spark, data_dir), path)
    return dated_table.clean_table(spark, path).read()


CLEAN_EVENTS_SQL = f"WITH {RAW_CTE} SELECT {CLEAN_COLUMNS} FROM clean"


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, valid and output row counts that cleaning would produce."""
    return cleaning.stage_counts(_read_raw_events(spark, data_dir, with_payload=False))


STAGE_COUNTS_SQL = f"""
WITH {RAW_CTE}
SELECT count(*) AS raw_rows, count(*) FILTER (is_valid) AS valid_rows,
       count(DISTINCT event_id) FILTER (is_valid) AS output_rows
FROM checked"""


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct valid events per date, type and platform directly from the raw lines."""
    return traffic.daily_event_counts(
        _read_raw_events(spark, data_dir, with_payload=False)
    )


DAILY_EVENT_COUNTS_SQL = f"""
WITH {RAW_CTE} SELECT event_date, event_name, platform, count(*) AS events FROM clean GROUP BY ALL"""


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase the event name and platform of every raw row."""
    events = cleaning.normalize_labels(
        _read_raw_events(spark, data_dir, with_payload=False)
    )
    return events.select("landing_date", "event_id", "event_name", "platform")


NORMALIZED_LABELS_SQL = f"""
WITH {RAW_CTE} SELECT landing_date, event_id, event_name, platform FROM checked"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's original time string and parsed timestamp (null if invalid)."""
    events = cleaning.parse_event_time(
        _read_raw_events(spark, data_dir, with_payload=False)
    )
    return events.select("landing_date", "event_id", "event_time", "event_ts")


PARSED_TIMES_SQL = (
    f"WITH {RAW_CTE} SELECT landing_date, event_id, event_time, event_ts FROM checked"
)


def derive_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's event date alongside its landing date."""
    return cleaning.derive_event_date(parse_event_time(spark, data_dir))


EVENT_DATES_SQL = f"""
WITH {RAW_CTE} SELECT landing_date, event_id, event_time, event_ts, event_date FROM checked"""


def serialize_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each delivery's payload as canonical JSON (compact, with sorted keys)."""
    payload = F.nullif(canonical_json(F.col("properties")), F.lit("null"))
    deliveries = tables.event_feed(spark, data_dir).withColumn("properties", payload)
    return cleaning.serialize_properties(deliveries).select(
        "delivery_id", "properties_json"
    )


SERIALIZED_PAYLOADS_SQL = f"""
SELECT delivery_id, nullif(json_normalize({as_json("properties")}), 'null') AS properties_json
FROM event_feed"""


def project_clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every raw row to the clean table's ten columns, before validation."""
    return cleaning.project_clean_columns(
        cleaning.standardize(_read_raw_events(spark, data_dir))
    )


STANDARDIZED_ROWS_SQL = f"WITH {RAW_CTE} SELECT {CLEAN_COLUMNS} FROM checked"


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass all seven validation rules, including retry duplicates."""
    return rules.validate_events(project_clean_columns(spark, data_dir))


VALID_ROWS_SQL = f"{STANDARDIZED_ROWS_SQL} WHERE is_valid"


def require_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose event id is not null or blank."""
    return rules.apply_rule(project_clean_columns(spark, data_dir), "require_event_id")


ROWS_WITH_EVENT_ID_SQL = f"{STANDARDIZED_ROWS_SQL} WHERE {RULES['require_event_id']}"


def require_event_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a parseable event time."""
    return rules.apply_rule(project_clean_columns(spark, data_dir), "require_event_ts")


ROWS_WITH_TIME_SQL = f"{STANDARDIZED_ROWS_SQL} WHERE {RULES['require_event_ts']}"


def require_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with an integer user id; zero and negative ids are allowed."""
    return rules.apply_rule(project_clean_columns(spark, data_dir), "require_user_id")


ROWS_WITH_USER_SQL = f"{STANDARDIZED_ROWS_SQL} WHERE {RULES['require_user_id']}"


def require_session_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose session id is not null or blank."""
    return rules.apply_rule(
        project_clean_columns(spark, data_dir), "require_session_id"
    )


ROWS_WITH_SESSION_SQL = f"{STANDARDIZED_ROWS_SQL} WHERE {RULES['require_session_id']}"


def require_schema_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with schema version 1."""
    return rules.apply_rule(
        project_clean_columns(spark, data_dir), "require_schema_version"
    )


ROWS_OF_KNOWN_VERSION_SQL = (
    f"{STANDARDIZED_ROWS_SQL} WHERE {RULES['require_schema_version']}"
)


def allow_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with one of the five allowed event names."""
    return rules.apply_rule(project_clean_columns(spark, data_dir), "allow_event_names")


ROWS_OF_KNOWN_TYPE_SQL = f"{STANDARDIZED_ROWS_SQL} WHERE {RULES['allow_event_names']}"


def allow_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows from one of the three allowed platforms."""
    return rules.apply_rule(project_clean_columns(spark, data_dir), "allow_platforms")


ROWS_OF_KNOWN_PLATFORM_SQL = f"{STANDARDIZED_ROWS_SQL} WHERE {RULES['allow_platforms']}"
