"""DuckDB SQL fragments shared across queries. Timestamps are timezone-naive UTC."""

CLEAN_COLUMNS = """event_id, event_name, event_time, event_ts, event_date, user_id, session_id,
    platform, schema_version, properties_json"""

RULES = {
    "require_event_id": "trim(event_id, ' ') <> ''",
    "require_event_ts": "event_ts IS NOT NULL",
    "require_user_id": "user_id IS NOT NULL",
    "require_session_id": "trim(session_id, ' ') <> ''",
    "require_schema_version": "schema_version = 1",
    "allow_event_names": "event_name IN ('signup', 'login', 'feature_use', 'purchase', 'logout')",
    "allow_platforms": "platform IN ('web', 'ios', 'android')",
}
FAILED_RULES_SQL = ", ".join(
    f"CASE WHEN ({rule}) IS NOT TRUE THEN '{name}' END" for name, rule in RULES.items()
)


def passes_rules(*excluded_rules: str) -> str:
    predicate = " AND ".join(
        rule for name, rule in RULES.items() if name not in excluded_rules
    )
    return f"coalesce({predicate}, false)"


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def as_json(column: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN {column} END"


def json_field(column: str, key: str, *json_types: str) -> str:
    """Build SQL to extract a top-level JSON field as text, or NULL if its type does not match."""
    allowed_types = ", ".join(
        f"'{json_type}'" for json_type in json_types or ["VARCHAR"]
    )
    path = f"'$.{key}'"
    return f"CASE WHEN json_type({column}, {path}) IN ({allowed_types}) THEN {column} ->> {path} END"


def json_integer_field(column: str, key: str) -> str:
    return f"try_cast({json_field(column, key, 'BIGINT', 'UBIGINT')} AS BIGINT)"


def json_amount_field(column: str) -> str:
    amount_sql = json_field(column, "amount", "BIGINT", "UBIGINT", "DOUBLE")
    return f"try_cast({amount_sql} AS DECIMAL(12, 2))"


def parse_timestamp_sql(suffix_pattern: str) -> str:
    """Build SQL to parse `event_time` to UTC if the text after the seconds matches `suffix_pattern`."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d" + suffix_pattern
    timestamp_sql = to_utc("try_cast(event_time AS TIMESTAMPTZ)")
    return (
        f"CASE WHEN regexp_full_match(event_time, '{pattern}') THEN {timestamp_sql} END"
    )


EVENT_TS_SQL = parse_timestamp_sql(r"(Z|[+-](0\d|1[0-7])([0-5]\d)?|[+-]18(00)?)")


def standardize_sql(source: str) -> str:
    return f"""
    SELECT *, {passes_rules()} AS is_valid FROM (
        SELECT * REPLACE (lower(trim(event_name, ' ')) AS event_name,
                          lower(trim(platform, ' ')) AS platform),
               {EVENT_TS_SQL} AS event_ts, event_ts::DATE AS event_date
        FROM {source})"""


# CTEs over `event_lines`: `raw` (parsed lines), `checked` (standardized, with `is_valid`)
# and `clean` (valid rows, deduplicated by event ID).
RAW_CTE = f"""
raw AS (
    SELECT landing_date, raw_line, line,
           line ->> '$.event_id' AS event_id,
           line ->> '$.event_name' AS event_name,
           line ->> '$.event_time' AS event_time,
           {json_integer_field("line", "user_id")} AS user_id,
           line ->> '$.session_id' AS session_id,
           line ->> '$.platform' AS platform,
           {json_integer_field("line", "schema_version")} AS schema_version,
           nullif((line -> '$.properties')::VARCHAR, 'null') AS properties_json
    FROM (SELECT *, CASE WHEN json_type({as_json("raw_line")}) = 'OBJECT' THEN raw_line END AS line
          FROM event_lines WHERE trim(raw_line, ' ') <> '')),
checked AS ({standardize_sql("raw")}),
clean AS (
    SELECT * FROM checked WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_ts, event_name, event_time,
                               user_id, session_id, platform, properties_json) = 1)"""

# CTEs over `event_feed`: `feed` (rows as sent), `checked` (standardized, with `is_valid`)
# and `delivered` (the first valid delivery of each event).
FEED_CTE = f"""
feed AS (
    SELECT * REPLACE ({to_utc("received_at")} AS received_at), properties AS properties_json
    FROM event_feed),
checked AS ({standardize_sql("feed")}),
delivered AS (
    SELECT * FROM checked WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id) = 1)"""

# CTEs over `event_history`: `history` (stored events), `typed` (with payload keys as typed
# columns) and `uses` (`feature_use` events that have a feature name).
HISTORY_CTE = f"""
history AS (SELECT * REPLACE ({to_utc("event_ts")} AS event_ts) FROM event_history),
typed AS (
    SELECT *,
           {json_field("payload", "method")} AS method,
           ({json_field("payload", "success", "BOOLEAN")})::BOOLEAN AS success,
           {json_field("payload", "feature_name")} AS feature_name,
           {json_field("payload", "action")} AS action,
           {json_integer_field("payload", "duration_ms")} AS duration_ms,
           {json_field("payload", "object_type")} AS object_type,
           {json_field("payload", "object_id")} AS object_id,
           {json_amount_field("payload")} AS amount,
           {json_field("payload", "currency")} AS currency,
           {json_field("payload", "plan")} AS plan
    FROM (SELECT *, {as_json("properties_json")} AS payload FROM history)),
uses AS (SELECT * FROM typed WHERE event_name = 'feature_use' AND feature_name IS NOT NULL)"""


def dates_between(start_date: str, end_date: str, step_days: int = 1) -> str:
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL {step_days} DAY))::DATE"


def truncate_to_week(date: str) -> str:
    return f"date_trunc('week', {date})::DATE"
