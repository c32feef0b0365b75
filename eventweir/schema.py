"""Shared definitions of the event schema and related table schemas."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()
AMOUNT = DecimalType(12, 2)
TOTAL_AMOUNT = DecimalType(22, 2)

# Allowed values in version 1 of the event schema.
SCHEMA_VERSION = 1
EVENT_NAMES = ("signup", "login", "feature_use", "purchase", "logout")
PLATFORMS = ("web", "ios", "android")

# Actions allowed for features that are not listed in the catalog.
GENERAL_ACTIONS = ("view", "click", "create", "update", "delete", "refresh")

# Maps each feature that acts on an object to its object type.
OBJECT_TYPES = {"notes": "note", "profile": "profile_item"}
OBJECT_KEYS = ("object_type", "object_id")

# The payload keys of each event type, in the order producers write them.
PAYLOAD_KEYS = {
    "signup": {"method": STRING},
    "login": {"success": BOOLEAN},
    "feature_use": {
        "feature_name": STRING,
        "action": STRING,
        "duration_ms": BIGINT,
        "object_type": STRING,
        "object_id": STRING,
    },
    "purchase": {"amount": AMOUNT, "currency": STRING, "plan": STRING},
    "logout": {},
}
PAYLOAD_TYPES = {
    key: data_type
    for fields in PAYLOAD_KEYS.values()
    for key, data_type in fields.items()
}

# Sessions need a composite key because clients reuse session IDs and send placeholders.
SESSION_KEY = ("user_id", "session_id")
# Events often occur in the same second, so the event ID is the tiebreaker.
EVENT_ORDER = ("event_ts", "event_id")


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Return a schema with the fields of `base` followed by `columns` as nullable fields."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or ()), *new_fields])


ENVELOPE_SCHEMA = build_schema(
    event_id=STRING,
    event_name=STRING,
    event_time=STRING,
    user_id=BIGINT,
    session_id=STRING,
    platform=STRING,
    schema_version=BIGINT,
)

CLEAN_EVENTS_SCHEMA = build_schema(
    event_id=STRING,
    event_name=STRING,
    event_time=STRING,
    event_ts=TIMESTAMP,
    event_date=DATE,
    user_id=BIGINT,
    session_id=STRING,
    platform=STRING,
    schema_version=BIGINT,
    properties_json=STRING,
)

RAW_LINES_SCHEMA = build_schema(landing_date=DATE, raw_line=STRING)

FEED_SCHEMA = build_schema(
    delivery_id=BIGINT,
    received_at=TIMESTAMP,
    **{field.name: field.dataType for field in ENVELOPE_SCHEMA},
    properties=STRING,
)

APP_LOG_SCHEMA = build_schema(
    log_id=BIGINT,
    logged_at=TIMESTAMP,
    event_name=STRING,
    user_id=BIGINT,
    session_id=STRING,
    platform=STRING,
    signup_method=STRING,
    login_success=BOOLEAN,
    feature_name=STRING,
    action_name=STRING,
    duration_ms=BIGINT,
    object_no=BIGINT,
    amount=AMOUNT,
    currency=STRING,
    plan_name=STRING,
)

ERASURE_REQUESTS_SCHEMA = build_schema(
    request_id=BIGINT, user_id=BIGINT, requested_at=TIMESTAMP
)

FEATURE_CATALOG_SCHEMA = build_schema(feature_name=STRING, action_name=STRING)
