"""Map application tables to the event schema."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns
from eventweir.functions.hashing import stable_uuid
from eventweir.functions.text import is_not_blank
from eventweir.functions.times import (
    period_number,
    shift_timestamp,
    utc_date,
    format_utc_timestamp,
)
from eventweir.operators.payloads import object_keys, pack_properties
from eventweir.schema import ENVELOPE_SCHEMA, SCHEMA_VERSION

SESSION_GAP = timedelta(minutes=30)


def to_envelope(
    df: DataFrame,
    key: str,
    time: str,
    namespace: str,
    mapping: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the envelope fields without validating or dropping any rows.

    The id depends only on `namespace` and the row's unique `key`, so re-exporting a row yields
    a duplicate, not a new event. `mapping` supplies fields the table has under other names.
    """
    fields = {
        "event_id": stable_uuid(namespace, F.col(key)),
        "event_time": format_utc_timestamp(time),
        "schema_version": F.lit(SCHEMA_VERSION),
        **(mapping or {}),
    }
    return df.withColumns(
        {
            name: value.cast(ENVELOPE_SCHEMA[name].dataType)
            for name, value in fields.items()
        }
    )


def app_log_envelopes(app_log: DataFrame) -> DataFrame:
    """Add the envelope fields to an activity table matching `APP_LOG_SCHEMA`."""
    return to_envelope(app_log, key="log_id", time="logged_at", namespace="app_log")


def app_log_payloads(app_log: DataFrame) -> DataFrame:
    """Add `properties_json` to an activity table matching `APP_LOG_SCHEMA`."""
    property_columns = {
        "method": F.col("signup_method"),
        "success": F.col("login_success"),
        "feature_name": F.col("feature_name"),
        "action": F.col("action_name"),
        "duration_ms": F.col("duration_ms"),
        **object_keys(F.col("feature_name"), F.col("object_no")),
        "amount": F.col("amount"),
        "currency": F.col("currency"),
        "plan": F.col("plan_name"),
    }
    return pack_properties(app_log, property_columns)


def assign_session_ids(
    df: DataFrame, time: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Fill missing session ids with `sess-{user}-{start date}-{ordinal}`, and add `assigned`.

    Among a user's rows without an id, inactivity longer than `gap` starts a new session. Rows in
    the same `gap`-sized period always share a session, so only each period's first and last
    timestamps are sorted. At the default gap, that is at most a few dozen rows per user per day.
    """
    is_missing_id = ~F.coalesce(is_not_blank("session_id"), F.lit(False))
    df = df.withColumn(
        "assigned", is_missing_id & F.isnotnull("user_id") & F.isnotnull(time)
    )
    rows_to_fill = df.filter("assigned").withColumn("_period", period_number(time, gap))

    periods = rows_to_fill.groupBy("user_id", "_period").agg(
        *alias_columns(first=F.min(time), last=F.max(time))
    )
    user_window = Window.partitionBy("user_id").orderBy("_period")
    is_same_session = F.col("first") <= shift_timestamp(
        F.lag("last").over(user_window), gap
    )
    session_starts = periods.withColumn(
        "start", F.when(is_same_session, None).otherwise(F.col("first"))
    )
    sessions = session_starts.withColumn("start", F.max("start").over(user_window))

    start_date = utc_date("start")
    ordinal = F.dense_rank().over(
        Window.partitionBy("user_id", start_date).orderBy("start")
    )
    session_id = F.concat_ws("-", F.lit("sess"), "user_id", start_date, ordinal)
    session_ids = sessions.select("user_id", "_period", session_id.alias("session_id"))

    filled_rows = (
        rows_to_fill.drop("session_id")
        .join(session_ids, ["user_id", "_period"])
        .drop("_period")
    )
    return df.filter("not assigned").unionByName(filled_rows)
