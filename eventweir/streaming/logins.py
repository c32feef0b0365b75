"""Alerts for logins that succeed right after repeated failures, a sign of a brute-force attack."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns
from eventweir.functions.times import shift_timestamp
from eventweir.operators.payloads import select_events_by_name
from eventweir.operators.timeline import (
    MAX_GROUP_ROWS,
    GroupWindow,
    count_before,
    following,
    transform_and_union,
    previous,
    split_by_size,
)
from eventweir.schema import BIGINT, BOOLEAN, TIMESTAMP, build_schema
from eventweir.streaming.monitor import SUBJECT_SCHEMA, AlertMonitor


def _compute_failure_streaks(rows: DataFrame, window: GroupWindow) -> DataFrame:
    """For each success, count failures since the later of its marker and the previous success."""
    is_failure = ~F.col("success")
    is_attempt = F.col("is_attempt")
    successes = window.annotate(
        rows,
        failed=count_before(is_failure),
        next_failure=following(F.when(is_failure, F.col("at"))),
    ).filter("success")
    failure_stats = F.struct("failed", "next_failure")
    lagged_df = window.annotate(
        successes, last_success=previous(F.when(is_attempt, failure_stats))
    )
    streak_start = F.max(
        F.when(is_attempt, F.col("last_success")).otherwise(failure_stats)
    )
    return lagged_df.groupBy(*SUBJECT_SCHEMA.names).agg(
        *alias_columns(
            login_ts=F.max("at"),
            failures=F.max("failed") - streak_start["failed"],
            first_failure_ts=streak_start["next_failure"],
        )
    )


def count_failures_before_logins(
    attempts: DataFrame,
    lookback: timedelta = AlertMonitor.reach,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Count the user's consecutive failures within `lookback` before each successful login.

    To avoid a self-join, each success adds a marker row at the start of its lookback window.
    The failures are then derived from running counts per user.
    """
    timestamps = F.when(
        F.col("success"), F.array("event_ts", shift_timestamp("event_ts", -lookback))
    )
    order_by = ("at", "is_attempt", "event_id")
    exploded_df = attempts.select(
        *SUBJECT_SCHEMA.names,
        "success",
        F.posexplode(timestamps.otherwise(F.array("event_ts"))).alias("place", "at"),
    ).withColumn("is_attempt", F.col("place") == 0)
    splits = split_by_size(exploded_df, ["user_id"], order_by, attempts, max_group_rows)
    return transform_and_union(splits, _compute_failure_streaks)


@dataclass(frozen=True)
class LoginMonitor(AlertMonitor):
    """Alerts on each login that succeeds after at least `min_failures` failures within `reach`."""

    min_failures: int = 3

    signal_columns = build_schema(SUBJECT_SCHEMA, event_ts=TIMESTAMP, success=BOOLEAN)
    alert_columns = build_schema(
        SUBJECT_SCHEMA, login_ts=TIMESTAMP, failures=BIGINT, first_failure_ts=TIMESTAMP
    )

    def signals_of(self, events: DataFrame) -> DataFrame:
        return select_events_by_name(events, "login", "success").filter(
            "success is not null"
        )

    def is_decided(self, watermark: int) -> Column:
        return F.unix_micros("event_ts") <= watermark

    def alerts_of(self, signals: DataFrame) -> DataFrame:
        logins = count_failures_before_logins(signals, self.reach)
        suspicious_logins = logins.filter(F.col("failures") >= self.min_failures)
        return suspicious_logins.join(
            signals.filter("success and is_due"), "event_id", "left_semi"
        )
