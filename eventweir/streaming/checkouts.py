"""Abandoned checkout detection and alerting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import prepare_skew_join, alias_columns
from eventweir.functions.times import to_micros, period_number, shift_timestamp
from eventweir.operators.payloads import extract_properties, has_event_name
from eventweir.schema import SESSION_KEY, STRING, TIMESTAMP, build_schema
from eventweir.streaming.monitor import SUBJECT_SCHEMA, AlertMonitor


def find_abandoned_checkouts(
    checkouts: DataFrame, purchases: DataFrame, timeout: timedelta = AlertMonitor.reach
) -> DataFrame:
    """Return checkouts not followed by a purchase in the same session within `timeout`.

    Events are grouped into time buckets of length `timeout`. Only the last purchase in a checkout's
    bucket and the first in the next need checking, so each checkout joins to at most one row.
    """
    bucket = period_number("event_ts", timeout)
    event_ts = F.col("event_ts")
    purchase_bounds = (
        purchases.withColumn("period", F.explode(F.array(bucket, bucket - 1)))
        .groupBy(*SESSION_KEY, "period")
        .agg(
            *alias_columns(
                last_here=F.max(F.when(bucket == F.col("period"), event_ts)),
                first_next=F.min(F.when(bucket > F.col("period"), event_ts)),
            )
        )
    )
    is_converted = (F.col("last_here") >= event_ts) | (
        F.col("first_next") <= shift_timestamp(event_ts, timeout)
    )
    return (
        checkouts.withColumn("period", bucket)
        .join(prepare_skew_join(purchase_bounds), [*SESSION_KEY, "period"], "left")
        .filter(~is_converted.eqNullSafe(True))
        .select(checkouts.columns)
    )


class CheckoutMonitor(AlertMonitor):
    """Alerts on checkouts not followed by a purchase in the same session within `reach`."""

    signal_columns = build_schema(SUBJECT_SCHEMA, event_name=STRING, event_ts=TIMESTAMP)
    alert_columns = build_schema(SUBJECT_SCHEMA, checkout_ts=TIMESTAMP)

    def signals_of(self, events: DataFrame) -> DataFrame:
        events = extract_properties(events, "feature_name", only="feature_use")
        return events.filter(
            has_event_name("purchase") | (F.col("feature_name") == "checkout")
        )

    def is_decided(self, watermark: int) -> Column:
        return F.unix_micros("event_ts") < watermark - to_micros(self.reach)

    def alerts_of(self, signals: DataFrame) -> DataFrame:
        checkouts = signals.filter(has_event_name("feature_use") & F.col("is_due"))
        abandoned_df = find_abandoned_checkouts(
            checkouts, signals.filter(has_event_name("purchase")), self.reach
        )
        return abandoned_df.withColumnRenamed("event_ts", "checkout_ts")
