"""Data quality reports on a producer's feed: invalid, duplicate, late and already stored events."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import create_literal_df, alias_columns, named_struct
from eventweir.functions.hashing import sha256_digest
from eventweir.functions.text import is_not_blank
from eventweir.functions.times import utc_date
from eventweir.operators.cleaning import (
    get_first_deliveries,
    prefilter_by_keys,
    standardize,
    filter_valid_events,
)
from eventweir.operators.periods import scalar_max
from eventweir.operators.rules import DEFAULT_CONTRACT, EventContract
from eventweir.schema import BIGINT, ENVELOPE_SCHEMA, STRING, build_schema


def rule_failure_rates(
    feed: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule, per received date."""
    failures = contract.failures()
    failure_patterns = (
        standardize(feed, contract)
        .groupBy(*alias_columns(received_date=utc_date("received_at"), **failures))
        .count()
    )
    by_rule = failure_patterns.withColumn(
        "rules_failed", reduce(add, (F.col(name).cast("int") for name in failures))
    ).unpivot(
        ["received_date", "count", "rules_failed"],
        list(failures),
        "rule_name",
        "failed",
    )

    failed_rows = F.when(F.col("failed"), F.col("count")).otherwise(0)
    totals = by_rule.groupBy("received_date", "rule_name").agg(
        *alias_columns(
            total_rows=F.sum("count"),
            failed_rows=F.sum(failed_rows),
            sole_failures=F.sum(
                F.when(F.col("rules_failed") == 1, failed_rows).otherwise(0)
            ),
        )
    )
    return totals.withColumn("failure_rate", F.col("failed_rows") / F.col("total_rows"))


def duplicate_event_report(
    feed: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Report event ids with multiple valid deliveries, and flag conflicting duplicates."""
    content_columns = (
        "event_name",
        "platform",
        "user_id",
        "event_time",
        "session_id",
        "event_date",
    )
    versions = (
        filter_valid_events(feed, contract)
        .groupBy("event_id", *content_columns, sha256_digest("properties_json"))
        .agg(
            *alias_columns(
                copies=F.count("*"),
                first=F.min("received_at"),
                last=F.max("received_at"),
            )
        )
    )
    report = versions.groupBy("event_id").agg(
        *alias_columns(
            copies=F.sum("copies"),
            versions=F.count("*"),
            conflicting=F.count("*") > 1,
            # The set is bounded by the number of dates, and a distinct count would add a shuffle.
            event_dates=F.size(F.collect_set("event_date")).cast("long"),
            first_received=F.min("first"),
            last_received=F.max("last"),
        )
    )
    return report.filter("copies > 1")


def late_arrival_profile(
    feed: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Compute the distribution of days between event date and first delivery, per platform."""
    lags = filter_valid_events(feed, contract).select(
        "event_id",
        "delivery_id",
        "platform",
        F.datediff(utc_date("received_at"), "event_date").alias("lag_days"),
    )
    counts = (
        get_first_deliveries(lags)
        .groupBy("platform", "lag_days")
        .agg(*alias_columns(events=F.count("*")))
    )
    platform_window = Window.partitionBy("platform")
    share = F.sum("events").over(platform_window.orderBy("lag_days")) / F.sum(
        "events"
    ).over(platform_window)
    return counts.withColumn("cumulative_share", share)


def profile_feed_columns(
    feed: DataFrame, columns: Sequence[str] = (*ENVELOPE_SCHEMA.names, "properties")
) -> DataFrame:
    """Profile each column: null, blank and distinct counts, max length and most frequent value."""
    string_values = feed.select(*(F.col(name).cast("string") for name in columns))
    value_counts = (
        string_values.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # A zero-count row per column keeps every column in the report when the feed is empty.
    placeholders = create_literal_df(
        feed.sparkSession,
        [(name, None, 0) for name in columns],
        build_schema(column_name=STRING, value=STRING, count=BIGINT),
    )

    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), named_struct(rank=-count, value=value))
    )
    return (
        value_counts.unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            *alias_columns(
                null_rows=F.sum(F.when(value.isNull(), count).otherwise(0)),
                blank_rows=F.sum(F.when(~is_not_blank(value), count).otherwise(0)),
                distinct_values=F.count(value),
                max_length=F.max(F.length(value)),
                top_value=most_frequent["value"],
                top_rows=F.zeroifnull(-most_frequent["rank"]),
            )
        )
    )


def reconcile_feed_with_history(
    feed: DataFrame, history: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Compare delivered events with `history` and label them `same`, `different` or `missing`.

    An unmatched event is missing only if it is dated on or before the latest date in `history`.
    """
    content = F.struct("event_name", "event_ts", "user_id", "session_id", "platform")
    delivered = get_first_deliveries(
        filter_valid_events(feed, contract).select(
            "event_id",
            "delivery_id",
            *alias_columns(feed_date=F.col("event_date"), sent=content)
        )
    )
    stored = prefilter_by_keys(history, feed, feed.count()).select(
        "event_id", *alias_columns(stored_date=F.col("event_date"), stored=content)
    )
    status = (
        F.when(F.col("sent") == F.col("stored"), "same")
        .when(F.isnotnull("stored"), "different")
        .when(F.col("feed_date") <= scalar_max(history), "missing")
    )
    return (
        delivered.join(stored, "event_id", "left")
        .select("event_id", "feed_date", "stored_date", status.alias("status"))
        .filter("status is not null")
    )
