"""Enforce a retention period: roll up expired events by user and month, then delete them."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.plans.summaries import SummarySpec
from eventweir.sources.dated_table import clean_table
from eventweir.sources.files import Location
from eventweir.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

# Distinct counts are not additive, so store a bitmap of active days and a platform set per month.
MONTHLY_SUMMARY = SummarySpec(
    keys=("user_id", "month_start"),
    measures={
        "expired_events": ("int(folded)", "sum(expired_events)"),
        "live_events": ("int(not folded)", "sum(live_events)"),
        "purchases": ("int(event_name = 'purchase')", "sum(purchases)"),
        "active_days": ("shiftleft(1L, day(event_date))", "bit_or(active_days)"),
        "platforms": (
            "array(platform)",
            "array_distinct(flatten(collect_set(platforms)))",
        ),
        "first_ts": ("event_ts", "min(first_ts)"),
        "last_ts": ("event_ts", "max(last_ts)"),
    },
    derived_keys={"month_start": "trunc(event_date, 'month')"},
)


def _summary(spark: SparkSession, summary_path: str) -> KeyedTable:
    completed_runs = Location(spark, f"{summary_path}/_finished").partition_values(
        "run"
    )
    return KeyedTable(
        spark,
        summary_path,
        MONTHLY_SUMMARY.schema(spark),
        MONTHLY_SUMMARY.keys,
        len(completed_runs),
    )


def expire_old_events(
    spark: SparkSession, clean_path: str, summary_path: str, cutoff: date
) -> int:
    """Roll up events dated before `cutoff` into the summary, delete them and return their count.

    The next summary version is written first but committed only after the deletion completes, so
    an interruption neither loses nor double-counts events. Late-arriving events for expired dates
    are rolled up on the next run.
    """
    Location(spark, clean_path).require("clean table")
    table = clean_table(spark, clean_path)
    table.finish_replacements()
    expired_events = table.read().filter(F.col("event_date") < cutoff)
    expired_counts = table.rows_per_date(expired_events)
    if expired_counts:
        summary = _summary(spark, summary_path)
        partial_aggregates = MONTHLY_SUMMARY.of_events(expired_events, folded=True)
        summary.write_next(
            MONTHLY_SUMMARY.combined(
                summary.rows_for(partial_aggregates).unionByName(partial_aggregates)
            )
        )
        table.empty_dates(
            expired_counts, confirm=f"{summary_path}/_finished/run={summary.versions}"
        )
    log.info("expired %d dates of %s", len(expired_counts), clean_path)
    return sum(expired_counts.values())


def monthly_activity(
    spark: SparkSession, clean_path: str, summary_path: str
) -> DataFrame:
    """Return all-time monthly activity per user, combining the summary with unexpired events."""
    live_aggregates = MONTHLY_SUMMARY.of_events(clean_table(spark, clean_path).read())
    monthly_totals = MONTHLY_SUMMARY.combined(
        _summary(spark, summary_path).read().unionByName(live_aggregates)
    )
    distinct_counts = {
        "active_days": F.bit_count("active_days"),
        "platforms": F.size("platforms"),
    }
    return monthly_totals.withColumns(distinct_counts)
