"""Event volume metrics: counts by dimension, hourly anomalies, bot traffic and double firing."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns, named_struct
from eventweir.functions.hashing import sha256_digest
from eventweir.functions.text import is_not_blank
from eventweir.functions.times import HOUR, period_number, period_start, shift_timestamp
from eventweir.operators.cleaning import clean_events
from eventweir.operators.periods import fill_gaps
from eventweir.operators.rules import DEFAULT_CONTRACT, EventContract
from eventweir.operators.timeline import (
    MAX_GROUP_ROWS,
    GroupWindow,
    transform_and_union,
    previous,
    split_by_size,
)
from eventweir.schema import EVENT_ORDER, SESSION_KEY

CUBE_DIMENSIONS = ("event_date", "event_name", "platform")
BASELINE_DAYS = 7
# Length of a per-user time bucket, as a multiple of the sliding window length.
WINDOWS_PER_BUCKET = 60


def daily_row_counts(lines: DataFrame) -> DataFrame:
    """Count non-blank raw lines per landing date, filling missing dates with zero."""
    daily_counts = lines.groupBy("landing_date").agg(
        *alias_columns(raw_rows=F.count_if(is_not_blank("raw_line")))
    )
    return fill_gaps(daily_counts, "landing_date")


def daily_event_counts(
    raw: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Count the valid, deduplicated events in `raw` by date, event name and platform."""
    # Payloads do not affect these counts, so blank them to reduce the shuffle size.
    events = clean_events(raw.withColumn("properties_json", F.lit("")), contract)
    return events.groupBy(*CUBE_DIMENSIONS).agg(*alias_columns(events=F.count("*")))


def event_cube(events: DataFrame) -> DataFrame:
    """Build a cube of exact event, user and session counts over date, event name and platform.

    `level` is a bitmask of the rolled-up dimensions: 4 for date, 2 for event name, 1 for platform.
    Aggregating by session and then by user avoids distinct aggregates, which would expand the
    rows again.
    """
    session_counts = events.groupBy(*SESSION_KEY, *CUBE_DIMENSIONS).count()
    level = F.col("level")
    masked_dimensions = {
        name: F.when(F.bit_get(level, F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    levels = F.explode(F.lit(list(range(2 ** len(CUBE_DIMENSIONS)))))
    group_keys = ("level", *CUBE_DIMENSIONS)
    return (
        # Each session has few rows. Partition by session first to avoid shuffling the 8x explode.
        session_counts.repartition(*SESSION_KEY)
        .withColumn("level", levels)
        .withColumns(masked_dimensions)
        .groupBy(*group_keys, *SESSION_KEY)
        .agg(*alias_columns(events=F.sum("count")))
        .groupBy(*group_keys, "user_id")
        .agg(*alias_columns(events=F.sum("events"), sessions=F.count("*")))
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                events=F.sum("events"), users=F.count("*"), sessions=F.sum("sessions")
            )
        )
    )


def hourly_volume_anomalies(
    events: DataFrame, factor: float = 4, min_baseline: int = 5
) -> DataFrame:
    """Compare each hour's event count with the median for that hour over the previous seven days.

    The status is `drop` or `surge` if the count is more than `factor` times below or above the
    baseline, and `unknown` if the baseline is incomplete or below `min_baseline`.
    """
    events_by_hour = events.groupBy(period_number("event_ts", HOUR).alias("hour"))
    hourly_counts = fill_gaps(
        events_by_hour.agg(*alias_columns(events=F.count("*"))), "hour"
    )

    same_hour_window = Window.partitionBy(F.pmod("hour", F.lit(24))).orderBy("hour")
    prior_counts = F.sort_array(
        F.collect_list("events").over(same_hour_window.rowsBetween(-BASELINE_DAYS, -1))
    )
    median = F.when(
        F.size(prior_counts) == BASELINE_DAYS, prior_counts[BASELINE_DAYS // 2]
    )

    volume = F.col("events")
    baseline = F.col("baseline")
    status = (
        F.when(baseline.isNull() | (baseline < min_baseline), "unknown")
        .when(volume * factor < baseline, "drop")
        .when(volume > baseline * factor, "surge")
        .otherwise("normal")
    )
    hour_start = period_start(F.col("hour"), HOUR)
    with_baseline = hourly_counts.select(
        *alias_columns(hour_start=hour_start, events=volume, baseline=median)
    )
    return with_baseline.withColumn("status", status)


def automated_traffic_users(
    events: DataFrame, min_events: int = 30, window_seconds: int = 60
) -> DataFrame:
    """Return users who send at least `min_events` events within any sliding window.

    Events are counted per user and second, then partitioned by user and time bucket. Rows near
    the end of a bucket are replicated into the next, so windows spanning a boundary are complete.
    """
    bucket_seconds = window_seconds * WINDOWS_PER_BUCKET
    lookback_seconds = window_seconds - 1
    second = F.col("second")
    source_bucket = F.floor(second / bucket_seconds)
    buckets = F.sequence(
        source_bucket, F.floor((second + lookback_seconds) / bucket_seconds)
    )
    sliding_window = (
        Window.partitionBy("user_id", "stretch")
        .orderBy("second")
        .rangeBetween(-lookback_seconds, 0)
    )
    rolling_counts = (
        events.groupBy("user_id", F.unix_seconds("event_ts").alias("second"))
        .count()
        .withColumn("stretch", F.explode(buckets))
        .withColumn("pace", F.sum("count").over(sliding_window))
        .filter(F.col("stretch") == source_bucket)
    )
    user_stats = rolling_counts.groupBy("user_id").agg(
        *alias_columns(
            peak_events=F.max("pace"),
            peak_at=F.timestamp_seconds(
                F.min_by(second, F.struct(-F.col("pace"), second))
            ),
            fast_events=F.sum(F.when(F.col("pace") >= min_events, F.col("count"))),
            events=F.sum("count"),
        )
    )
    return user_stats.filter(F.col("peak_events") >= min_events)


def double_fired_events(
    events: DataFrame,
    max_gap: timedelta = timedelta(seconds=2),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return events that duplicate another in the same session within `max_gap`, under a new ID."""
    content = named_struct(
        event_name=F.col("event_name"),
        platform=F.col("platform"),
        payload=sha256_digest("properties_json"),
    )
    fingerprints = events.select(*SESSION_KEY, *EVENT_ORDER, content.alias("content"))
    sort_keys = ("content", *EVENT_ORDER)

    def find_duplicates(df: DataFrame, window: GroupWindow) -> DataFrame:
        with_previous = window.annotate(df, before=previous(F.struct(*sort_keys)))
        has_same_content = F.col("content") == F.col("before.content")
        return with_previous.filter(
            has_same_content
            & (F.col("event_ts") <= shift_timestamp("before.event_ts", max_gap))
        )

    splits = split_by_size(
        fingerprints, SESSION_KEY, sort_keys, max_group_rows=max_group_rows
    )
    return transform_and_union(splits, find_duplicates).selectExpr(
        "event_id",
        "before.event_id as previous_event_id",
        "user_id",
        "content.event_name",
        "event_ts",
        "unix_seconds(event_ts) - unix_seconds(before.event_ts) as gap_seconds",
    )
