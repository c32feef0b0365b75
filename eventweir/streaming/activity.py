"""Streaming active user and visit aggregations over clean events, even late or future-dated ones.

Each micro-batch yields partial aggregates that merge with the stored ones, so there is no watermark
and no row is dropped. The source must be append-only: a rewritten partition would be reprocessed.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventweir.functions.frames import alias_columns
from eventweir.functions.times import (
    period_number,
    period_start,
    shift_timestamp,
    utc_date,
)
from eventweir.operators.envelope import SESSION_GAP
from eventweir.operators.payloads import has_event_name
from eventweir.operators.sessions import session_events
from eventweir.schema import BIGINT, DATE, STRING, TIMESTAMP, build_schema
from eventweir.sources.batch_log import BatchLog
from eventweir.sources.dated_table import DatePartitionedTable
from eventweir.streaming.upserts import upsert_batch

LIVE_USERS_INTERVAL = timedelta(minutes=15)

VISITS_SCHEMA = build_schema(
    user_id=BIGINT,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
    events=BIGINT,
    purchases=BIGINT,
)
# `seen` is a bitmap in which bit n represents user ID `64 * id_block + n`.
PRESENCE_SCHEMA = build_schema(
    step_start=TIMESTAMP, platform=STRING, id_block=BIGINT, events=BIGINT, seen=BIGINT
)


def live_users_stream(events: DataFrame, path: str) -> DataStreamWriter:
    """Record the exact set of active users per platform and 15-minute interval.

    Users are encoded as bitmaps of 64 IDs each, so stored rows have a fixed size and events from
    high-volume users are pre-aggregated before the shuffle.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        step_start = period_start(
            period_number("event_ts", LIVE_USERS_INTERVAL), LIVE_USERS_INTERVAL
        )
        group_keys = alias_columns(
            step_start=step_start, id_block=F.shiftright("user_id", 6)
        )
        user_bitmap = F.expr("bit_or(shiftleft(1L, int(user_id & 63)))")
        bitmaps_df = batch_df.groupBy("platform", *group_keys).agg(
            *alias_columns(events=F.count("*"), seen=user_bitmap)
        )
        BatchLog(batch_df.sparkSession, path, PRESENCE_SCHEMA).write(
            bitmaps_df, batch_id
        )

    return events.writeStream.foreachBatch(process_batch)


def read_live_users(
    spark: SparkSession, path: str, window_steps: int = 4, since: datetime | None = None
) -> DataFrame:
    """Count events and distinct users per platform and sliding window.

    Each window spans `window_steps` 15-minute intervals. If `since` is given, only windows
    starting at or after it are returned.
    """

    def is_recent(start_column: str) -> Column:
        return F.lit(True) if since is None else F.col(start_column) >= since

    window_starts = F.array(
        *(
            shift_timestamp("step_start", -offset * LIVE_USERS_INTERVAL)
            for offset in range(window_steps)
        )
    )
    window_end = shift_timestamp(
        "window_start", window_steps * LIVE_USERS_INTERVAL
    ).alias("window_end")
    return (
        BatchLog(spark, path, PRESENCE_SCHEMA)
        .read()
        .filter(is_recent("step_start"))
        .withColumn("window_start", F.explode(window_starts))
        .filter(is_recent("window_start"))
        .groupBy("window_start", "platform", "id_block")
        .agg(*alias_columns(events=F.sum("events"), seen=F.bit_or("seen")))
        .groupBy("window_start", window_end, "platform")
        .agg(*alias_columns(events=F.sum("events"), users=F.sum(F.bit_count("seen"))))
    )


def _visits_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, path, build_schema(VISITS_SCHEMA, end_date=DATE), "end_date"
    )


def _aggregate_intervals(pieces: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate to one interval per user and group, from the earliest start to the latest end."""
    aggregations = alias_columns(
        start_ts=F.min("start_ts"),
        end_ts=F.max("end_ts"),
        events=F.sum("events"),
        purchases=F.sum("purchases"),
        end_date=utc_date(F.max("end_ts")),
    )
    return (
        pieces.withColumn("group", group_key)
        .groupBy("user_id", "group")
        .agg(*aggregations)
        .drop("group")
    )


def _merge_intervals(pieces: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's intervals that overlap or are at most `gap` apart."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = pieces.withColumn(
        "opens", F.col("start_ts") > shift_timestamp(prev_max_end, gap)
    )
    return _aggregate_intervals(flagged_df, F.count_if("opens").over(user_window))


def _get_affected_dates(
    table: DatePartitionedTable, gap: timedelta, pieces: DataFrame
) -> set[str]:
    """Return dates within `gap` of an interval, plus end dates of stored visits that span them."""
    first_date = utc_date(shift_timestamp("start_ts", -gap))
    last_date = utc_date(shift_timestamp("end_ts", gap))
    nearby_dates = table.rows_per_date(
        pieces.select(F.explode(F.sequence(first_date, last_date)).alias("end_date"))
    )
    # Date strings sort chronologically, except for those with a signed year.
    later_dates = {
        day
        for day in table.dates()
        if day > min(nearby_dates, default=day) or day.startswith("+")
    }
    date_array = F.lit(list(nearby_dates)).cast("array<date>")
    spans_nearby_date = F.exists(
        date_array, lambda day: day.between(utc_date("start_ts"), F.col("end_date"))
    )
    overlapping_visits = table.read_dates(later_dates - nearby_dates.keys()).filter(
        spans_nearby_date
    )
    return nearby_dates.keys() | table.rows_per_date(overlapping_visits).keys()


def visits_stream(
    events: DataFrame, path: str, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Sessionize events into a table of user visits, split by inactivity longer than `gap`.

    A user's events in one time bucket of length `gap` always belong to the same visit. They are
    pre-aggregated, so at most one interval per user and bucket is sorted, regardless of volume.
    """
    table = _visits_table(events.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_ts = F.col("event_ts")
        purchase_count = has_event_name("purchase").cast("int")
        interval_cols = alias_columns(
            start_ts=event_ts, end_ts=event_ts, events=1, purchases=purchase_count
        )
        intervals = session_events(batch_df).select("user_id", *interval_cols)
        upsert_batch(
            table,
            batch_id,
            _aggregate_intervals(intervals, period_number("start_ts", gap)),
            partial(_merge_intervals, gap=gap),
            partial(_get_affected_dates, table, gap),
        )

    return events.writeStream.foreachBatch(process_batch)


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored visits, including those that may still be extended."""
    return _visits_table(spark, path).read().drop("end_date")
