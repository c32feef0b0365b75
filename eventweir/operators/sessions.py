"""Session summaries, engagement metrics and concurrency metrics.

A session consists of the events with the same user ID and session ID. Signups are excluded: they
carry a session ID, but their timestamps are often hours away from that session.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns, named_struct, explode_structs
from eventweir.functions.times import utc_date
from eventweir.operators.payloads import has_event_name
from eventweir.operators.periods import fill_gaps
from eventweir.operators.timeline import (
    MAX_GROUP_ROWS,
    GroupWindow,
    count_before,
    transform_and_union,
    split_by_size,
)
from eventweir.schema import EVENT_ORDER, SESSION_KEY
from eventweir.sources.scratch import written

SECONDS_PER_HOUR = 3600


def session_events(events: DataFrame) -> DataFrame:
    """Return the events that belong to sessions, which excludes signups."""
    return events.filter(~has_event_name("signup"))


def session_spans(events: DataFrame) -> DataFrame:
    """Return the `start_ts` and `end_ts` of each session."""
    span_aggs = alias_columns(start_ts=F.min("event_ts"), end_ts=F.max("event_ts"))
    return session_events(events).groupBy(*SESSION_KEY).agg(*span_aggs)


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its span, first platform, counts and `well_ordered` flag.

    The expected order is a login, feature uses, at most one purchase and a logout. It is checked
    with counts and min/max sort keys, so no session is collected or sorted in a single task.
    """
    sort_key = F.struct(*EVENT_ORDER)
    is_use = has_event_name("feature_use")
    is_purchase = has_event_name("purchase")
    sessions = (
        session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            *alias_columns(
                first=F.min(F.struct(*EVENT_ORDER, "event_name", "platform")),
                last=F.max(F.struct(*EVENT_ORDER, "event_name")),
                last_use=F.max(F.when(is_use, sort_key)),
                first_purchase=F.min(F.when(is_purchase, sort_key)),
                events=F.count("*"),
                feature_uses=F.count_if(is_use),
                purchases=F.count_if(is_purchase),
            )
        )
    )
    return sessions.selectExpr(
        *SESSION_KEY,
        "first.event_ts as start_ts",
        "last.event_ts as end_ts",
        "unix_seconds(last.event_ts) - unix_seconds(first.event_ts) as duration_seconds",
        "first.platform",
        "events",
        "feature_uses",
        "purchases",
        """first.event_name = 'login' and last.event_name = 'logout'
           and feature_uses > 0 and events = feature_uses + purchases + 2
           and (purchases = 0 or purchases = 1 and last_use < first_purchase) as well_ordered""",
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate engagement by session start date and platform, relative to all users ever seen."""
    sessions = summarize_sessions(events).withColumn(
        "session_date", utc_date("start_ts")
    )
    total_users = events.agg(F.count_distinct("user_id")).scalar()
    daily_metrics = sessions.groupBy("session_date", "platform").agg(
        *alias_columns(
            sessions=F.count("*"),
            active_users=F.count_distinct("user_id"),
            feature_uses_per_session=F.avg("feature_uses"),
            purchase_share=F.count_if(F.col("purchases") > 0) / F.count("*"),
        )
    )
    return daily_metrics.select(
        "session_date",
        "platform",
        "sessions",
        "active_users",
        (F.col("active_users") / total_users).alias("active_rate"),
        (F.col("sessions") / F.col("active_users")).alias("sessions_per_user"),
        "feature_uses_per_session",
        "purchase_share",
    )


def _count_overlaps(boundaries: DataFrame, window: GroupWindow) -> DataFrame:
    is_end = F.col("is_end")
    with_counts = window.annotate(
        boundaries, started=count_before(~is_end), ended=count_before(is_end)
    )
    return with_counts.groupBy(*SESSION_KEY).agg(
        *alias_columns(
            start_ts=F.min("at"),
            end_ts=F.max("at"),
            overlapping_sessions=F.max("started") - F.min("ended") - 1,
        )
    )


def overlapping_sessions(
    events: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return sessions that overlap other sessions of the same user, with their overlap counts.

    A sweep line avoids a self-join. A session overlaps those that start by its end, minus those
    that ended before its start, and both are running counts per user.
    """
    exploded_bounds = explode_structs(
        named_struct(at=F.col("start_ts"), is_end=False),
        named_struct(at=F.col("end_ts"), is_end=True),
    )
    boundaries = written(session_spans(events)).select(*SESSION_KEY, exploded_bounds)
    order_by = ("at", "is_end", "session_id")
    splits = split_by_size(
        boundaries, ["user_id"], order_by, max_group_rows=max_group_rows
    )
    return transform_and_union(splits, _count_overlaps).filter(
        "overlapping_sessions > 0"
    )


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Return each hour's peak concurrent session count and the first second it is reached.

    Session starts and ends are netted per second and accumulated within each hour. Carrying open
    sessions into the next hour then requires a global sort of only one row per hour.
    """
    start = F.unix_seconds("start_ts")
    end = F.unix_seconds("end_ts")

    def build_delta(epoch_seconds: Column, delay: int, opened: int, net: int) -> Column:
        hour = F.floor(epoch_seconds / SECONDS_PER_HOUR)
        offset = F.pmod(epoch_seconds, F.lit(SECONDS_PER_HOUR)) + delay
        return named_struct(hour=hour, offset=offset, opened=opened, net=net)

    # A session closes after its last second, but the decrement stays in that second's hour.
    deltas = explode_structs(
        build_delta(start, 0, opened=1, net=1), build_delta(end, 1, opened=0, net=-1)
    )
    per_second = (
        session_spans(events)
        .select(deltas)
        .groupBy("hour", "offset")
        .agg(*alias_columns(opened=F.sum("opened"), net=F.sum("net")))
        .withColumn(
            "rise", F.sum("net").over(Window.partitionBy("hour").orderBy("offset"))
        )
    )
    max_increase = F.greatest(F.max("rise"), F.lit(0))
    peak_offset = F.min_by("offset", F.struct(-F.col("rise"), "offset"))
    per_hour = per_second.groupBy("hour").agg(
        *alias_columns(
            opened=F.sum("opened"),
            net=F.sum("net"),
            rise=max_increase,
            offset=F.when(max_increase > 0, peak_offset).otherwise(0),
        )
    )
    open_at_hour_start = F.sum("net").over(Window.orderBy("hour")) - F.col("net")
    hour_start = F.col("hour") * SECONDS_PER_HOUR
    return fill_gaps(per_hour, "hour").select(
        *alias_columns(
            hour_start=F.timestamp_seconds(hour_start),
            sessions_started=F.col("opened"),
            peak_sessions=open_at_hour_start + F.col("rise"),
            peak_at=F.timestamp_seconds(hour_start + F.col("offset")),
        )
    )
