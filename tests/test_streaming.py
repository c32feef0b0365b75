"""Tests for the streaming jobs across micro-batch boundaries, restarts, and batch replays."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F

from eventweir.functions.times import EPOCH, to_micros
from eventweir.schema import CLEAN_EVENTS_SCHEMA, FEED_SCHEMA
from eventweir.sources import dated_table
from eventweir.sources.batch_log import BatchLog
from eventweir.sources.dated_table import DatePartitionedTable, clean_table
from eventweir.streaming import activity, feed
from eventweir.streaming.checkouts import CheckoutMonitor
from eventweir.streaming.logins import LoginMonitor
from eventweir.streaming.runner import read_stream, replay, run
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_at,
    column,
    date_at,
    make_delivery,
    make_event,
    make_df,
    stopped_at,
    make_feature_use_event,
)

MIDNIGHT = 14 * HOUR
BEFORE_1970 = int((EPOCH - timestamp_at(0)).total_seconds()) - 2 * HOUR


class StreamHarness:
    """Runs a streaming job with its own input and checkpoint directories."""

    def __init__(self, spark, base_dir, schema, job):
        self.spark = spark
        self.schema = schema
        self.job = job
        self.inbox = str(base_dir / "inbox")
        self.progress = str(base_dir / "progress")

    def deliver(self, *rows):
        """Append the rows to the input directory and run the job on all available input."""
        make_df(self.spark, self.schema, list(rows)).write.mode("append").parquet(
            self.inbox
        )
        return self.resume()

    def resume(self):
        writer = self.job(read_stream(self.spark, self.inbox, self.schema))
        return run(self.spark, writer, self.progress)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_clean_stream_deduplicates_and_routes_late_events_to_log(spark, tmp_path, out):
    late_path = str(tmp_path / "late")
    harness = StreamHarness(
        spark, tmp_path, FEED_SCHEMA, lambda df: feed.clean_stream(df, out, late_path)
    )
    with stopped_at(DatePartitionedTable, "append", after=True):
        harness.deliver(
            make_delivery(1, "a"),
            make_delivery(2, "clock ahead", 400 * DAY, delay=-400 * DAY),
            make_delivery(3, "late", delay=4 * DAY),
        )
    harness.deliver(make_delivery(4, "a", 30 * DAY), make_delivery(5, "b"))

    assert column(clean_table(spark, out).read()) == ["a", "b", "clock ahead"]
    assert column(feed.late_events(spark, late_path).read()) == ["late"]


def test_clean_stream_deduplicates_against_other_writers_without_rereading_ids(
    spark, tmp_path, out
):
    table = clean_table(spark, out)
    late_path = str(tmp_path / "late")
    table.overwrite(
        make_df(
            spark, CLEAN_EVENTS_SCHEMA, [make_event(f"old-{n}") for n in range(500)]
        )
    )
    harness = StreamHarness(
        spark, tmp_path, FEED_SCHEMA, lambda df: feed.clean_stream(df, out, late_path)
    )
    harness.deliver(make_delivery(1, "old-1", 99 * DAY), make_delivery(2, "new"))
    table.append(make_df(spark, CLEAN_EVENTS_SCHEMA, [make_event("merged")]))
    batches = harness.deliver(
        make_delivery(3, "old-2", 99 * DAY), make_delivery(4, "merged")
    )

    assert sum(batch.numInputRows for batch in batches) < 10
    assert table.read().count() == len(set(column(table.read()))) == 502


@pytest.mark.parametrize(
    "stop",
    [(DatePartitionedTable, "replace_dates", True), (dated_table, "write_files", True)],
)
def test_hourly_counts_are_idempotent_on_batch_replay(spark, tmp_path, out, stop):
    harness = StreamHarness(
        spark, tmp_path, FEED_SCHEMA, lambda df: feed.hourly_counts_stream(df, out)
    )
    with stopped_at(*stop):
        harness.deliver(
            make_delivery(2, "a", HOUR),
            make_delivery(1, "a"),
            make_delivery(3, "b", delay=2 * HOUR),
        )
    harness.deliver(
        make_delivery(1, "a"), make_delivery(4, "b", DAY), make_delivery(5, "c")
    )
    counts_df = (
        feed.hourly_counts_table(spark, out).read().select("events", "late_events")
    )
    assert [tuple(row) for row in counts_df.collect()] == [(3, 1)]


def test_replay_balances_batch_sizes_despite_outlier_timestamp(spark, tmp_path):
    rows = [
        make_event("reset", BEFORE_1970),
        *(make_event(str(n), n * DAY // 10) for n in range(300)),
    ]
    batch_sizes = []

    def record_batch_sizes(stream_df):
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )

    replay(
        make_df(spark, CLEAN_EVENTS_SCHEMA, rows),
        F.unix_date("event_date"),
        record_batch_sizes,
        str(tmp_path),
    )
    assert sum(batch_sizes) == 301 and all(90 <= size <= 110 for size in batch_sizes)


def test_quarantine_stream_routes_each_delivery_to_exactly_one_output(
    spark, tmp_path, out
):
    accepted_path = str(tmp_path / "accepted")
    harness = StreamHarness(
        spark,
        tmp_path,
        FEED_SCHEMA,
        lambda df: feed.quarantine_stream(df, out, accepted_path),
    )
    with stopped_at(BatchLog, "write", after=True):
        harness.deliver(make_delivery(1), make_delivery(2, user_id=None))
    harness.deliver(make_delivery(3))

    assert column(
        feed.quarantined_deliveries_log(spark, out).read(), "delivery_id"
    ) == [2]
    assert column(
        feed.accepted_deliveries_log(spark, accepted_path).read(), "delivery_id"
    ) == [1, 3]


def test_revenue_restates_past_dates_and_is_idempotent_on_batch_replay(
    spark, tmp_path, out
):
    delivery_ids = count()

    def make_purchase(event_id, offset_seconds, amount):
        payload = f'{{"amount":{amount}}}'
        return make_delivery(
            next(delivery_ids),
            event_id,
            offset_seconds,
            event_name="purchase",
            properties=payload,
        )

    harness = StreamHarness(
        spark, tmp_path, FEED_SCHEMA, lambda df: feed.revenue_stream(df, out)
    )
    with stopped_at(DatePartitionedTable, "replace_dates", after=True):
        harness.deliver(make_purchase("a", 0, 1), make_purchase("b", DAY, 10))
    harness.deliver(make_purchase("a", DAY, 100), make_purchase("late", 0, 1000))

    revenue_rows = feed.revenue_table(spark, out).read().collect()
    assert sorted(map(tuple, revenue_rows)) == [
        (date_at(0), None, 2, 1001),
        (date_at(1), None, 1, 10),
    ]


def test_live_users_are_deduplicated_across_batches(spark, tmp_path, out):
    harness = StreamHarness(
        spark,
        tmp_path,
        CLEAN_EVENTS_SCHEMA,
        lambda df: activity.live_users_stream(df, out),
    )
    harness.deliver(make_event("a"), make_event("b", user_id=-(2**40)))
    harness.deliver(make_event("c", 1))
    windows = activity.read_live_users(spark, out).select("events", "users").collect()
    assert [tuple(window) for window in windows] == [(3, 2)] * 4


def test_live_users_include_arbitrarily_old_and_late_events(spark, tmp_path, out):
    harness = StreamHarness(
        spark,
        tmp_path,
        CLEAN_EVENTS_SCHEMA,
        lambda df: activity.live_users_stream(df, out),
    )
    harness.deliver(make_event("a", 9 * DAY), make_event("reset clock", BEFORE_1970))
    harness.deliver(make_event("straggler"))
    assert column(activity.read_live_users(spark, out), "events") == [1] * 12
    assert (
        activity.read_live_users(spark, out, since=timestamp_at(9 * DAY)).count() == 1
    )


def test_late_events_merge_and_extend_stored_visits_of_any_age(spark, tmp_path, out):
    harness = StreamHarness(
        spark, tmp_path, CLEAN_EVENTS_SCHEMA, lambda df: activity.visits_stream(df, out)
    )
    multi_day_visit_events = [
        make_event(str(n), n * 30 * MINUTE, user_id=8) for n in range(200)
    ]
    harness.deliver(
        make_event("a", MIDNIGHT - 5),
        make_event("b", MIDNIGHT - 5 + HOUR),
        *multi_day_visit_events,
    )
    harness.deliver(make_event("weeks later", 20 * DAY))
    assert column(activity.read_visits(spark, out), "events") == [1, 1, 1, 200]
    unaffected_partition_files = set(
        (tmp_path / "out" / f"end_date={date_at(20)}").iterdir()
    )

    with stopped_at(DatePartitionedTable, "replace_dates", after=True):
        harness.deliver(
            make_event("between", MIDNIGHT - 5 + 30 * MINUTE),
            make_event("inside", 1, user_id=8),
            make_event("reset clock", BEFORE_1970),
        )
    harness.resume()
    assert column(activity.read_visits(spark, out), "events") == [1, 1, 3, 201]
    assert (
        set((tmp_path / "out" / f"end_date={date_at(20)}").iterdir())
        == unaffected_partition_files
    )


def epoch_micros_at(offset_seconds: int) -> int:
    return to_micros(timestamp_at(offset_seconds) - EPOCH)


def test_checkouts_are_evaluated_only_when_no_purchase_can_still_arrive(
    spark, tmp_path, out
):
    monitor = CheckoutMonitor(spark, out)
    harness = StreamHarness(spark, tmp_path, CLEAN_EVENTS_SCHEMA, monitor.stream)
    harness.deliver(
        make_feature_use_event("paid out of order", 0, "checkout"),
        make_feature_use_event("abandoned", 5 * HOUR, "checkout"),
        make_feature_use_event("paid after midnight", MIDNIGHT - 5, "checkout"),
    )
    assert column(monitor.alerts()) == []

    harness.deliver(
        make_event("p1", 10, "purchase"),
        make_event("p2", MIDNIGHT + 5, "purchase"),
        make_feature_use_event("abandoned today", MIDNIGHT + HOUR, "checkout"),
        make_feature_use_event("undecided", MIDNIGHT + 2 * HOUR, "checkout"),
    )
    with stopped_at(BatchLog, "write", after=True):
        monitor.judge_through(epoch_micros_at(MIDNIGHT))
    monitor.judge_through(epoch_micros_at(MIDNIGHT))
    assert column(monitor.alerts()) == ["abandoned"]
    monitor.close_input()
    assert column(monitor.alerts()) == ["abandoned", "abandoned today"]
    harness.deliver(make_event("next day", MIDNIGHT + DAY))
    monitor.judge_through(epoch_micros_at(MIDNIGHT + DAY))
    assert column(monitor.alerts()) == ["abandoned", "abandoned today", "undecided"]


def test_future_timestamp_neither_triggers_nor_suppresses_alerts(spark, tmp_path, out):
    monitor = CheckoutMonitor(spark, out)
    harness = StreamHarness(spark, tmp_path, CLEAN_EVENTS_SCHEMA, monitor.stream)
    harness.deliver(
        make_feature_use_event("paid", 0, "checkout"),
        make_event("clock ahead", 2 * DAY),
    )
    monitor.judge_through(epoch_micros_at(MIDNIGHT - DAY))
    harness.deliver(
        make_event("purchase", 10, "purchase"),
        make_feature_use_event("abandoned", HOUR, "checkout"),
    )
    monitor.judge_through(epoch_micros_at(MIDNIGHT))
    assert column(monitor.alerts()) == ["abandoned"]


def test_late_checkouts_are_evaluated_against_stored_signals(
    spark, tmp_path, out, caplog
):
    monitor = CheckoutMonitor(spark, out)
    # A negative delay marks all of the test's dates as complete, regardless of when the test runs.
    harness = StreamHarness(
        spark,
        tmp_path,
        CLEAN_EVENTS_SCHEMA,
        lambda df: monitor.stream(df, -timedelta(9999)),
    )
    harness.deliver(
        make_event("purchase", 10, "purchase"),
        make_feature_use_event("on time", HOUR, "checkout"),
    )
    harness.deliver(make_event("much later", 9 * DAY))
    assert "already judged" not in caplog.text
    harness.deliver(
        make_feature_use_event("paid", 0, "checkout"),
        make_feature_use_event("late", 11, "checkout"),
    )
    assert "already judged" in caplog.text
    assert column(monitor.alerts()) == ["late", "on time"]


def test_login_failures_span_midnight_and_count_toward_only_one_alert(
    spark, tmp_path, out
):
    def make_login_attempts(success: bool, *offsets_seconds: int) -> list[dict]:
        return [
            make_event(str(s), MIDNIGHT + s, "login", {"success": success})
            for s in offsets_seconds
        ]

    monitor = LoginMonitor(spark, out)
    harness = StreamHarness(spark, tmp_path, CLEAN_EVENTS_SCHEMA, monitor.stream)
    harness.deliver(*make_login_attempts(False, -1800, -1799, -9, -8))
    monitor.judge_through(epoch_micros_at(MIDNIGHT) - 1)
    with stopped_at(BatchLog, "write", after=True):
        harness.deliver(*make_login_attempts(True, 1, 2))
    harness.resume()
    for _ in range(2):
        monitor.close_input()
    assert monitor.alerts().select("event_id", "failures").collect() == [("1", 3)]
