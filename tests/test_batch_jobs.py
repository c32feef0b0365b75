"""Tests for the persisted output of batch jobs, including reruns after an interruption."""

import shutil
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventweir.plans import loading, maintenance, refresh, retention, summaries
from eventweir.schema import (
    APP_LOG_SCHEMA,
    CLEAN_EVENTS_SCHEMA,
    ERASURE_REQUESTS_SCHEMA,
    FEED_SCHEMA,
    RAW_LINES_SCHEMA,
)
from eventweir.sources import dated_table, raw_zone
from eventweir.sources.dated_table import DatePartitionedTable, clean_table
from eventweir.sources.keyed_table import KeyedTable
from tests.builders import (
    DAY,
    activity,
    timestamp_at,
    column,
    list_data_files,
    date_at,
    make_delivery,
    make_event,
    make_df,
    make_line,
    count_rows_read,
    stopped_at,
    text_line,
)
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return clean_table(spark, str(tmp_path / "clean"))


def list_partition_files(tmp_path, day_offset):
    files = list_data_files(tmp_path / "clean")
    return {
        file
        for file in files
        if file.parent.name == f"event_date={date_at(day_offset)}"
    }


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def test_load_interrupted_before_ledger_write_reruns_without_duplicates(
    spark, table, tmp_path
):
    raw_path = str(tmp_path / "raw")
    ledger_path = str(tmp_path / "ledger")
    lines = [
        make_line("a"),
        make_line("a"),
        make_line("b", DAY),
        make_line("a", landed=1),
        make_line("late", landed=1),
    ]
    raw_zone.write_lines(
        make_df(spark, RAW_LINES_SCHEMA, [*lines, make_line(None, landed=2)]), raw_path
    )

    with stopped_at(DatePartitionedTable, "append", after=True):
        loading.load_landing_days(
            spark, raw_path, table.path, ledger_path, before=date_at(1)
        )
    assert loading.load_landing_days(spark, raw_path, table.path, ledger_path) == [
        date_at(0),
        date_at(1),
        date_at(2),
    ]
    assert loading.load_landing_days(spark, raw_path, table.path, ledger_path) == []

    assert column(table.read()) == ["a", "b", "late"]
    assert collect_sorted(loading.read_ledger(spark, ledger_path)) == [
        (date_at(0), 3, 3, 2, 2),
        (date_at(1), 2, 2, 1, 3),
        (date_at(2), 1, 0, 0, 3),
    ]


def test_quality_gate_quarantines_entire_day_only_above_threshold(
    spark, table, tmp_path
):
    above_threshold = [
        make_line("0"),
        make_line("only here"),
        make_line(None),
        text_line(" "),
    ]
    at_threshold = [
        *(make_line(str(n), landed=1) for n in range(19)),
        make_line(None, landed=1),
    ]
    lines_df = make_df(spark, RAW_LINES_SCHEMA, above_threshold + at_threshold)
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        assert collect_sorted(
            loading.gate_landing_days(lines_df, table.path, quarantine_path)
        ) == [
            (date_at(0), 3, 1, "held", 0),
            (date_at(1), 20, 1, "published", 19),
        ]
    assert table.read().count() == 19
    assert_same_rows(
        collect_rows(raw_zone.read_lines(spark, quarantine_path)), above_threshold
    )


def test_merge_inserts_only_new_ids_and_leaves_other_partitions_unchanged(
    spark, table, tmp_path
):
    table.overwrite(
        make_df(spark, CLEAN_EVENTS_SCHEMA, [make_event("a"), make_event("b", DAY)])
    )
    unaffected_files = list_partition_files(tmp_path, 1)
    deliveries = [
        make_delivery(1, "a", DAY),
        make_delivery(2, "c"),
        make_delivery(3, "c", DAY),
        make_delivery(4, ""),
    ]

    assert loading.merge_new_events(
        make_df(spark, FEED_SCHEMA, deliveries), table.path
    ) == (1, 1, 1, 1)
    assert loading.merge_new_events(
        make_df(spark, FEED_SCHEMA, deliveries), table.path
    ) == (0, 2, 1, 1)
    stored_df = loading.read_with_origin(spark, table.path).select(
        "event_id", "event_date", "origin"
    )
    assert collect_sorted(stored_df) == [
        ("a", date_at(0), "stored"),
        ("b", date_at(1), "stored"),
        ("c", date_at(0), "new"),
    ]
    assert list_partition_files(tmp_path, 1) == unaffected_files


def test_missing_path_is_not_treated_as_empty_table(spark, tmp_path):
    missing_path = str(tmp_path / "typo")
    output_path = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="no clean table"):
        maintenance.erase_user_events(
            make_df(spark, ERASURE_REQUESTS_SCHEMA, []), missing_path, output_path
        )
    with pytest.raises(FileNotFoundError, match="no raw zone"):
        loading.load_landing_days(spark, missing_path, output_path, output_path)
    with pytest.raises(FileNotFoundError, match="no summary table"):
        profiles_table = summaries.SummaryTable(
            spark, missing_path, summaries.PROFILE_SUMMARY
        )
        profiles_table.fold(make_df(spark, FEED_SCHEMA, []))


def test_app_log_import_is_idempotent(spark, table):
    log_df = make_df(
        spark, APP_LOG_SCHEMA, [activity(1), activity(2, platform="tv"), activity(3, 5)]
    )
    assert loading.import_app_log(log_df, table.path) == (3, 1, 2)
    assert loading.import_app_log(log_df, table.path) == (3, 1, 0)


def test_backfill_rebuilds_only_partitions_in_date_range(spark, table, tmp_path):
    stale_events = [
        make_event("outside"),
        make_event("moves", 2 * DAY),
        make_event("after", 4 * DAY),
    ]
    table.overwrite(make_df(spark, CLEAN_EVENTS_SCHEMA, stale_events))
    unaffected_files = list_partition_files(tmp_path, 0) | list_partition_files(
        tmp_path, 4
    )
    lines = [
        make_line("outside", DAY),
        make_line("moves", 2 * DAY),
        make_line("moves", DAY, landed=9),
        make_line("late", 0, landed=9),
        make_line("late", 3 * DAY, landed=9),
    ]
    raw_df = raw_zone.parse_lines(make_df(spark, RAW_LINES_SCHEMA, lines))

    assert collect_sorted(
        refresh.backfill_event_dates(raw_df, table.path, date_at(1), date_at(3))
    ) == [
        (date_at(0), 1, 1),
        (date_at(1), 0, 1),
        (date_at(2), 1, 0),
        (date_at(3), 0, 1),
        (date_at(4), 1, 1),
    ]
    assert column(table.read()) == ["after", "late", "moves", "outside"]
    assert (
        list_partition_files(tmp_path, 0) | list_partition_files(tmp_path, 4)
        == unaffected_files
    )
    with pytest.raises(ValueError, match="before it starts"):
        refresh.backfill_event_dates(raw_df, table.path, date_at(3), date_at(1))


def test_audit_quarantines_rejected_lines_but_not_warnings(spark, tmp_path):
    lines_df = make_df(
        spark,
        RAW_LINES_SCHEMA,
        [make_line("warned"), make_line("", landed=1, properties=[])],
    )
    assert refresh.audit_raw_lines(lines_df, str(tmp_path)).count() == 2
    quarantined_df = spark.read.parquet(str(tmp_path)).select(
        "landing_date", "violations"
    )
    assert collect_sorted(quarantined_df) == [
        (date_at(1), "require_event_id,bad_payload")
    ]


def test_audit_rerun_clears_stale_rejects_for_audited_day(spark, tmp_path):
    refresh.audit_raw_lines(
        make_df(spark, RAW_LINES_SCHEMA, [make_line(""), make_line("", landed=1)]),
        str(tmp_path),
    )
    refresh.audit_raw_lines(
        make_df(spark, RAW_LINES_SCHEMA, [make_line("mended")]), str(tmp_path)
    )
    assert column(spark.read.parquet(str(tmp_path)), "landing_date") == [date_at(1)]


def test_compaction_reduces_file_count_and_preserves_rows_and_columns(
    spark, table, tmp_path
):
    table.append(
        make_df(
            spark, CLEAN_EVENTS_SCHEMA, [make_event("first"), make_event("tidy", DAY)]
        )
    )
    for batch in range(4):
        batch_df = make_df(
            spark,
            CLEAN_EVENTS_SCHEMA,
            [make_event(f"{batch}-{n}", n) for n in range(6)],
        )
        loading.insert_new_events(
            batch_df.withColumn("origin", F.lit("new")), table.path
        )
    rows_before = collect_rows(loading.read_with_origin(spark, table.path))
    unaffected_files = list_partition_files(tmp_path, 1)

    partition_stats, _ = sorted(
        maintenance.compact_clean_table(spark, table.path, 10).collect()
    )
    assert (partition_stats.events, partition_stats.files_before) == (25, 5)
    assert partition_stats.files_after == len(list_partition_files(tmp_path, 0)) <= 3
    assert list_partition_files(tmp_path, 1) == unaffected_files
    assert_same_rows(
        collect_rows(loading.read_with_origin(spark, table.path)), rows_before
    )

    compacted_files = list_data_files(tmp_path / "clean")
    maintenance.compact_clean_table(spark, table.path, 10)
    assert list_data_files(tmp_path / "clean") == compacted_files


def test_compaction_scans_already_compact_table_only_once_for_report(spark, table):
    table.append(
        make_df(
            spark,
            CLEAN_EVENTS_SCHEMA,
            [make_event(str(n), n % 2 * DAY) for n in range(100)],
        )
    )
    compact = partial(maintenance.compact_clean_table, spark, table.path)
    assert count_rows_read(spark, compact) == len(table.dates()) == 2
    assert count_rows_read(spark, compact().collect) == 100


def test_compaction_counts_edge_case_rows_and_ignores_empty_files(
    spark, table, tmp_path
):
    table.append(
        make_df(
            spark,
            CLEAN_EVENTS_SCHEMA,
            [make_event("gone", DAY), make_event("gone too", 2 * DAY)],
        )
    )
    table.empty_dates([date_at(1), date_at(2)])
    unique_events = [
        make_event("refill", DAY, payload={}),
        make_event("undated", event_date=None),
    ]
    duplicated_events = [
        make_event("a"),
        make_event("", payload={}),
        make_event(None, user_id=None, event_ts=None),
    ]
    for rows in (unique_events, duplicated_events, duplicated_events):
        table.append(make_df(spark, CLEAN_EVENTS_SCHEMA, rows))
    rows_before = collect_rows(table.read())
    unaffected_files = list_partition_files(tmp_path, 1)

    report_df = maintenance.compact_clean_table(spark, table.path).drop(
        "first_ts", "last_ts"
    )
    assert collect_sorted(report_df) == [
        (date_at(0), 6, 1, 4, 2, 1),
        (date_at(1), 1, 1, 0, 1, 1),
    ]
    assert list_partition_files(tmp_path, 1) == unaffected_files
    assert_same_rows(collect_rows(table.read()), rows_before)


def test_compaction_accepts_empty_table_and_fails_on_missing_table(spark, table):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        maintenance.compact_clean_table(spark, table.path)
    table.overwrite(make_df(spark, CLEAN_EVENTS_SCHEMA, []))
    assert maintenance.compact_clean_table(spark, table.path).isEmpty()


def test_erasure_handles_extreme_event_dates(spark, table, tmp_path):
    event_times = ["0001-01-01T00:00:00+0200", "9999-12-31T23:59:59-05"]
    deliveries = [
        make_delivery(n, f"clock {n}", event_time=time)
        for n, time in enumerate(event_times)
    ]
    assert (
        loading.merge_new_events(
            make_df(spark, FEED_SCHEMA, deliveries), table.path
        ).inserted
        == 2
    )
    requests_df = make_df(
        spark,
        ERASURE_REQUESTS_SCHEMA,
        [{"user_id": 7, "requested_at": timestamp_at(0)}],
    )
    maintenance.erase_user_events(requests_df, table.path, str(tmp_path / "receipts"))
    assert column(table.read()) == ["clock 1"]
    assert column(maintenance.compact_clean_table(spark, table.path), "events") == [1]


@pytest.mark.parametrize(
    "stop", [(DatePartitionedTable, "replace_dates"), (dated_table, "write_files")]
)
def test_interrupted_erasure_completes_on_rerun_with_accurate_receipts(
    spark, table, tmp_path, stop
):
    events = [
        make_event("a"),
        make_event("b", DAY),
        make_event("later", DAY + 1),
        make_event("c", 2 * DAY, user_id=8),
    ]
    table.overwrite(make_df(spark, CLEAN_EVENTS_SCHEMA, events))
    unaffected_files = list_partition_files(tmp_path, 2)
    receipts_path = str(tmp_path / "receipts")
    requests = [(7, 0), (7, DAY), (9, DAY), (None, DAY)]
    requests_df = make_df(
        spark,
        ERASURE_REQUESTS_SCHEMA,
        [
            {"user_id": user_id, "requested_at": timestamp_at(seconds)}
            for user_id, seconds in requests
        ],
    )

    with stopped_at(*stop):
        maintenance.erase_user_events(requests_df, table.path, receipts_path)
    assert maintenance.read_receipts(spark, receipts_path).isEmpty()
    maintenance.erase_user_events(requests_df, table.path, receipts_path)

    assert column(table.read()) == ["c", "later"]
    assert list_partition_files(tmp_path, 2) == unaffected_files
    receipts_df = maintenance.read_receipts(spark, receipts_path).drop("requested_at")
    assert collect_sorted(receipts_df) == [(7, 2), (9, 0)]


def test_no_receipt_is_issued_while_staging_files_contain_erased_events(
    spark, table, tmp_path
):
    for event_id in "ab":
        table.append(make_df(spark, CLEAN_EVENTS_SCHEMA, [make_event(event_id)]))
    with stopped_at(dated_table, "write_files"):
        maintenance.compact_clean_table(spark, table.path)
    requests_df = make_df(
        spark,
        ERASURE_REQUESTS_SCHEMA,
        [{"user_id": 7, "requested_at": timestamp_at(0)}],
    )
    receipts_path = str(tmp_path / "receipts")

    with pytest.raises(maintenance.IncompleteErasureError, match="_staging"):
        maintenance.erase_user_events(requests_df, table.path, receipts_path)
    assert (
        table.read().isEmpty()
        and maintenance.read_receipts(spark, receipts_path).isEmpty()
    )
    shutil.rmtree(tmp_path / "clean" / "_staging")
    maintenance.erase_user_events(requests_df, table.path, receipts_path)
    assert column(maintenance.read_receipts(spark, receipts_path), "erased_events") == [
        2
    ]


def test_loads_do_not_reinsert_erased_events(spark, table, tmp_path):
    raw_path = str(tmp_path / "raw")
    raw_zone.write_lines(
        make_df(spark, RAW_LINES_SCHEMA, [make_line("erased"), make_line("later", 1)]),
        raw_path,
    )
    refresh.refresh_clean_table(spark, raw_path, table.path)
    requests_df = make_df(
        spark,
        ERASURE_REQUESTS_SCHEMA,
        [{"user_id": 7, "requested_at": timestamp_at(0)}],
    )
    maintenance.erase_user_events(requests_df, table.path, str(tmp_path / "receipts"))

    assert refresh.refresh_clean_table(spark, raw_path, table.path).counts == (2, 2, 1)
    refresh.backfill_event_dates(
        raw_zone.read_raw_events(spark, raw_path), table.path, date_at(0), date_at(0)
    )
    loading.merge_new_events(
        make_df(spark, FEED_SCHEMA, [make_delivery(1, "erased")]), table.path
    )
    loading.load_landing_days(spark, raw_path, table.path, str(tmp_path / "ledger"))
    assert column(table.read()) == ["later"]


@pytest.mark.parametrize("after", [False, True])
def test_summaries_count_events_once_despite_interruption_and_overlapping_feeds(
    spark, tmp_path, after
):
    history_df = make_df(
        spark,
        CLEAN_EVENTS_SCHEMA,
        [make_event("a"), make_event("b", session_id="quiet")],
    )
    first_batch = [make_delivery(1, "a"), make_delivery(2, "c", -8 * DAY)]
    second_batch = [
        *first_batch,
        make_delivery(3, "d", 9 * DAY),
        make_delivery(4, "e", session_id="fresh"),
    ]
    paths = str(tmp_path / "sessions"), str(tmp_path / "profiles")
    for path, summary in zip(
        paths, (summaries.SESSION_SUMMARY, summaries.PROFILE_SUMMARY)
    ):
        summary_table = summaries.SummaryTable(spark, path, summary)
        summary_table.build(history_df)
        with stopped_at(KeyedTable, "write_next", after):
            summary_table.fold(make_df(spark, FEED_SCHEMA, first_batch))
        summary_table.fold(make_df(spark, FEED_SCHEMA, second_batch))
        summary_table.fold(make_df(spark, FEED_SCHEMA, second_batch))

    sessions_df = summaries.read_sessions(spark, paths[0]).select(
        "session_id", "events", "status"
    )
    assert collect_sorted(sessions_df) == [
        ("fresh", 1, "inserted"),
        ("quiet", 1, "unchanged"),
        ("s1", 3, "updated"),
    ]
    profiles_df = summaries.read_profiles(spark, paths[1])
    assert collect_sorted(profiles_df.select("events", "active_days")) == [(5, 3)]


def test_summary_update_after_merge_counts_new_events_and_writes_only_changed_rows(
    spark, table, tmp_path
):
    table.overwrite(
        make_df(
            spark,
            CLEAN_EVENTS_SCHEMA,
            [make_event(str(n), user_id=n) for n in range(50)],
        )
    )
    profiles_table = summaries.SummaryTable(
        spark, str(tmp_path / "profiles"), summaries.PROFILE_SUMMARY
    )
    profiles_table.build(table.read())
    feed_df = make_df(spark, FEED_SCHEMA, [make_delivery(1, "new")])
    loading.merge_new_events(feed_df, table.path)
    profiles_table.fold(feed_df)
    assert sum(column(profiles_table.read(), "events")) == 51
    assert spark.read.parquet(str(tmp_path / "profiles" / "batch_id=1")).count() == 1

    profiles_table.build(table.read().filter("user_id = 7"))
    profiles_table.fold(feed_df)
    assert column(profiles_table.read(), "events") == [2]


@pytest.mark.parametrize(
    "stop",
    [(DatePartitionedTable, "replace_dates"), (dated_table, "write_files", True)],
)
def test_expiry_preserves_totals_after_interruption_and_late_events(
    spark, table, tmp_path, stop
):
    events = [
        make_event("a"),
        make_event("b", DAY, platform="web"),
        make_event("c", 2 * DAY),
    ]
    table.overwrite(make_df(spark, CLEAN_EVENTS_SCHEMA, events))
    unaffected_files = list_partition_files(tmp_path, 2)
    summary_path = str(tmp_path / "months")
    with stopped_at(*stop):
        retention.expire_old_events(spark, table.path, summary_path, date_at(2))
    retention.expire_old_events(spark, table.path, summary_path, date_at(2))
    table.append(make_df(spark, CLEAN_EVENTS_SCHEMA, [make_event("late")]))
    assert retention.expire_old_events(spark, table.path, summary_path, date_at(2)) == 1
    assert retention.expire_old_events(spark, table.path, summary_path, date_at(2)) == 0

    assert (
        column(table.read()) == ["c"]
        and list_partition_files(tmp_path, 2) == unaffected_files
    )
    monthly_df = retention.monthly_activity(spark, table.path, summary_path)
    totals_df = monthly_df.select(
        "expired_events", "live_events", "active_days", "platforms"
    )
    assert collect_sorted(totals_df) == [(3, 1, 3, 2)]
