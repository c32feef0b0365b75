import json
import math
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventweir.operators import faults
from eventweir.operators.envelope import to_envelope
from eventweir.operators.users import sample_user_events
from eventweir.queries import producing
from eventweir.schema import FEED_SCHEMA
from eventweir.sources import tables
from tests.builders import column, date_at
from tests.comparing import collect_rows


@pytest.fixture
def sample_dir(sample_dirs):
    return str(sample_dirs / "sf0.01")


def read_lines_by_day(zone_dir: Path) -> dict[str, list[str]]:
    """Return the lines in each date partition, reading its files in name order."""
    return {
        partition_dir.name.removeprefix("event_date="): [
            line
            for file in sorted(partition_dir.glob("part-*"))
            for line in file.read_text().splitlines()
        ]
        for partition_dir in zone_dir.glob("event_date=*")
    }


def test_arbitrary_table_maps_to_event_envelope(spark):
    source_df = spark.sql(
        "select 1 as no, timestamp '1969-12-31 23:59:59.9Z' as at, 5 as customer"
    )
    mapping = {"user_id": F.col("customer"), "event_name": F.lit("purchase")}
    order, refund = (
        to_envelope(source_df, "no", "at", name, mapping).first() for name in "ab"
    )
    assert (order.event_time, order.user_id) == ("1969-12-31T23:59:59Z", 5)
    assert uuid.UUID(order.event_id).version == 3
    assert order.event_id != refund.event_id


def test_each_fault_changes_only_its_target_field(spark, sample_dir):
    originals = {
        row["event_id"]: row
        for row in collect_rows(tables.event_history(spark, sample_dir))
    }
    output_rows = collect_rows(producing.inject_faults(spark, sample_dir))
    assert len(output_rows) == len(originals)
    fault_counts = Counter(row["fault"] for row in output_rows if row["fault"])
    for row in output_rows:
        original = originals[row.pop("source_id")]
        expected_change = {
            None: {},
            "missing_user": {"user_id": None},
            "bad_time": {"event_time": "2026-13-99T99:99:99Z"},
            "bad_platform": {"platform": " WEB "},
            "case_event": {"event_name": original["event_name"].upper()},
            "blank_event_id": {"event_id": ""},
        }[row.pop("fault")]
        assert row == {name: original[name] for name in row} | expected_change

    expected = 0.002 * len(output_rows)
    assert len(fault_counts) == 5
    assert all(
        abs(count - expected) <= 4 * math.sqrt(expected)
        for count in fault_counts.values()
    )


@pytest.mark.parametrize("percent", [0, 1, 29, 100])
def test_inject_retries_adds_exact_duplicate_count_per_day(spark, sample_dir, percent):
    history = tables.event_history(spark, sample_dir)
    original_counts = Counter(history.collect())
    with_retries = faults.inject_retries(
        history, "event_id", "event_date", percent / 100
    )
    output_counts = Counter(with_retries.collect())
    assert output_counts.keys() == original_counts.keys()
    daily_counts = Counter(row.event_date for row in original_counts)
    duplicate_counts = Counter(
        row.event_date for row in (output_counts - original_counts).elements()
    )
    assert duplicate_counts == Counter(
        {date: count * percent // 100 for date, count in daily_counts.items()}
    )


def test_fault_rate_must_be_between_zero_and_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        faults.inject_faults(spark.range(1), "id", rate=5)


def test_user_sample_keeps_all_events_per_user_and_grows_with_rate(spark, sample_dir):
    history = tables.event_history(spark, sample_dir)
    all_users = Counter(column(history, "user_id"))
    small_sample = Counter(column(sample_user_events(history), "user_id"))
    large_sample = Counter(
        column(sample_user_events(history.repartition(3), rate=0.5), "user_id")
    )
    assert small_sample.items() < large_sample.items() < all_users.items()
    assert abs(len(small_sample) - len(all_users) / 10) <= 3 * math.sqrt(
        0.09 * len(all_users)
    )
