"""Test row builders. Each starts from a valid row and accepts field overrides."""

import json
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventweir.functions.frames import create_literal_df

START_TIME = datetime(2026, 3, 2, 10, tzinfo=UTC)
START_DATE = START_TIME.date()
MINUTE, HOUR, DAY = 60, 3600, 86400


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def date_at(offset: int) -> date:
    return START_DATE + timedelta(days=offset)


def make_envelope(event_id: object = "a", second: int = 0, **changes: object) -> dict:
    return {
        "event_id": event_id,
        "event_name": "login",
        "event_time": f"{timestamp_at(second):%Y-%m-%dT%H:%M:%SZ}",
        "user_id": 7,
        "session_id": "s1",
        "platform": "ios",
        "schema_version": 1,
        **changes,
    }


def make_line(
    event_id: object = "a", second: int = 0, landed: int = 0, **changes: object
) -> dict:
    fields = make_envelope(
        event_id, second, **{"properties": {"success": True}, **changes}
    )
    return text_line(json.dumps(fields), landed)


def make_payload_line(event_id: str, payload: str) -> dict:
    """Build a raw line that contains `payload` verbatim."""
    return text_line(
        f'{json.dumps(make_envelope(event_id))[:-1]}, "properties": {payload}}}'
    )


def text_line(text: str, landed: int = 0) -> dict:
    return {"landing_date": date_at(landed), "raw_line": text}


def make_delivery(
    delivery_id: int,
    event_id: str = "a",
    second: int = 0,
    delay: float = 1,
    **changes: object,
) -> dict:
    envelope = make_envelope(event_id, second, **{"properties": "{}", **changes})
    return {
        "delivery_id": delivery_id,
        "received_at": timestamp_at(second + delay),
        **envelope,
    }


def make_event(
    event_id: str,
    second: int = 0,
    name: str = "login",
    payload: dict | None = None,
    **changes,
) -> dict:
    derived_fields = {
        "event_ts": timestamp_at(second),
        "event_date": timestamp_at(second).date(),
        "properties_json": None if payload is None else json.dumps(payload),
    }
    return make_envelope(
        event_id, second, event_name=name, **{**derived_fields, **changes}
    )


def make_feature_use_event(
    event_id: str, second: int, feature: str, **changes: object
) -> dict:
    return make_event(
        event_id, second, "feature_use", {"feature_name": feature}, **changes
    )


def activity(log_id: int, second: float = 0, **changes: object) -> dict:
    row = {
        "log_id": log_id,
        "logged_at": timestamp_at(second),
        "event_name": "login",
        "user_id": 7,
    }
    return {**row, "platform": "web", **changes}


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return create_literal_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def column(df: DataFrame, name: str = "event_id") -> list:
    """Collect a column's values as a sorted list."""
    return sorted(row[0] for row in df.select(name).collect())


def list_data_files(table_dir: Path) -> set[Path]:
    """Return a table's data files, excluding those in metadata directories."""
    return set(table_dir.glob("[!_.]*/part-*"))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its tasks read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(target: object, name: str, after: bool = False):
    """Inject a crash before (or `after`) a function's first call and expect the block to raise."""
    original = getattr(target, name)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("test stop")

    with mock.patch.object(target, name, crash), pytest.raises(
        Exception, match="test stop"
    ):
        yield
