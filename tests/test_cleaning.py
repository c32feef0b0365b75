from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventweir.functions.times import EXTENDED_TIME, SCHEMA_TIME
from eventweir.operators.audits import audit_contract
from eventweir.operators.cleaning import (
    clean_events,
    serialize_properties,
    stage_counts,
)
from eventweir.operators.recovery import upgrade_schema_versions
from eventweir.operators.rules import EventContract
from eventweir.plans.refresh import refresh_clean_table
from eventweir.schema import FEED_SCHEMA, RAW_LINES_SCHEMA
from eventweir.sources.dated_table import clean_table
from eventweir.sources.raw_zone import parse_lines, read_raw_events, write_lines
from tests.builders import (
    DAY,
    column,
    list_data_files,
    date_at,
    make_delivery,
    make_df,
    make_line,
    text_line,
)

UUID = "00000000-0000-4000-8000-00000000000A"

# Pairs of (input line, expected column values). The event ID describes the case.
VALID_CASES = [
    (make_line("labels", event_name=" LOGIN ", platform=" WEB "), {"platform": "web"}),
    (make_line(" padded id"), {"event_name": "login"}),
    (make_line("negative user", user_id=-1), {"user_id": -1}),
    (
        make_line("offset", event_time="2026-03-01T01:00:00+0200"),
        {"event_date": date(2026, 2, 28)},
    ),
    (make_line("after midnight", DAY), {"event_date": date_at(1)}),
    (make_line("no payload", properties=None), {"properties_json": None}),
    (make_line("empty payload", properties={}), {"properties_json": "{}"}),
    (make_line("text payload", properties="x"), {"properties_json": '"x"'}),
    (
        make_line("as sent", properties={"z": 1.0, "a": None}),
        {"properties_json": '{"z":1.0,"a":null}'},
    ),
    (make_line("escapes", properties=["🙂ü\\u"]), {"properties_json": '["🙂ü\\\\u"]'}),
    (make_line("extra field", sdk={"release": "3.0"}), {"schema_version": 1}),
]
REJECTED_LINES = [
    make_line("unknown platform", platform="desktop"),
    make_line("tab before platform", platform="\tweb"),
    make_line("unknown name", event_name="click"),
    make_line("blank session", session_id="  "),
    make_line("no user", user_id=None),
    make_line("quoted user", user_id="7"),
    make_line("later version", schema_version=2),
    make_line("unreal date", event_time="2026-02-30T00:00:00Z"),
    make_line("fraction", event_time="2026-03-01T10:00:00.123Z"),
    make_line("no zone", event_time="2026-03-01T10:00:00"),
    make_line("  "),
    # Deliberately truncated JSON.
    text_line(make_line("cut off")["raw_line"][:-1]),
]


def raw(spark, lines):
    return parse_lines(make_df(spark, RAW_LINES_SCHEMA, lines))


def test_normalizes_valid_events_and_rejects_invalid_events(spark):
    cleaned_rows = clean_events(
        raw(spark, [line for line, _ in VALID_CASES] + REJECTED_LINES)
    ).collect()
    assert len(cleaned_rows) == len(VALID_CASES)
    for line, expected in VALID_CASES:
        (actual,) = [
            row for row in cleaned_rows if f'"{row.event_id}"' in line["raw_line"]
        ]
        assert {name: actual[name] for name in expected} == expected


def test_deduplication_keeps_earliest_valid_row_intact(spark):
    duplicates = [
        make_line("a", 0, user_id=None),
        make_line("a", 10, landed=5, user_id=9, platform="web"),
        make_line("a", 20, user_id=1, platform="android"),
    ]
    (row,) = clean_events(raw(spark, duplicates * 2)).collect()
    assert (row.user_id, row.platform) == (9, "web")


def test_contract_supports_extra_time_formats_and_rules(spark):
    contract = EventContract(
        time_formats=(SCHEMA_TIME, EXTENDED_TIME),
        extra_rules={"real_user": "user_id > 0"},
    )
    lines = [
        make_line("fraction", event_time="2026-03-01T10:00:00.5Z"),
        make_line(UUID, user_id=0),
    ]
    assert column(clean_events(raw(spark, lines), contract)) == ["fraction"]
    violations_df = audit_contract(make_df(spark, RAW_LINES_SCHEMA, lines), contract)
    assert column(violations_df, "violations") == ["non_uuid_id", "real_user"]


def test_newer_schema_versions_apply_conversions_in_descending_order(spark):
    conversions = {
        3: lambda: {
            "event_name": F.replace("event_name", F.lit("enter"), F.lit("sign_in"))
        },
        2: lambda: {
            "event_name": F.replace("event_name", F.lit("sign_in"), F.lit("login"))
        },
    }
    deliveries = [
        make_delivery(1, "third", schema_version=3, event_name="enter"),
        make_delivery(2, "second", schema_version=2, event_name="sign_in"),
        make_delivery(3, "new name in the old version", event_name="sign_in"),
        make_delivery(4, "unknown version", schema_version=4),
    ]
    upgraded_df = upgrade_schema_versions(
        make_df(spark, FEED_SCHEMA, deliveries), conversions
    )
    actual = upgraded_df.select(
        "event_id", "event_name", "schema_version", "source_version"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("second", "login", 1, 2),
        ("third", "login", 1, 3),
    ]


@pytest.mark.parametrize(
    "payload", ["named_struct('a', 1)", "map('a', 1)", "parse_json('{\"a\":1}')"]
)
def test_serializes_struct_map_and_variant_payloads(spark, payload):
    events_df = spark.range(1).select(F.expr(payload).alias("properties"))
    assert serialize_properties(events_df).first().asDict() == {
        "properties_json": '{"a":1}'
    }


def test_stage_counts_are_zero_for_empty_raw_zone(spark, tmp_path):
    assert tuple(stage_counts(read_raw_events(spark, str(tmp_path))).first()) == (
        0,
        0,
        0,
    )


def test_refresh_fails_on_missing_raw_path_before_writing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh_clean_table(spark, str(tmp_path / "nowhere"), str(tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()


def test_refresh_reports_counts_and_overwrites_entire_table(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    table = clean_table(spark, str(tmp_path / "clean"))

    def refresh(*lines):
        write_lines(make_df(spark, RAW_LINES_SCHEMA, list(lines)), raw_path)
        return refresh_clean_table(spark, raw_path, table.path).counts

    assert refresh(
        make_line("a"),
        make_line("a"),
        make_line("b", DAY),
        text_line(" "),
        *REJECTED_LINES[:2],
    ) == (5, 3, 2)
    assert column(table.read(), "event_date") == [date_at(0), date_at(1)]
    assert refresh(make_line("c", 2 * DAY)) == (1, 1, 1)
    assert [file.parent.name for file in list_data_files(tmp_path / "clean")] == [
        f"event_date={date_at(2)}"
    ]
    assert refresh(*REJECTED_LINES) == (len(REJECTED_LINES), 0, 0)
    assert refresh(text_line("")) == (0, 0, 0)
    assert column(table.read()) == []


def test_refresh_reports_schema_drift_from_a_single_line(spark, tmp_path):
    lines = [
        make_line("a"),
        make_line("b", landed=1),
        make_line("c", landed=1, sdk={"release": 3}),
    ]
    write_lines(make_df(spark, RAW_LINES_SCHEMA, lines), str(tmp_path / "raw"))
    observed_schema = refresh_clean_table(
        spark, str(tmp_path / "raw"), str(tmp_path / "clean")
    ).raw_schema
    assert dict(observed_schema.fields().collect())["sdk.release"] == "bigint"
    changes_df = (
        observed_schema.changes()
        .filter(F.col("landing_date") == date_at(1))
        .filter("change != 'same'")
    )
    assert column(changes_df, "field_path") == ["sdk", "sdk.release"]
