import pytest

from eventweir.cli import build_parser, main
from eventweir.schema import (
    APP_LOG_SCHEMA,
    CLEAN_EVENTS_SCHEMA,
    ERASURE_REQUESTS_SCHEMA,
    FEATURE_CATALOG_SCHEMA,
    FEED_SCHEMA,
    RAW_LINES_SCHEMA,
)
from eventweir.sources.dated_table import clean_table
from eventweir.sources.raw_zone import write_lines
from tests.builders import (
    DAY,
    HOUR,
    activity,
    timestamp_at,
    column,
    date_at,
    make_delivery,
    make_df,
    make_line,
    make_feature_use_event,
)


def test_export_clean_and_report_run_end_to_end(spark, tmp_path, capsys):
    log_path, raw_path, clean_path, report_path = (
        str(tmp_path / name) for name in ("log", "raw", "clean", "report")
    )
    rows = [activity(n, n * DAY, session_id="s1") for n in range(3)]
    make_df(spark, APP_LOG_SCHEMA, rows).write.parquet(log_path)

    main(
        [
            "export-log",
            "--app-log",
            log_path,
            "--raw",
            raw_path,
            "--fault-rate",
            "0",
            "--retry-rate",
            "1",
        ]
    )
    main(["clean", "--raw", raw_path, "--clean", clean_path])
    assert "raw_rows=6, valid_rows=6, output_rows=3" in capsys.readouterr().out
    main(
        [
            "report",
            "--name",
            "summarize_sessions",
            "--clean",
            clean_path,
            "--output",
            report_path,
        ]
    )
    assert column(spark.read.parquet(report_path), "events") == [3]


def test_result_option_writes_untruncated_output(spark, tmp_path):
    lines = [make_line(f"{number}-{'x' * 200}") for number in range(150)]
    write_lines(make_df(spark, RAW_LINES_SCHEMA, lines), str(tmp_path / "raw"))
    path_args = [f"--{name}={tmp_path / name}" for name in ("raw", "quarantine")]
    main([f"--result={tmp_path / 'all'}", "audit", *path_args])
    result_df = spark.read.parquet(str(tmp_path / "all"))
    assert column(result_df, "raw_line") == sorted(row["raw_line"] for row in lines)


def test_publishing_commands_run_end_to_end(spark, tmp_path):
    def build_path_args(*names: str, **overrides: str) -> list[str]:
        paths = dict(zip(names, names)) | overrides
        return [f"--{option}={tmp_path / name}" for option, name in paths.items()]

    inputs = {
        "clean": (CLEAN_EVENTS_SCHEMA, [make_feature_use_event("a", 0, "checkout")]),
        "feed": (FEED_SCHEMA, [make_delivery(1, "b", DAY)]),
        "requests": (ERASURE_REQUESTS_SCHEMA, []),
        "catalog": (FEATURE_CATALOG_SCHEMA, []),
    }
    for name, schema_and_rows in inputs.items():
        make_df(spark, *schema_and_rows).write.parquet(str(tmp_path / name))
    write_lines(
        make_df(spark, RAW_LINES_SCHEMA, [make_line("c", 2 * DAY)]),
        str(tmp_path / "raw"),
    )
    # Dummy secret for this test only.
    (tmp_path / "secret-file").write_text("not a real secret at all\n")

    main(
        [
            "consolidate",
            *build_path_args(
                "clean", "raw", "feed", "requests", "ledger", output="all"
            ),
        ]
    )
    main(["warehouse", *build_path_args("catalog", clean="all", output="star")])
    main(
        ["pseudonymize", *build_path_args("secret-file", clean="all", output="export")]
    )
    main(["snapshot-users", *build_path_args(clean="all", output="snapshots")])
    stream_args = build_path_args("progress", arrivals="all", output="alerts")
    main(["stream-checkouts", *stream_args, f"--complete-through={date_at(0)}"])
    main(
        [
            "expire",
            *build_path_args(clean="all", output="months"),
            f"--before={date_at(2)}",
        ]
    )
    outputs = ("star/facts", "export", "snapshots", "alerts", "months", "all")
    row_counts = [spark.read.parquet(str(tmp_path / name)).count() for name in outputs]
    assert row_counts == [3, 3, 3, 1, 1, 1]


def test_stream_allowed_delay_is_parsed_as_hours(spark, tmp_path):
    rows = [make_delivery(1, "prompt"), make_delivery(2, "late", delay=2 * HOUR)]
    make_df(spark, FEED_SCHEMA, rows).write.parquet(str(tmp_path / "feed"))
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("feed", "clean", "late", "progress")
    ]
    main(["stream-clean", *path_args, "--allowed-delay", "1.5"])
    assert column(clean_table(spark, str(tmp_path / "clean")).read()) == ["prompt"]


def test_contract_file_overrides_validation_rules(spark, tmp_path):
    contract_path = tmp_path / "rules.json"
    feed_path = str(tmp_path / "feed")
    clean_path = str(tmp_path / "clean")
    contract_path.write_text('{"platforms": ["tv"], "time_formats": ["extended"]}')
    rows = [
        make_delivery(1, "phone"),
        make_delivery(2, "tv", platform="TV", event_time=timestamp_at(0.5).isoformat()),
    ]
    make_df(spark, FEED_SCHEMA, rows).write.parquet(feed_path)
    main(
        [
            f"--contract={contract_path}",
            "merge",
            "--feed",
            feed_path,
            "--clean",
            clean_path,
        ]
    )
    assert column(clean_table(spark, clean_path).read()) == ["tv"]


def test_unknown_contract_field_is_rejected(tmp_path, capsys):
    contract_path = tmp_path / "rules.json"
    contract_path.write_text('{"platform": ["tv"]}')
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            [f"--contract={contract_path}", "compact", "--clean=c"]
        )
    assert "no usable contract" in capsys.readouterr().err


def test_report_error_identifies_missing_input(spark):
    with pytest.raises(SystemExit, match="needs --feed"):
        main(["report", "--name", "late_arrival_profile"])


def test_backfill_requires_complete_date_range(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["backfill", "--raw=r", "--clean=c", "--first=2026-05-03"]
        )
    assert "--last" in capsys.readouterr().err
