"""Compare a DataFrame with the result of a DuckDB query over the same data directory."""

import json
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Register the tables in `data_dir` as DuckDB views and return the query's rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC datetimes."""
    return [
        {
            name: (
                value.astimezone(UTC).replace(tzinfo=None)
                if isinstance(value, datetime)
                else value
            )
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def parse_json_exact(text: str) -> object:
    """Parse JSON without losing numeric precision."""
    return json.loads(text, parse_float=Decimal)


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return frozenset((key, _to_hashable(member)) for key, member in value.items())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return (bool, value) if isinstance(value, bool) else value


def _normalize_row(row: dict, normalize_json: bool) -> tuple:
    def normalize_value(name: str, value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.10g}")
        if normalize_json and name == "properties_json" and value is not None:
            return (_to_hashable(parse_json_exact(value)),)
        return value

    return tuple((name, normalize_value(name, value)) for name, value in row.items())


def assert_same_rows(
    actual: list[dict], expected: list[dict], normalize_json: bool = False
) -> None:
    """Assert equality, ignoring row order. With `normalize_json`, compare parsed JSON payloads."""
    actual_counts = Counter(_normalize_row(row, normalize_json) for row in actual)
    expected_counts = Counter(_normalize_row(row, normalize_json) for row in expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (unexpected or missing), (
        f"{len(unexpected)} unexpected, such as {unexpected[:3]}\n"
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, normalize_json: bool = False
) -> None:
    assert_same_rows(collect_rows(df), run_sql(sql, data_dir), normalize_json)
