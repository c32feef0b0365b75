"""Fuzz tests comparing the JSON readers with a strict parser on randomly corrupted input."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventweir.functions.json_values import canonical_json, decode_json
from eventweir.queries import cleaning, producing
from eventweir.schema import (
    BIGINT,
    ENVELOPE_SCHEMA,
    FEED_SCHEMA,
    RAW_LINES_SCHEMA,
    STRING,
    build_schema,
)
from eventweir.sources.raw_zone import decode_lines, encode_lines
from tests.builders import (
    column,
    make_delivery,
    make_envelope,
    make_df,
    make_line,
    make_payload_line,
    text_line,
)
from tests.comparing import parse_json_exact

JSON_FRAGMENTS = [*"{}[]\",:\\ \t'-.0e", "null", "NaN", "{}", '"x":1', "\\u0041", "é"]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate synthetic JSON lines with random insertions, deletions and replacements."""
    rng = random.Random(7)
    payloads = [
        {"a": [1, {"b": None}], "c": 'd " e'},
        ["🙂 ü \\u00fc \x01"],
        "text",
        None,
    ]
    payloads.append({"n": [1.25, -3e-7, 10**25]})
    mutated_lines = set()
    while len(mutated_lines) < 5000:
        text = make_line(properties=rng.choice(payloads), extra=[{"user_id": 1}])[
            "raw_line"
        ]
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text) + 1)
            end = start + rng.choice([0, 0, 1, 1, 3, 20])
            text = text[:start] + rng.choice(["", *JSON_FRAGMENTS]) + text[end:]
        mutated_lines.add(text)
    return sorted(mutated_lines)


def parse_json_strict(text: str) -> object:
    try:
        return json.loads(text, parse_constant=int, parse_float=Decimal)
    except ValueError:
        return None


def as_type(value: object, expected_type: type) -> object:
    return value if type(value) is expected_type else None


def test_lines_are_never_partially_decoded(spark, texts):
    rows = decode_lines(
        make_df(spark, RAW_LINES_SCHEMA, [text_line(text) for text in texts])
    ).collect()
    assert 0.2 < sum(row.well_formed for row in rows) / len(texts) < 0.8
    for row in rows:
        fields = as_type(parse_json_strict(row.raw_line), dict)
        assert row.well_formed == (fields is not None), row.raw_line
        fields = fields or {}
        assert row.user_id == as_type(fields.get("user_id"), int), row.raw_line
        assert (row.platform is None) == (fields.get("platform") is None), row.raw_line
        assert parse_json_exact(row.properties_json or "null") == fields.get(
            "properties"
        ), row.raw_line


def test_fields_are_extracted_only_from_well_formed_json(spark, texts):
    decoded_df = decode_json(
        make_df(spark, RAW_LINES_SCHEMA, [text_line(text) for text in texts]),
        F.col("raw_line"),
        lambda root: {
            "id": root["event_id"].typed(STRING),
            "user": root["user_id"].typed(BIGINT),
        },
    )
    for row in decoded_df.collect():
        fields = as_type(parse_json_strict(row.raw_line), dict) or {}
        expected = as_type(fields.get("event_id"), str), as_type(
            fields.get("user_id"), int
        )
        assert (row.id, row.user) == expected, row.raw_line


def test_encoding_preserves_valid_payloads_and_nulls_malformed_ones(spark, texts):
    events = [make_envelope(properties_json=text) for text in texts]
    lines_df = encode_lines(
        make_df(spark, build_schema(ENVELOPE_SCHEMA, properties_json=STRING), events)
    )
    for row in lines_df.collect():
        assert parse_json_exact(row.raw_line)["properties"] == parse_json_strict(
            row.properties_json
        )


PRECISION_SENSITIVE_PAYLOADS = [
    '{"amount":0.004999999999999999999,"sent_at":1772445600.123456789}',
    '{"a":[1e400,-1E-400,-0.0],"b":"1.50, 2e3]","duration_ms":1500.0}',
    f'{{"huge":{"9" * 60}}}',
    r'{"cut":"half \ud83d","path":"c:\\ud83d","z\udc00":1.10}',
    r'"\ud83d"',
    "1.10",
]


def test_precision_sensitive_payloads_are_preserved_verbatim(spark):
    lines = [
        make_payload_line(str(n), payload)
        for n, payload in enumerate(PRECISION_SENSITIVE_PAYLOADS)
    ]
    decoded_df = decode_lines(make_df(spark, RAW_LINES_SCHEMA, lines)).orderBy(
        "event_id"
    )
    payload = F.col("properties_json")
    rows = decoded_df.select(
        payload, canonical_json(payload), "corrupt_record"
    ).collect()
    assert [tuple(row) for row in rows] == [
        (text, text, None) for text in PRECISION_SENSITIVE_PAYLOADS
    ]


def test_reserializing_jobs_preserve_precision_sensitive_payloads(spark, tmp_path):
    """Compare with the input payloads; DuckDB rounds these values, so SQL cannot verify them."""
    indexed_payloads = list(enumerate(PRECISION_SENSITIVE_PAYLOADS))
    lines_df = make_df(
        spark,
        RAW_LINES_SCHEMA,
        [make_payload_line(str(n), text) for n, text in indexed_payloads],
    )
    lines_df.write.parquet(str(tmp_path / "event_lines.parquet"))
    feed_df = make_df(
        spark,
        FEED_SCHEMA,
        [make_delivery(n, properties=text) for n, text in indexed_payloads],
    )
    feed_df.write.parquet(str(tmp_path / "event_feed.parquet"))
    readers = cleaning.read_raw_events, cleaning.clean_events
    for query in (*readers, cleaning.serialize_properties, producing.write_raw_jsonl):
        assert column(query(spark, str(tmp_path)), "properties_json") == sorted(
            PRECISION_SENSITIVE_PAYLOADS
        )


def test_string_fields_preserve_numeric_literals_and_decode_escapes(spark):
    text = r'{"event_id":1.10,"session_id":"\ud83d\ude42 \\","platform":[2.50],"user_id":7.0}'
    row = decode_lines(make_df(spark, RAW_LINES_SCHEMA, [text_line(text)])).first()
    assert (row.event_id, row.session_id, row.platform) == ("1.10", "🙂 \\", "[2.50]")
    assert (row.user_id, row.corrupt_record) == (None, text)


def test_canonical_json_preserves_values(spark, texts):
    lines_df = make_df(spark, RAW_LINES_SCHEMA, [text_line(text) for text in texts])
    for text, canonical in lines_df.select(
        "raw_line", canonical_json(F.col("raw_line"))
    ).collect():
        assert parse_json_exact(canonical or "null") == parse_json_strict(text), text
