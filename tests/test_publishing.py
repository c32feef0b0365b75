"""Test table consolidation, the star schema, pseudonymized exports and schema version upgrades."""

import hmac
from decimal import Decimal

import pytest
from eventweir.plans import consolidation, loading, warehouse
from eventweir.queries import loading as loading_queries
from eventweir.schema import (
    CLEAN_EVENTS_SCHEMA,
    ERASURE_REQUESTS_SCHEMA,
    FEATURE_CATALOG_SCHEMA,
    FEED_SCHEMA,
    RAW_LINES_SCHEMA,
)
from eventweir.sources import tables
from eventweir.sources.dated_table import DatePartitionedTable, clean_table
from eventweir.sources.raw_zone import parse_lines
from tests.builders import (
    DAY,
    timestamp_at,
    column,
    date_at,
    make_delivery,
    make_event,
    make_df,
    make_line,
    stopped_at,
    make_feature_use_event,
)
from tests.comparing import parse_json_exact, collect_rows

# Dummy secret for tests only.
SECRET = b"not a real secret at all"
KEY_COLUMNS = ("user_key", "session_key", "feature_key")


def test_erased_event_is_not_restored_from_another_source(spark, tmp_path):
    inputs = (
        make_df(
            spark, CLEAN_EVENTS_SCHEMA, [make_event("erased"), make_event("stored", 1)]
        ),
        parse_lines(
            make_df(
                spark,
                RAW_LINES_SCHEMA,
                [make_line("erased", 5), make_line("both", 2), make_line(None)],
            )
        ),
        make_df(
            spark,
            FEED_SCHEMA,
            [
                make_delivery(1, "both", 2, platform="WEB"),
                make_delivery(2, "also erased"),
            ],
        ),
        make_df(
            spark,
            ERASURE_REQUESTS_SCHEMA,
            [{"user_id": 7, "requested_at": timestamp_at(0)}],
        ),
    )
    paths = str(tmp_path / "clean"), str(tmp_path / "ledger")
    with stopped_at(DatePartitionedTable, "overwrite", after=True):
        consolidation.consolidate_event_sources(*inputs, *paths)
    consolidation.consolidate_event_sources(*inputs, *paths)
    loading.merge_new_events(inputs[2], paths[0])

    published = clean_table(spark, paths[0]).read().select("event_id", "platform")
    assert sorted(published.collect()) == [("both", "ios"), ("stored", "ios")]
    assert sorted(consolidation.read_source_ledger(spark, paths[1]).collect()) == [
        ("feed", date_at(0), 2, 0, 1, 1, 0),
        ("raw", date_at(0), 3, 1, 1, 0, 1),
        ("stored", date_at(0), 2, 0, 0, 1, 1),
    ]


def test_interrupted_load_preserves_surrogate_keys_without_double_counting(
    spark, tmp_path
):
    rows = [
        make_feature_use_event("a", 0, "search"),
        make_feature_use_event("b", DAY, "search"),
        make_feature_use_event("c", DAY, "notes", user_id=1),
    ]
    events = make_df(spark, CLEAN_EVENTS_SCHEMA, rows)
    catalog = make_df(spark, FEATURE_CATALOG_SCHEMA, [])
    target = warehouse.EventWarehouse(spark, str(tmp_path))
    assert target.load(events, catalog, before=date_at(1)) == [str(date_at(0))]
    initial_rows = target.read().collect()

    with stopped_at(DatePartitionedTable, "overwrite_dates", after=True):
        target.load(events, catalog)
    assert target.read().collect() == initial_rows
    assert target.load(events, catalog) == [str(date_at(1))]
    assert target.load(events, catalog) == []
    a, b, c = sorted(target.read().collect())
    assert all(
        initial_rows[0][key] == a[key] == b[key] != c[key] for key in KEY_COLUMNS
    )
    target.create_views()
    joined = spark.sql(
        "select session_events from facts join sessions using (session_key)"
    )
    assert column(joined, "session_events") == [1, 2, 2]


def to_v1_payload(payload: dict, event_name: str, version: int) -> dict:
    price = payload.get("price")
    if event_name == "purchase" and version == 3 and isinstance(price, dict) and price:
        payload |= {
            key: price.pop(key) for key in ("amount_cents", "currency") if key in price
        }
        if not price:
            del payload["price"]
    if (
        event_name == "purchase"
        and version > 1
        and type(payload.get("amount_cents")) is int
    ):
        payload["amount"] = Decimal(payload.pop("amount_cents")) / 100
    if (
        event_name == "feature_use"
        and version > 1
        and payload.get("feature") is not None
    ):
        payload["feature_name"] = payload.pop("feature")
    return payload


def test_newer_payload_versions_convert_exactly_to_v1(spark, sample_dirs):
    sample_dir = str(sample_dirs / "sf0.1")
    source_payloads = dict(
        tables.read_versioned_feed(spark, sample_dir)
        .select("delivery_id", "properties")
        .collect()
    )
    converted_rows = collect_rows(
        loading_queries.upgrade_versioned_feed(spark, sample_dir)
    )
    assert {row["source_version"] for row in converted_rows} == {1, 2, 3}
    for row in converted_rows:
        expected = parse_json_exact(source_payloads[row["delivery_id"]] or "null")
        if isinstance(expected, dict):
            expected = to_v1_payload(expected, row["event_name"], row["source_version"])
        assert parse_json_exact(row["properties_json"] or "null") == expected


def test_upgrade_counts_rows_with_unsupported_schema_versions(spark, tmp_path):
    deliveries = [
        make_delivery(n, str(n), schema_version=v)
        for n, v in enumerate([1, 2, 3, 4, 0, None])
    ]
    assert loading.add_upgraded_events(
        make_df(spark, FEED_SCHEMA, deliveries), str(tmp_path / "out")
    ) == (6, 3, 3)
