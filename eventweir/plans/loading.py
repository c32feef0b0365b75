"""Jobs that incrementally load events into the clean table.

Loads are append-only and skip existing event IDs. Late-arriving events therefore never overwrite
existing rows in their date partition, and an interrupted run can be completed by rerunning it.
"""

import logging
from collections import Counter
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import create_literal_df
from eventweir.functions.text import is_not_blank
from eventweir.operators import recovery
from eventweir.operators.cleaning import (
    DEDUPE_ORDER,
    dedupe_events,
    derive_event_date,
    get_first_deliveries,
    normalize_labels,
    project_clean_columns,
    stage_counts,
    standardize,
    filter_valid_events,
    exclude_known_ids,
)
from eventweir.operators.envelope import (
    app_log_envelopes,
    app_log_payloads,
    assign_session_ids,
)
from eventweir.operators.rules import DEFAULT_CONTRACT, EventContract
from eventweir.operators.versions import CONVERSIONS
from eventweir.schema import BIGINT, CLEAN_EVENTS_SCHEMA, DATE, STRING, build_schema
from eventweir.sources import raw_zone
from eventweir.sources.dated_table import clean_table
from eventweir.sources.erasures import without_erased
from eventweir.sources.files import read_parquet_or_empty
from eventweir.sources.scratch import briefly_written

log = logging.getLogger(__name__)

MAX_REJECTED_RATIO = 0.05

LEDGER_SCHEMA = build_schema(
    landing_date=DATE, raw_rows=BIGINT, valid_rows=BIGINT, inserted_rows=BIGINT
)
GATE_DECISIONS_SCHEMA = build_schema(
    landing_date=DATE,
    raw_rows=BIGINT,
    rejected_rows=BIGINT,
    status=STRING,
    published_rows=BIGINT,
)


class MergeCounts(NamedTuple):
    """Row counts by outcome, summing to the feed total. Erased events count as `already_stored`."""

    inserted: int
    already_stored: int
    repeated: int
    rejected: int


class ImportCounts(NamedTuple):
    """Counts of activity table rows read, rejected and inserted."""

    read: int
    rejected: int
    written: int


class UpgradeCounts(NamedTuple):
    """Counts of feed rows read, skipped for an unsupported schema version, and written."""

    read: int
    unknown_version: int
    written: int


def insert_new_events(
    events: DataFrame, clean_path: str, max_events: int | None = None
) -> int:
    """Append events whose IDs are not in the table and return the number inserted.

    `events` must already be clean and deduplicated. Columns outside the clean schema are stored
    as lineage metadata. Events covered by one of the table's erasure requests are excluded.
    """
    lineage_columns = {
        f.name: f.dataType
        for f in events.schema
        if f.name not in CLEAN_EVENTS_SCHEMA.names
    }
    table = clean_table(events.sparkSession, clean_path, **lineage_columns)
    table.finish_replacements()
    new_events = exclude_known_ids(events, table.read(), max_events)
    return table.append(without_erased(new_events, clean_path))


def _parse_and_validate(lines: DataFrame, contract: EventContract) -> DataFrame:
    """Parse lines into clean columns with validity flags. Jobs materialize this to parse once."""
    events = standardize(raw_zone.decode_lines(lines), contract).withColumns(
        {"is_row": is_not_blank("raw_line"), "is_valid": contract.is_valid()}
    )
    return project_clean_columns(events, "landing_date", "is_row", "is_valid")


class _LandingBatch:
    """A batch of validated lines ready to insert, with row counts per landing date."""

    def __init__(self, validated: DataFrame):
        counts = validated.groupBy("landing_date").agg(
            F.count_if("is_row"), F.count_if("is_valid")
        )
        daily_counts = counts.collect()
        self.raw_rows = Counter({day: count for day, count, _ in daily_counts})
        self.valid_rows = Counter({day: count for day, _, count in daily_counts})
        self._valid = project_clean_columns(
            validated.filter("is_valid"), "landing_date"
        )

    def insert(self, landing_dates: list[date], clean_path: str) -> Counter:
        """Insert each new event from the earliest of `landing_dates` it appears on.

        Return the inserted row count per landing date. Counts are read back from the table by
        `landing_date`, so they include rows written by an earlier, interrupted run.
        """
        date_filter = F.col("landing_date").isin(landing_dates)
        events = dedupe_events(
            self._valid.filter(date_filter), order_by=("landing_date", *DEDUPE_ORDER)
        )
        insert_new_events(
            events, clean_path, sum(self.valid_rows[day] for day in landing_dates)
        )
        stored_events = clean_table(
            events.sparkSession, clean_path, landing_date=DATE
        ).read()
        return Counter(
            dict(
                stored_events.filter(date_filter)
                .groupBy("landing_date")
                .count()
                .collect()
            )
        )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return one row per loaded landing date, with the running insert total as `table_rows`."""
    table_rows = F.sum("inserted_rows").over(Window.orderBy("landing_date"))
    return read_parquet_or_empty(spark, ledger_path, LEDGER_SCHEMA).withColumn(
        "table_rows", table_rows
    )


def load_landing_days(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    ledger_path: str,
    before: date = date.max,
    contract: EventContract = DEFAULT_CONTRACT,
) -> list[date]:
    """Load the landing dates not yet recorded in the ledger and return them.

    Each date is loaded only once, so use `before` to exclude dates that are still receiving data.
    """
    ledger = read_parquet_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    loaded_dates = {row.landing_date for row in ledger.select("landing_date").collect()}
    pending_dates = [
        d
        for d in raw_zone.list_landing_dates(spark, raw_path)
        if d < before and d not in loaded_dates
    ]
    if not pending_dates:
        return []

    with briefly_written(
        _parse_and_validate(
            raw_zone.read_lines(spark, raw_path, pending_dates), contract
        )
    ) as validated:
        batch = _LandingBatch(validated)
        inserted_counts = batch.insert(pending_dates, clean_path)
    entries = [
        (day, batch.raw_rows[day], batch.valid_rows[day], inserted_counts[day])
        for day in pending_dates
    ]
    # Write one file per run so all of its dates are committed to the ledger atomically.
    create_literal_df(spark, entries, LEDGER_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(ledger_path)
    log.info(
        "loaded %d landing days, %s to %s",
        len(pending_dates),
        pending_dates[0],
        pending_dates[-1],
    )
    return pending_dates


def gate_landing_days(
    lines: DataFrame,
    clean_path: str,
    quarantine_path: str,
    max_rejected_ratio: float = MAX_REJECTED_RATIO,
    contract: EventContract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Publish or quarantine each landing date based on its rejection rate; return the decisions.

    A high rejection rate suggests a broken producer, so even rows that pass validation are suspect.
    The entire date is copied to the quarantine, a raw zone it can be loaded from after review.
    """
    threshold = Decimal(str(max_rejected_ratio))
    with briefly_written(_parse_and_validate(lines, contract)) as validated:
        batch = _LandingBatch(validated)
        raw_rows = batch.raw_rows
        rejected_rows = batch.raw_rows - batch.valid_rows
        quarantined_dates = [
            day
            for day in sorted(raw_rows)
            if rejected_rows[day] > raw_rows[day] * threshold
        ]
        accepted_dates = [
            day for day in sorted(raw_rows) if day not in quarantined_dates
        ]

        raw_zone.write_lines(
            lines.filter(F.col("landing_date").isin(quarantined_dates)), quarantine_path
        )
        published_rows = batch.insert(accepted_dates, clean_path)
    log.info(
        "published %d landing days and held %s",
        len(accepted_dates),
        [*map(str, quarantined_dates)],
    )

    status_by_date = dict.fromkeys(accepted_dates, "published") | dict.fromkeys(
        quarantined_dates, "held"
    )
    decisions = [
        (
            day,
            raw_rows[day],
            rejected_rows[day],
            status_by_date[day],
            published_rows[day],
        )
        for day in sorted(raw_rows)
    ]
    return create_literal_df(lines.sparkSession, decisions, GATE_DECISIONS_SCHEMA)


def merge_new_events(
    feed: DataFrame, clean_path: str, contract: EventContract = DEFAULT_CONTRACT
) -> MergeCounts:
    """Insert the first valid delivery of each new event, with `origin` set to `new`."""
    raw_count, valid_count, distinct_count = stage_counts(feed, contract).first()
    events = project_clean_columns(
        get_first_deliveries(filter_valid_events(feed, contract))
    )
    inserted_count = insert_new_events(
        events.withColumn("origin", F.lit("new")), clean_path, distinct_count
    )
    counts = MergeCounts(
        inserted_count,
        distinct_count - inserted_count,
        valid_count - distinct_count,
        raw_count - valid_count,
    )
    log.info("merged into %s: %s", clean_path, counts)
    return counts


def read_with_origin(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read the clean table with `origin`: `new` for rows added by a merge, otherwise `stored`."""
    return (
        clean_table(spark, clean_path, origin=STRING)
        .read()
        .fillna({"origin": "stored"})
    )


def add_recovered_events(
    feed: DataFrame, clean_path: str, contract: EventContract = DEFAULT_CONTRACT
) -> int:
    """Insert events rejected only for their timestamp format and return the number inserted."""
    events = recovery.recover_rejected_times(feed, contract)
    return insert_new_events(events, clean_path, feed.count())


def add_upgraded_events(
    feed: DataFrame, clean_path: str, contract: EventContract = DEFAULT_CONTRACT
) -> UpgradeCounts:
    """Convert and insert events from all supported schema versions."""
    is_supported = F.col("schema_version").isin(*contract.versions, *CONVERSIONS)
    read_count, supported_count = feed.agg(
        F.count("*"), F.count_if(is_supported)
    ).first()
    events = recovery.upgrade_schema_versions(feed, contract=contract)
    counts = UpgradeCounts(
        read_count,
        read_count - supported_count,
        insert_new_events(events, clean_path, supported_count),
    )
    log.info("upgraded into %s: %s", clean_path, counts)
    return counts


def import_app_log(
    app_log: DataFrame, clean_path: str, contract: EventContract = DEFAULT_CONTRACT
) -> ImportCounts:
    """Import an application's activity table into the clean table, preserving `log_id`."""
    normalized = (
        app_log_payloads(app_log_envelopes(normalize_labels(app_log)))
        .withColumn("event_ts", F.timestamp_seconds(F.unix_seconds("logged_at")))
        .transform(derive_event_date)
    )
    # Assign session IDs after validation so rejected rows cannot bridge an inactivity gap.
    is_valid = contract.is_valid(waived=["require_session_id"])
    read_count, valid_count = normalized.agg(F.count("*"), F.count_if(is_valid)).first()
    events = assign_session_ids(normalized.filter(is_valid), "logged_at")
    inserted_count = insert_new_events(
        project_clean_columns(events, "log_id"), clean_path, valid_count
    )

    counts = ImportCounts(read_count, read_count - valid_count, inserted_count)
    log.info("imported into %s: %s", clean_path, counts)
    return counts
