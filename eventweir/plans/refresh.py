"""Jobs that scan the entire raw zone: full refresh, backfill and audit."""

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventweir.operators.audits import audit_contract
from eventweir.operators.cleaning import (
    dedupe_events,
    project_clean_columns,
    stage_metrics,
    dedupe_with_counts,
    filter_valid_events,
    exclude_known_ids,
)
from eventweir.operators.rules import DEFAULT_CONTRACT, EventContract
from eventweir.operators.schema_inference import ObservedSchema
from eventweir.schema import RAW_LINES_SCHEMA, STRING, build_schema
from eventweir.sources.dated_table import DatePartitionedTable, clean_table
from eventweir.sources.erasures import flag_erased, without_erased
from eventweir.sources.partitions import WriteMode, rebalance_by_partition, write_files
from eventweir.sources.raw_zone import parse_lines, read_lines
from eventweir.sources.scratch import checkpoint_to_scratch

log = logging.getLogger(__name__)

QUARANTINED_LINES_SCHEMA = build_schema(RAW_LINES_SCHEMA, violations=STRING)


class RefreshCounts(NamedTuple):
    """Counts of raw, valid and deduplicated output rows."""

    raw_rows: int
    valid_rows: int
    output_rows: int


class RefreshReport(NamedTuple):
    """Row counts and inferred raw schema of a refresh. See `raw_schema.fields()`/`.changes()`."""

    counts: RefreshCounts
    raw_schema: ObservedSchema


def refresh_clean_table(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    contract: EventContract = DEFAULT_CONTRACT,
) -> RefreshReport:
    """Overwrite the clean table with valid, deduplicated events from the raw zone.

    One lightweight scan infers the schema of all lines and a second cleans them. Counts are
    observed in the write stage, the only stage whose tasks are never double-counted when lost
    partitions are recomputed. Previously erased events remain excluded.
    """
    lines = read_lines(spark, raw_path)
    raw_schema = ObservedSchema.of(lines)

    deduplicated = flag_erased(
        dedupe_with_counts(parse_lines(lines), contract), clean_path
    )
    is_output_row = F.isnotnull("event_id") & ~F.col("is_erased")
    observation = Observation()
    events = rebalance_by_partition(deduplicated, "event_date").observe(
        observation, *stage_metrics(is_output_row)
    )
    output_events = project_clean_columns(events.filter(is_output_row))
    write_files(output_events, clean_path, WriteMode.EVERYTHING, "event_date")

    counts = RefreshCounts(**observation.get)
    log.info("refreshed %s: %s", clean_path, counts)
    for field_path, data_type in raw_schema.fields().toLocalIterator():
        log.info("raw field %s: %s", field_path, data_type)
    return RefreshReport(counts, raw_schema)


def backfill_event_dates(
    raw: DataFrame,
    clean_path: str,
    start_date: date,
    end_date: date,
    contract: EventContract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Rebuild an inclusive range of event dates; return before and after row counts for all dates.

    `raw` should cover the entire raw zone, since events can arrive weeks late. An event ID already
    stored under a date outside the range stays in its existing partition.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    table = clean_table(raw.sparkSession, clean_path)
    table.finish_replacements()
    existing = table.read()
    counts_before = checkpoint_to_scratch(
        existing.groupBy("event_date").agg(F.count("*").alias("rows_before"))
    )

    in_range = F.col("event_date").between(start_date, end_date)
    backfill_events = dedupe_events(
        project_clean_columns(filter_valid_events(raw, contract).filter(in_range))
    )
    table.replace_dates(
        exclude_known_ids(
            without_erased(backfill_events, clean_path), existing.filter(~in_range)
        ),
        [
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 1)
        ],
    )

    counts_after = (
        table.read().groupBy("event_date").agg(F.count("*").alias("rows_after"))
    )
    return checkpoint_to_scratch(
        counts_before.join(counts_after, "event_date", "full").fillna(0)
    )


def audit_raw_lines(
    lines: DataFrame, quarantine_path: str, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return all violations and quarantine rejected lines with their reasons, by landing date.

    The quarantine partition of every audited date is replaced, even if no rejected lines remain.
    """
    violations = checkpoint_to_scratch(audit_contract(lines, contract))
    quarantine = DatePartitionedTable(
        lines.sparkSession, quarantine_path, QUARANTINED_LINES_SCHEMA, "landing_date"
    )
    existing_dates = quarantine.dates()
    rejected_lines = violations.filter("rejected")
    rejected_count = quarantine.overwrite_dates(rejected_lines)
    if existing_dates:
        audited_counts = quarantine.rows_per_date(
            lines.filter(quarantine.on_dates(existing_dates))
        )
        quarantine.empty_dates(
            audited_counts.keys() - quarantine.rows_per_date(rejected_lines).keys()
        )
    log.info("quarantined %d lines in %s", rejected_count, quarantine_path)
    return violations
