"""Consolidate stored events, raw files and a feed into one clean table and reconcile row counts."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns
from eventweir.functions.times import utc_date
from eventweir.operators.cleaning import dedupe_events, standardize, exclude_known_ids
from eventweir.operators.rules import DEFAULT_CONTRACT, EventContract
from eventweir.schema import BIGINT, CLEAN_EVENTS_SCHEMA, DATE, STRING, build_schema
from eventweir.sources.dated_table import RowCountMismatchError, clean_table
from eventweir.sources.erasures import flag_erased, record_erasures
from eventweir.sources.scratch import briefly_written, checkpoint_to_scratch
from eventweir.sources.tables import read_table

log = logging.getLogger(__name__)

_SOURCE_COLUMNS = ["source", "source_date"]
SOURCE_LEDGER_SCHEMA = build_schema(
    source=STRING,
    source_date=DATE,
    input_rows=BIGINT,
    rejected_rows=BIGINT,
    duplicate_rows=BIGINT,
    erased_rows=BIGINT,
    kept_rows=BIGINT,
)

# Sort order that selects which duplicate to keep when the event ID is not already stored.
_PRECEDENCE = ("source_date", "event_ts", "user_id", "is_feed")


def _tag_with_source(events: DataFrame, source: str, source_date: Column) -> DataFrame:
    return events.select(
        *CLEAN_EVENTS_SCHEMA.names,
        *alias_columns(source=source, source_date=source_date),
    )


def _deduplicate_by_precedence(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Deduplicate by event ID. Existing events take precedence, so only their IDs are shuffled."""
    candidates = incoming.select(
        *existing.columns, (F.col("source") == "feed").alias("is_feed")
    )
    deduplicated = dedupe_events(candidates, order_by=_PRECEDENCE).drop("is_feed")
    return existing.unionByName(
        exclude_known_ids(deduplicated, existing, incoming.count())
    )


def consolidate_event_sources(
    history: DataFrame,
    raw: DataFrame,
    feed: DataFrame,
    erasure_requests: DataFrame,
    clean_path: str,
    ledger_path: str,
    contract: EventContract = DEFAULT_CONTRACT,
) -> None:
    """Overwrite the clean table with valid, deduplicated, non-erased events from all three sources.

    Erasures are applied after deduplication so a duplicate cannot replace an erased event. They
    also apply to later loads. The ledger is written only if row counts match the table on
    every date.
    """
    table = clean_table(history.sparkSession, clean_path)
    record_erasures(erasure_requests, clean_path)
    existing = _tag_with_source(history, "stored", F.col("event_date"))
    incoming = _tag_with_source(
        standardize(raw, contract), "raw", F.col("landing_date")
    ).union(
        _tag_with_source(standardize(feed, contract), "feed", utc_date("received_at"))
    )
    with briefly_written(
        incoming.withColumn("is_valid", contract.is_valid())
    ) as validated:
        deduplicated = flag_erased(
            _deduplicate_by_precedence(existing, validated.filter("is_valid")),
            clean_path,
        )
        table.overwrite(deduplicated.filter("not is_erased"))
        outcome_counts = checkpoint_to_scratch(
            deduplicated.groupBy(*_SOURCE_COLUMNS, "event_date", "is_erased").count()
        )
        input_counts = checkpoint_to_scratch(
            validated.unionByName(existing.withColumn("is_valid", F.lit(True)))
            .groupBy(_SOURCE_COLUMNS)
            .agg(
                *alias_columns(
                    input_rows=F.count("*"),
                    rejected_rows=F.count_if(~F.col("is_valid")),
                )
            )
        )

    expected_counts = (
        outcome_counts.filter("not is_erased")
        .groupBy(F.col("event_date").cast("string"))
        .sum("count")
    )
    if dict(expected_counts.collect()) != table.rows_per_date(table.read()):
        raise RowCountMismatchError(
            f"{clean_path} does not hold the rows that were to be kept"
        )

    source_totals = outcome_counts.groupBy(_SOURCE_COLUMNS).agg(
        F.expr("sum(count) filter (where is_erased) as erased_rows"),
        F.expr("sum(count) filter (where not is_erased) as kept_rows"),
    )
    duplicate_count = F.expr("input_rows - rejected_rows - erased_rows - kept_rows")
    ledger = (
        input_counts.join(source_totals, _SOURCE_COLUMNS, "left")
        .fillna(0)
        .withColumn("duplicate_rows", duplicate_count)
    )
    ledger.select(SOURCE_LEDGER_SCHEMA.names).write.mode("overwrite").parquet(
        ledger_path
    )
    log.info("published %s, with its ledger in %s", clean_path, ledger_path)


def read_source_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the input, rejected, duplicate, erased and kept row counts per source and date."""
    return read_table(spark, ledger_path, SOURCE_LEDGER_SCHEMA)
