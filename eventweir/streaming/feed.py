"""Streaming jobs over a producer's unvalidated deliveries, which arrive in `delivery_id` order."""

import logging
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventweir.functions.times import (
    HOUR,
    period_number,
    period_start,
    shift_timestamp,
    utc_date,
)
from eventweir.operators.cleaning import (
    standardize,
    filter_valid_events,
    exclude_known_ids,
)
from eventweir.operators.payloads import extract_properties
from eventweir.operators.rules import DEFAULT_CONTRACT, EventContract, reason_list
from eventweir.schema import (
    BIGINT,
    CLEAN_EVENTS_SCHEMA,
    DATE,
    FEED_SCHEMA,
    STRING,
    TIMESTAMP,
    TOTAL_AMOUNT,
    build_schema,
)
from eventweir.sources.batch_log import BatchLog
from eventweir.sources.dated_table import DatePartitionedTable, clean_table
from eventweir.sources.erasures import without_erased
from eventweir.sources.files import Location
from eventweir.sources.partitions import rebalance_by_partition
from eventweir.sources.scratch import cached
from eventweir.streaming.retries import delivery_counts_stream, get_first_deliveries
from eventweir.streaming.upserts import upsert_batch

log = logging.getLogger(__name__)

ALLOWED_DELAY = timedelta(hours=72)

# Columns needed to distinguish a first delivery from a retry.
_ID_COLUMNS = ("event_id", "delivery_id", "event_date")


def late_events(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of valid deliveries that `clean_stream` excluded for arriving too late."""
    return BatchLog(
        spark,
        path,
        build_schema(CLEAN_EVENTS_SCHEMA, delivery_id=BIGINT, received_at=TIMESTAMP),
    )


def quarantined_deliveries_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of raw invalid deliveries and the validation rules they failed."""
    schema = build_schema(FEED_SCHEMA, failed_rules=STRING, received_date=DATE)
    return BatchLog(spark, path, schema, partition_by=["received_date"])


def accepted_deliveries_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of raw deliveries that passed validation."""
    return BatchLog(spark, path, FEED_SCHEMA)


def hourly_counts_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the output table of `hourly_counts_stream`."""
    schema = build_schema(
        event_date=DATE,
        hour_start=TIMESTAMP,
        event_name=STRING,
        platform=STRING,
        events=BIGINT,
        late_events=BIGINT,
    )
    return DatePartitionedTable(spark, path, schema)


def revenue_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the output table of `revenue_stream`."""
    schema = build_schema(
        event_date=DATE, currency=STRING, purchases=BIGINT, total_amount=TOTAL_AMOUNT
    )
    return DatePartitionedTable(spark, path, schema)


def _is_late(delay: timedelta) -> Column:
    return F.col("received_at") > shift_timestamp("event_ts", delay)


def _read_stored_ids(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read the clean table's event IDs as a stream, so that each file is read only once."""
    Location(spark, clean_path).make_folder()
    reader = spark.readStream.options(recursiveFileLookup=True, ignoreMissingFiles=True)
    return reader.schema(build_schema(event_id=STRING)).parquet(clean_path)


def clean_stream(
    feed: DataFrame,
    clean_path: str,
    late_path: str,
    allowed_delay: timedelta = ALLOWED_DELAY,
    contract: EventContract = DEFAULT_CONTRACT,
) -> DataStreamWriter:
    """Append deduplicated valid events to the clean table and route late ones to `late_path`.

    Events that other jobs have written to the table, or erased from it, are skipped.
    """
    is_too_late = _is_late(allowed_delay).eqNullSafe(True)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = clean_table(batch_df.sparkSession, clean_path)
        late_log = late_events(batch_df.sparkSession, late_path)
        with cached(batch_df):
            new_df = without_erased(
                get_first_deliveries(batch_df.filter(~is_too_late)), clean_path
            )
            if late_log.has(batch_id):
                # A previous attempt at this batch may have appended some of the same rows.
                new_df = exclude_known_ids(
                    new_df, table.read_dates(table.rows_per_date(new_df))
                )
            late_count = late_log.write(batch_df.filter(is_too_late), batch_id)
            added_count = table.append(new_df)
        log.info(
            "batch %d: %d events added, %d too late", batch_id, added_count, late_count
        )

    spark = feed.sparkSession
    valid_df = filter_valid_events(feed, contract)
    clean_table(spark, clean_path).finish_replacements()
    ids_df = (
        valid_df.filter(~is_too_late)
        .select("event_id")
        .union(_read_stored_ids(spark, clean_path))
    )
    return delivery_counts_stream(valid_df, ids_df, write_batch)


def quarantine_stream(
    feed: DataFrame,
    quarantine_path: str,
    accepted_path: str,
    contract: EventContract = DEFAULT_CONTRACT,
) -> DataStreamWriter:
    """Validate each delivery and route it, unchanged, to the quarantine log or the accepted log."""
    validated_df = standardize(
        feed.withColumn("sent", F.struct(*FEED_SCHEMA.names)), contract
    ).select(
        "sent.*",
        reason_list(contract.failures()).alias("failed_rules"),
        utc_date("received_at").alias("received_date"),
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        is_valid = F.col("failed_rules") == ""
        with cached(batch_df):
            valid_df = batch_df.filter(is_valid)
            invalid_df = rebalance_by_partition(
                batch_df.filter(~is_valid), "received_date"
            )
            rejected_count = quarantined_deliveries_log(spark, quarantine_path).write(
                invalid_df, batch_id
            )
            accepted_count = accepted_deliveries_log(spark, accepted_path).write(
                valid_df, batch_id
            )
        log.info(
            "batch %d: %d accepted, %d quarantined",
            batch_id,
            accepted_count,
            rejected_count,
        )

    return validated_df.writeStream.foreachBatch(route_batch)


def _running_totals_stream(
    events: DataFrame,
    table: DatePartitionedTable,
    measures: Mapping[str, Column],
    counted_if: str = "true",
) -> DataStreamWriter:
    """Maintain sums of `measures` over distinct events in `table`, grouped by its other columns."""
    group_keys = [name for name in table.schema.names if name not in measures]

    def sum_measures(df: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).cast(table.schema[name].dataType).alias(name)
            for name in measures
        )
        return df.groupBy(group_keys).agg(*totals)

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        subtotals = sum_measures(
            get_first_deliveries(batch_df).filter(counted_if).withColumns(measures)
        )
        upsert_batch(table, batch_id, subtotals, sum_measures)

    return delivery_counts_stream(events, events, upsert_totals)


def hourly_counts_stream(
    feed: DataFrame,
    table_path: str,
    allowed_delay: timedelta = ALLOWED_DELAY,
    contract: EventContract = DEFAULT_CONTRACT,
) -> DataStreamWriter:
    """Count distinct valid events, and those over an hour late, by hour, type and platform."""
    on_time_df = filter_valid_events(feed, contract).filter(~_is_late(allowed_delay))
    events = on_time_df.select(
        *_ID_COLUMNS,
        "event_name",
        "platform",
        period_start(period_number("event_ts", HOUR), HOUR).alias("hour_start"),
        _is_late(HOUR).alias("is_late"),
    )
    measures = {"events": F.lit(1), "late_events": F.col("is_late").cast("int")}
    table = hourly_counts_table(feed.sparkSession, table_path)
    return _running_totals_stream(events, table, measures)


def revenue_stream(
    feed: DataFrame, table_path: str, contract: EventContract = DEFAULT_CONTRACT
) -> DataStreamWriter:
    """Maintain purchase counts and revenue by date and currency, with no limit on lateness."""
    # Deduplicate across all event types: a purchase that reuses another event's ID is a retry.
    parsed_df = extract_properties(
        filter_valid_events(feed, contract), "currency", "amount", only="purchase"
    )
    events = parsed_df.select(*_ID_COLUMNS, "event_name", "currency", "amount")
    measures = {"purchases": F.lit(1), "total_amount": F.col("amount")}
    table = revenue_table(feed.sparkSession, table_path)
    return _running_totals_stream(
        events, table, measures, counted_if="event_name = 'purchase'"
    )
