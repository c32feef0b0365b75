"""Jobs that rewrite date partitions of the clean table: compaction and erasure."""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.frames import (
    create_literal_df,
    prepare_skew_join,
    alias_columns,
)
from eventweir.schema import BIGINT, CLEAN_EVENTS_SCHEMA, STRING, build_schema
from eventweir.sources.batch_log import BatchLog
from eventweir.sources.dated_table import ROWS_PER_FILE, clean_table
from eventweir.sources.erasures import (
    CUTOFFS_SCHEMA,
    get_latest_requests,
    record_erasures,
)
from eventweir.sources.files import Location, read_parquet_or_empty
from eventweir.sources.scratch import briefly_written

log = logging.getLogger(__name__)

RECEIPTS_SCHEMA = build_schema(CUTOFFS_SCHEMA, erased_events=BIGINT)


def _events_with_file(spark: SparkSession, clean_path: str) -> DataFrame:
    events = spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(clean_path)
    return events.withColumn("file", F.col("_metadata.file_name"))


def compact_clean_table(
    spark: SparkSession, clean_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact date partitions with more files than needed and return statistics for every date.

    A partition is replaced only if its staged copy matches the original row count.
    """
    table = clean_table(spark, clean_path)
    table.finish_replacements()
    partition_sizes = table.sizes()
    fragmented_partitions = {
        day: row_count
        for day, (row_count, file_count) in partition_sizes.items()
        if file_count > math.ceil(row_count / rows_per_file)
    }
    table.replace_dates(
        table.read_all_columns(fragmented_partitions),
        dates=fragmented_partitions.keys(),
        expected_rows=fragmented_partitions,
        rows_per_file=rows_per_file,
    )
    log.info("compacted %d dates of %s", len(fragmented_partitions), clean_path)

    stats_before = create_literal_df(
        spark,
        [(day, file_count) for day, (_, file_count) in partition_sizes.items()],
        build_schema(day=STRING, files_before=BIGINT),
    ).select(F.col("day").cast("date").alias("event_date"), "files_before")
    stats_after = (
        _events_with_file(spark, clean_path)
        .groupBy("event_date")
        .agg(
            *alias_columns(
                events=F.count("*"),
                users=F.count_distinct("user_id"),
                null_payloads=F.count_if(F.isnull("properties_json")),
                first_ts=F.min("event_ts"),
                last_ts=F.max("event_ts"),
                files_after=F.count_distinct("file"),
            )
        )
    )
    return stats_after.join(stats_before, "event_date").select(
        *stats_after.columns[:-1], "files_before", "files_after"
    )


class IncompleteErasureError(RuntimeError):
    """Raised when staging files left by an interrupted run may still contain erased events."""


def _is_erased() -> Column:
    return (F.col("event_ts") <= F.col("requested_at")).eqNullSafe(True)


def _may_contain_erased_events(staging_dir: Location, cutoffs: DataFrame) -> bool:
    """Check staged data for erased events. Partial writes cannot be scanned, so assume a match."""
    data_dir = staging_dir / "rows"
    if not (staging_dir / "done").exists():
        return data_dir.exists()
    staged_events = read_parquet_or_empty(
        staging_dir.spark, data_dir.path, CLEAN_EVENTS_SCHEMA
    )
    return (
        not staged_events.join(prepare_skew_join(cutoffs), "user_id")
        .filter(_is_erased())
        .isEmpty()
    )


def erase_user_events(
    erasure_requests: DataFrame, clean_path: str, receipts_path: str
) -> None:
    """Delete each user's events up to their latest erasure request and write a receipt per user.

    Only affected date partitions are rewritten, and later loads exclude the erased events.
    Receipts are written first, but issued only once no file under the table can contain an erased
    event. If an interrupted run left such files, `IncompleteErasureError` reports their paths after
    the deletion. The first run after their removal issues the receipts, so an interruption neither
    loses nor duplicates them.
    """
    spark = erasure_requests.sparkSession
    Location(spark, clean_path).require("clean table")
    table = clean_table(spark, clean_path)
    table.finish_replacements()
    record_erasures(erasure_requests, clean_path)
    cutoffs = get_latest_requests(erasure_requests)
    run_id = len(Location(spark, f"{receipts_path}/_finished").partition_values("run"))
    receipt_log = BatchLog(spark, receipts_path, RECEIPTS_SCHEMA)

    # Join events to their cutoffs on user and date to avoid skew from high-volume users.
    join_keys = ["user_id", "event_date"]
    user_days = table.read().groupBy(join_keys).agg(F.min("event_ts").alias("event_ts"))
    with briefly_written(
        user_days.join(cutoffs, "user_id").filter(_is_erased())
    ) as affected_user_days:
        affected_dates = table.rows_per_date(affected_user_days).keys()
        events = table.read_all_columns(affected_dates).join(
            affected_user_days.drop("event_ts"), join_keys, "left"
        )
        erased_counts = events.filter(_is_erased()).groupBy("user_id").count()
        receipts = cutoffs.join(erased_counts, "user_id", "left")
        receipt_log.write(
            receipts.withColumn("erased_events", F.zeroifnull("count")), run_id
        )
        retained_events = events.filter(~_is_erased()).drop("requested_at")
        table.replace_dates(
            retained_events,
            affected_dates,
            confirm=f"{receipts_path}/_finished/run={run_id}",
        )
    log.info("erased events on %d dates of %s", len(affected_dates), clean_path)

    receipt_cutoffs = get_latest_requests(receipt_log.read())
    if blocking_paths := [
        staging_dir.path
        for staging_dir in table.leftovers()
        if _may_contain_erased_events(staging_dir, receipt_cutoffs)
    ]:
        raise IncompleteErasureError(
            f"receipts are withheld until you delete {blocking_paths} and run this again"
        )
    Location(spark, f"{receipts_path}/_issued/run={run_id}").make_folder()


def read_receipts(spark: SparkSession, receipts_path: str) -> DataFrame:
    """Return each user's latest erasure request and total erased events across issued receipts."""
    issued_runs = Location(spark, f"{receipts_path}/_issued").partition_values("run")
    return (
        BatchLog(spark, receipts_path, RECEIPTS_SCHEMA)
        .read(before=max(map(int, issued_runs), default=-1) + 1)
        .groupBy("user_id")
        .agg(
            *alias_columns(
                requested_at=F.max("requested_at"), erased_events=F.sum("erased_events")
            )
        )
    )
