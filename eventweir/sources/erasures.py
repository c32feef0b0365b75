"""Erasure log for a clean table, which prevents later loads from reintroducing erased events.

The log is stored next to the table as `<table>.erasures`, so it survives a full refresh.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.frames import prepare_skew_join
from eventweir.schema import BIGINT, TIMESTAMP, build_schema
from eventweir.sources.files import Location
from eventweir.sources.tables import read_table

CUTOFFS_SCHEMA = build_schema(user_id=BIGINT, requested_at=TIMESTAMP)


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return each user's latest `requested_at`, the inclusive cutoff for erasing their events."""
    valid_requests = requests.filter("user_id is not null")
    return valid_requests.groupBy("user_id").agg(
        F.max("requested_at").alias("requested_at")
    )


def _folder(clean_path: str) -> str:
    return f"{clean_path.rstrip('/')}.erasures"


def _read_recorded_cutoffs(spark: SparkSession, clean_path: str) -> DataFrame | None:
    log_path = _folder(clean_path)
    return (
        read_table(spark, log_path, CUTOFFS_SCHEMA)
        if Location(spark, log_path).exists()
        else None
    )


def record_erasures(requests: DataFrame, clean_path: str) -> None:
    """Append new cutoffs to the erasure log so that they apply to all future loads."""
    cutoffs = get_latest_requests(requests)
    recorded_cutoffs = _read_recorded_cutoffs(requests.sparkSession, clean_path)
    if recorded_cutoffs is not None:
        cutoffs = cutoffs.join(recorded_cutoffs, CUTOFFS_SCHEMA.names, "left_anti")
    cutoffs.write.mode("append").parquet(_folder(clean_path))


def flag_erased(events: DataFrame, clean_path: str) -> DataFrame:
    """Add an `is_erased` flag that is true for events covered by a recorded erasure request."""
    recorded_cutoffs = _read_recorded_cutoffs(events.sparkSession, clean_path)
    if recorded_cutoffs is None:
        return events.withColumn("is_erased", F.lit(False))
    is_erased = (F.col("event_ts") <= F.col("requested_at")).eqNullSafe(True)
    joined_df = events.join(
        prepare_skew_join(get_latest_requests(recorded_cutoffs)), "user_id", "left"
    )
    return joined_df.select(*events.columns, is_erased.alias("is_erased"))


def without_erased(events: DataFrame, clean_path: str) -> DataFrame:
    """Filter out events covered by a recorded erasure request."""
    return flag_erased(events, clean_path).filter("not is_erased").drop("is_erased")
