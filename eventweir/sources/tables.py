"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventweir import schema


def read_table(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    """Read a Parquet table with its columns in schema order, regardless of partitioning."""
    return spark.read.schema(table_schema).parquet(path).select(table_schema.names)


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw zone lines with their landing dates."""
    return read_table(spark, f"{data_dir}/event_lines.parquet", schema.RAW_LINES_SCHEMA)


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unvalidated events from a streaming producer, one row per delivery."""
    return read_table(spark, f"{data_dir}/event_feed.parquet", schema.FEED_SCHEMA)


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean events written by previous loads."""
    return read_table(
        spark, f"{data_dir}/event_history.parquet", schema.CLEAN_EVENTS_SCHEMA
    )


def app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an application's flat activity table."""
    return read_table(spark, f"{data_dir}/app_log.parquet", schema.APP_LOG_SCHEMA)


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users' requests to have their events deleted."""
    return read_table(
        spark, f"{data_dir}/erasure_requests.parquet", schema.ERASURE_REQUESTS_SCHEMA
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog of features and their allowed actions."""
    return read_table(
        spark, f"{data_dir}/feature_catalog.parquet", schema.FEATURE_CATALOG_SCHEMA
    )


def read_versioned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read event deliveries from producers running multiple schema versions concurrently."""
    return read_table(spark, f"{data_dir}/versioned_feed.parquet", schema.FEED_SCHEMA)


def read_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read additional clean events that have not yet been screened for abuse."""
    return read_table(
        spark, f"{data_dir}/recent_events.parquet", schema.CLEAN_EVENTS_SCHEMA
    )
