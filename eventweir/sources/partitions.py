"""Helpers for writing partitioned output."""

from enum import Enum

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eventweir.session import tuned


class WriteMode(Enum):
    """The data a write overwrites, as a Spark (save mode, partition overwrite mode) pair."""

    NOTHING = ("append", "static")
    WRITTEN_PARTITIONS = ("overwrite", "dynamic")
    EVERYTHING = ("overwrite", "static")


def rebalance_by_partition(df: DataFrame, partition_column: str) -> DataFrame:
    """Colocate rows by partition column. Adaptive query execution splits oversized partitions."""
    return df.hint("rebalance", partition_column)


def write_files(
    df: DataFrame,
    path: str,
    write_mode: WriteMode,
    *partition_by: str,
    file_format: str = "parquet"
) -> None:
    """Write `df` partitioned by the given columns, keeping its distribution and sort order."""
    save_mode, overwrite_mode = write_mode.value
    writer = df.write.format(file_format).partitionBy(*partition_by).mode(save_mode)
    # Per-file overhead dominates small loads that span many dates, so avoid coalescing to one task.
    settings = (
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
        if partition_by
        else {}
    )
    with tuned(df.sparkSession, settings):
        writer.option("partitionOverwriteMode", overwrite_mode).save(path)


def write_and_count(
    df: DataFrame, path: str, write_mode: WriteMode, *partition_by: str
) -> int:
    """Write `df` as Parquet and return the row count without a second pass over the data."""
    observation = Observation()
    write_files(
        df.observe(observation, F.count("*").alias("rows")),
        path,
        write_mode,
        *partition_by
    )
    return observation.get["rows"]
