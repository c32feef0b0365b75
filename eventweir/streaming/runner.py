"""Read a directory as a stream, run a streaming job, or replay a stored table through one."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from eventweir.session import tuned
from eventweir.sources.files import OwnedDirectory
from eventweir.sources.partitions import WriteMode, write_files
from eventweir.sources.scratch import new_scratch_path

# RocksDB keeps state on disk with lookups by key, and each batch checkpoints only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

ROWS_PER_STATE_PARTITION = 20_000_000


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, up to `max_files` per batch."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select(schema.names)


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None = None,
) -> list[dict]:
    """Resume a job from its checkpoint and process available data, once or at every `interval`.

    Returns Spark's progress reports for the most recent batches.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    with tuned(spark, STATE_SETTINGS):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return query.recentProgress


def replay(
    df: DataFrame,
    offset_col: Column,
    build_job: Callable[[DataFrame], DataStreamWriter],
    checkpoint_path: str,
    num_chunks: int = 3,
    arrived: Callable[[int], None] = lambda offset: None,
) -> None:
    """Replay a stored table through a new streaming job, ordered by the numeric `offset_col`.

    Rows arrive in chunks of roughly equal size. The job stops after each chunk and restarts from
    its checkpoint, as it would under a scheduler. Between chunks, `arrived` is called with the
    offset up to which the input is complete.
    """
    spark = df.sparkSession
    fractions = [index / num_chunks for index in range(1, num_chunks + 1)]
    quantiles, row_count = df.agg(
        F.percentile_approx(offset_col, fractions), F.count("*")
    ).first()
    bounds = (quantiles or [])[:-1]
    chunk_id = sum(((offset_col > bound).cast("int") for bound in bounds), F.lit(0))
    # Every state partition is checkpointed in every batch, and AQE cannot coalesce them.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // ROWS_PER_STATE_PARTITION
    )

    scratch_dir = OwnedDirectory(spark, new_scratch_path(spark, "replay"))
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "inbox"
    chunked_df = df.withColumn("installment", chunk_id)
    write_files(chunked_df, staging_dir.path, WriteMode.NOTHING, "installment")
    for index in sorted(map(int, staging_dir.partition_values("installment"))):
        if index:
            arrived(bounds[index - 1])
        (staging_dir / f"installment={index}").move_to(
            input_dir / f"installment={index}"
        )
        with tuned(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            run(
                spark,
                build_job(read_stream(spark, input_dir.path, df.schema)),
                checkpoint_path,
            )
    scratch_dir.remove()
