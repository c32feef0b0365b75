"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventweir.sources.files import OwnedDirectory

# Eagerly writes a DataFrame to the scratch directory and returns the materialized table.
Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventweir-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for all actions in the `with` block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the scratch directory to survive executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_dir(spark))
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch Parquet table that is deleted when the application exits.

    Prefer this to `checkpoint_to_scratch` for large results and join inputs. Downstream reads
    benefit from column pruning, and accurate size statistics let Spark broadcast the table if it
    is small, or otherwise split skewed join keys.
    """
    temp_dir = OwnedDirectory(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "step")
    )
    temp_dir.remove_at_exit()
    return _materialize_as_parquet(rows, (temp_dir / "rows").path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like `written` whose tables are deleted when the block exits."""
    temp_dir = OwnedDirectory(spark, new_scratch_path(spark, "steps"))
    try:
        yield lambda rows: _materialize_as_parquet(
            rows, (temp_dir / uuid.uuid4().hex).path
        )
    finally:
        temp_dir.remove()


@contextmanager
def briefly_written(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` like `written`, but delete the table when the block exits."""
    with scratch_tables(rows.sparkSession) as materialize:
        yield materialize(rows)


def _materialize_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
