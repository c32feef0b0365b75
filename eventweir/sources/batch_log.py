"""A Parquet table partitioned by batch ID, with idempotent batch writes."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.functions.frames import create_literal_df
from eventweir.schema import BIGINT, build_schema
from eventweir.sources.files import Location, read_parquet_or_empty
from eventweir.sources.partitions import WriteMode, write_and_count


@dataclass(frozen=True)
class BatchLog:
    """Stores each batch in a `batch_id=N` partition. A retry overwrites the previous attempt."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> int:
        """Overwrite the batch with `df` and return the number of rows written."""
        batch_path = self._folder(batch_id)
        columns = self.schema.names
        return write_and_count(
            df.select(columns), batch_path, WriteMode.EVERYTHING, *self.partition_by
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch directory exists, even if the write did not complete."""
        return Location(self.spark, self._folder(batch_id)).exists()

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than `before`."""
        df = read_parquet_or_empty(
            self.spark, self.path, build_schema(self.schema, batch_id=BIGINT)
        )
        return (df if before is None else df.filter(F.col("batch_id") < before)).drop(
            "batch_id"
        )

    def read_batches(self, batch_ids: Collection[int]) -> DataFrame:
        """Read the given existing batches, with `batch_id`, without listing other partitions."""
        read_schema = build_schema(self.schema, batch_id=BIGINT)
        if not batch_ids:
            return create_literal_df(self.spark, [], read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).select(read_schema.names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"
