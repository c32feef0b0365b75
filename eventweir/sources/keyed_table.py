"""A merge-on-read Parquet table with one row per key, where upserts write only changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.functions.frames import create_literal_df
from eventweir.sources.batch_log import BatchLog

# Write a full snapshot at this interval to limit the number of batches a reader has to merge.
VERSIONS_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class KeyedTable:
    """A view of the table after its first `versions` versions. Key columns may contain nulls.

    The owning job tracks the number of committed versions, so several tables can be committed
    together and an interrupted update can simply be retried. Batch directories are reused after
    two snapshots, which bounds the storage used by old versions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    versions: int

    def read(self) -> DataFrame:
        """Read the last snapshot and apply the latest subsequent change for each key."""
        if not self.versions:
            return create_literal_df(self.spark, [], self.schema)
        latest_batch_id = self._batch(self.versions - 1)
        snapshot_batch_id = latest_batch_id - latest_batch_id % VERSIONS_PER_SNAPSHOT
        snapshot = self._log.read_batches([snapshot_batch_id]).drop("batch_id")
        if latest_batch_id == snapshot_batch_id:
            return snapshot
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
        )
        changes = self._log.read_batches(
            range(snapshot_batch_id + 1, latest_batch_id + 1)
        ).withColumn("_age", row_num)
        return self._overlaid(snapshot, changes.filter("_age = 1"))

    def rows_for(self, others: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in `others`."""
        return self._matched(self.read(), others, "left_semi")

    def write_next(self, changes: DataFrame) -> None:
        """Write the next version by upserting `changes` on the key columns."""
        if self.versions % VERSIONS_PER_SNAPSHOT == 0:
            changes = self._overlaid(self.read(), changes)
        self._log.write(changes, self._batch(self.versions))

    @property
    def _log(self) -> BatchLog:
        return BatchLog(self.spark, self.path, self.schema)

    @staticmethod
    def _batch(version: int) -> int:
        return version % (2 * VERSIONS_PER_SNAPSHOT)

    def _matched(self, df: DataFrame, others: DataFrame, how: str) -> DataFrame:
        keys_df = others.select(*(F.col(key).alias(f"_{key}") for key in self.keys))
        join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self.keys]
        return df.join(keys_df, join_condition, how)

    def _overlaid(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        return self._matched(base_df, changes, "left_anti").union(
            changes.select(self.schema.names)
        )
