"""Read and write operations for date-partitioned Parquet tables."""

import json
import logging
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from eventweir.functions.frames import create_literal_df
from eventweir.schema import BIGINT, CLEAN_EVENTS_SCHEMA, STRING, build_schema
from eventweir.session import tuned
from eventweir.sources.files import Location, OwnedDirectory, read_parquet_or_empty
from eventweir.sources.partitions import (
    WriteMode,
    rebalance_by_partition,
    write_and_count,
    write_files,
)

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

# Dates read from data stay strings: a bad clock can produce values outside Python's date range.
Day = date | str

# Only the DataSource V2 Parquet reader can compute counts from file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Matches file names from Spark's partitioned writes, which never create empty files.
_NON_EMPTY_FILE_PATTERN = re.compile(r"part-.+\.c\d+\..*parquet")


class RowCountMismatchError(RuntimeError):
    """Raised when staged row counts differ from those of the partitions being replaced."""


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned Parquet table that supports a single writer at a time.

    Jobs that modify an existing table must call `finish_replacements` before reading it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str = "event_date"

    def rows_per_date(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of `df` by date."""
        counts = df.groupBy(self.date_column).count()
        return dict(
            counts.select(F.col(self.date_column).cast("string"), "count").collect()
        )

    def on_dates(self, dates: Collection[Day]) -> Column:
        """Build a partition-pruning predicate for the given dates."""
        return F.col(self.date_column).isin([str(day) for day in dates])

    def read(self) -> DataFrame:
        """Read the current files with the declared schema. A missing table reads as empty."""
        return read_parquet_or_empty(self.spark, self.path, self.schema)

    def dates(self) -> list[str]:
        """List the partition dates, including those of truncated partitions."""
        return self._root.partition_values(self.date_column)

    def sizes(self) -> dict[str, tuple[int, int]]:
        """Return the row count and non-empty file count of each non-empty partition.

        Row counts come from Parquet footers and file counts from the file listing. A partition is
        scanned only if it may contain an empty file, e.g. after being truncated and reloaded.
        """
        with tuned(self.spark, _AGGREGATE_PUSHDOWN_CONF):
            table_df = self.spark.read.schema(self.schema).parquet(self.path)
            row_counts = self.rows_per_date(table_df)
        file_names_by_date = defaultdict(list)
        for file_path in table_df.inputFiles():
            _, partition_dir, file_name = file_path.rsplit("/", 2)
            file_names_by_date[
                partition_dir.removeprefix(f"{self.date_column}=")
            ].append(file_name)
        file_counts = {
            day: len(file_names)
            for day, file_names in file_names_by_date.items()
            if all(map(_NON_EMPTY_FILE_PATTERN.fullmatch, file_names))
        }
        if dates_to_scan := row_counts.keys() - file_counts.keys() - {None}:
            first_rows_df = (
                self.read()
                .filter(self.on_dates(dates_to_scan))
                .filter("_metadata.row_index = 0")
            )
            file_counts |= self.rows_per_date(first_rows_df)
        return {
            day: (count, file_counts[day])
            for day, count in row_counts.items()
            if day is not None
        }

    def read_dates(self, dates: Collection[Day]) -> DataFrame:
        """Read existing partitions for `dates` with the declared schema, without listing others."""
        partition_paths = self._existing_folders(dates)
        if not partition_paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(self.schema.names)

    def read_all_columns(self, dates: Collection[Day]) -> DataFrame:
        """Read the given existing partitions with schema merging, so rewrites keep all columns."""
        if not dates:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.options(basePath=self.path, mergeSchema=True)
        return reader.parquet(*(self._folder(day) for day in dates))

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the entire table and return the number of rows written."""
        return self._write(df, WriteMode.EVERYTHING)

    def append(self, df: DataFrame) -> int:
        """Append `df` without modifying existing files and return the number of rows written."""
        return self._write(df, WriteMode.NOTHING)

    def overwrite_dates(self, df: DataFrame) -> int:
        """Overwrite the partitions present in `df`, which must not depend on this table."""
        return self._write(df, WriteMode.WRITTEN_PARTITIONS)

    def replace_dates(
        self,
        df: DataFrame,
        dates: Collection[Day],
        expected_rows: Mapping[str, int] | None = None,
        rows_per_file: int = ROWS_PER_FILE,
        confirm: str | None = None,
    ) -> None:
        """Replace the partitions for `dates` with `df`, which may be derived from this table.

        Spark deletes a partition's old files before the new ones are in place, so a failure in
        between would permanently lose data. The rows are therefore first written to a staging
        directory, from which `finish_replacements` can recover. The run that completes the
        replacement creates the marker directory `confirm`, so jobs can tell it was committed.
        """
        dates = sorted(map(str, dates))
        if not dates:
            self._confirm(confirm)
            return
        staging_dir = OwnedDirectory(
            self.spark, f"{self.path}/_staging/{uuid.uuid4().hex}"
        )
        staged_path = (staging_dir / "rows").path
        df.write.parquet(staged_path)
        staged_df = self.spark.read.schema(df.schema).parquet(staged_path)
        counts = self.rows_per_date(staged_df)
        if expected_rows is not None and counts != expected_rows:
            staging_dir.remove()
            raise RowCountMismatchError(
                f"staged {counts} for {self.path}, expected {expected_rows}"
            )
        if unexpected_dates := counts.keys() - set(dates):
            staging_dir.remove()
            raise ValueError(
                f"rows dated {sorted(unexpected_dates)} lie outside the dates to replace"
            )

        (staging_dir / "ready").write_text(
            json.dumps({"dates": dates, "confirm": confirm})
        )
        self._publish(staging_dir, staged_df, counts, rows_per_file)
        staging_dir.remove()

    def empty_dates(self, dates: Collection[Day], confirm: str | None = None) -> None:
        """Truncate the partitions for `dates`. See `replace_dates`."""
        self.replace_dates(
            create_literal_df(self.spark, [], self.schema), dates, confirm=confirm
        )

    def leftovers(self) -> list[Location]:
        """List interrupted runs' staging directories, whose `rows` hold copies of partitions."""
        staging_root = self._root / "_staging"
        return [staging_root / name for name in staging_root.names()]

    def finish_replacements(self) -> None:
        """Complete any `replace_dates` call that was interrupted after staging its rows."""
        for staging_dir in self.leftovers():
            if (staging_dir / "ready").exists():
                staged_df = self.spark.read.parquet((staging_dir / "rows").path)
                self._publish(
                    staging_dir, staged_df, self.rows_per_date(staged_df), ROWS_PER_FILE
                )
            log.warning(
                "%s is left over from a stopped run and can be deleted",
                staging_dir.path,
            )

    def _publish(
        self,
        staging_dir: Location,
        staged_df: DataFrame,
        counts: Mapping[str, int],
        rows_per_file: int,
    ) -> None:
        manifest = json.loads((staging_dir / "ready").read_text())
        repartitioned_df = self._in_files(staged_df, counts, rows_per_file)
        write_files(
            repartitioned_df, self.path, WriteMode.WRITTEN_PARTITIONS, self.date_column
        )
        empty_df = staged_df.drop(self.date_column).filter(F.lit(False))
        paths_to_truncate = self._existing_folders(manifest["dates"] - counts.keys())
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda day: write_files(empty_df, day, WriteMode.EVERYTHING),
                    paths_to_truncate,
                )
            )
        self._confirm(manifest["confirm"])
        (staging_dir / "ready").move_to(staging_dir / "done")

    def _confirm(self, marker_path: str | None) -> None:
        if marker_path is not None:
            Location(self.spark, marker_path).make_folder()

    def _in_files(
        self, df: DataFrame, counts: Mapping[str, int], rows_per_file: int
    ) -> DataFrame:
        """Repartition so that each date uses no more tasks than its target file count."""
        if max(counts.values(), default=0) <= rows_per_file:
            return df.repartition(self.date_column)
        file_counts_df = create_literal_df(
            self.spark,
            [(day, math.ceil(count / rows_per_file)) for day, count in counts.items()],
            build_schema(day=STRING, _files=BIGINT),
        ).select(F.col("day").cast("date").alias(self.date_column), "_files")
        file_index = F.pmod(F.xxhash64(*df.columns), F.col("_files"))
        # Safe to broadcast: the lookup has only one row per date.
        joined_df = df.join(F.broadcast(file_counts_df), self.date_column)
        return joined_df.repartition(self.date_column, file_index).drop("_files")

    def _write(self, df: DataFrame, write_mode: WriteMode) -> int:
        rebalanced_df = rebalance_by_partition(
            df.select(self.schema.names), self.date_column
        )
        return write_and_count(rebalanced_df, self.path, write_mode, self.date_column)

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _folder(self, day: Day) -> str:
        return f"{self.path}/{self.date_column}={day}"

    def _existing_folders(self, dates: Collection[Day]) -> list[str]:
        return [
            path
            for path in map(self._folder, dates)
            if Location(self.spark, path).exists()
        ]


def clean_table(
    spark: SparkSession, path: str, **lineage_columns: DataType
) -> DatePartitionedTable:
    """Return the clean events table, extended with optional lineage columns."""
    return DatePartitionedTable(
        spark, path, build_schema(CLEAN_EVENTS_SCHEMA, **lineage_columns)
    )


def write_clean_parquet(events: DataFrame, path: str) -> int:
    """Overwrite the clean events table and return the number of rows written."""
    return clean_table(events.sparkSession, path).overwrite(events)
