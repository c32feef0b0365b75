"""Exactly-once upserts of streaming micro-batches into a date-partitioned table."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from eventweir.sources.dated_table import DatePartitionedTable, Day
from eventweir.sources.files import Location
from eventweir.sources.scratch import checkpoint_to_scratch


def upsert_batch(
    table: DatePartitionedTable,
    batch_id: int,
    updates_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    get_affected_dates: Callable[[DataFrame], Collection[Day]] | None = None,
) -> None:
    """Merge `updates_df` with the existing rows and overwrite the affected date partitions.

    No other partitions are read. The overwrite leaves a commit marker, so replays are idempotent.
    """
    # Materialize even on a replay, because computing the batch is what commits the stream's state.
    updates_df = checkpoint_to_scratch(updates_df)
    table.finish_replacements()
    commit_marker = Location(
        table.spark, f"{table.path}/_log/applied/batch_id={batch_id}"
    )
    if not commit_marker.exists():
        dates = (get_affected_dates or table.rows_per_date)(updates_df)
        merged_df = merge(table.read_dates(dates).unionByName(updates_df))
        table.replace_dates(merged_df, dates, confirm=commit_marker.path)
