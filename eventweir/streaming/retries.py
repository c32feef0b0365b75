"""Exact deduplication of retried deliveries, at a cost proportional to the batch size.

The streaming state counts the occurrences of every ID ever seen. An ID is new if all of them are
in the current batch. No watermark is used: it would evict IDs after its delay, and a single client
with its clock set ahead would advance it past all other clients' events.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventweir.functions.frames import alias_columns

_DELIVERY_COUNT_COLUMN = "_copies_ever"


def delivery_counts_stream(
    events: DataFrame,
    ids_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a job that passes `process_batch` each batch's events and updated `ids_df` counts."""
    counts_df = ids_df.groupBy("event_id").agg(
        F.count("*").alias(_DELIVERY_COUNT_COLUMN)
    )
    combined_df = events.unionByName(counts_df, allowMissingColumns=True)
    return combined_df.writeStream.outputMode("update").foreachBatch(process_batch)


def get_first_deliveries(batch_df: DataFrame) -> DataFrame:
    """Return the row with the lowest `delivery_id` per new ID in a `delivery_counts_stream` batch."""
    other_cols = [
        name
        for name in batch_df.columns
        if name not in ("event_id", "delivery_id", _DELIVERY_COUNT_COLUMN)
    ]
    event = F.when(
        F.isnull(_DELIVERY_COUNT_COLUMN), F.struct("delivery_id", *other_cols)
    )
    is_new = F.count_if(F.isnull(_DELIVERY_COUNT_COLUMN)) == F.max(
        _DELIVERY_COUNT_COLUMN
    )
    first_deliveries = batch_df.groupBy("event_id").agg(
        *alias_columns(first=F.min(event), is_new=is_new)
    )
    return first_deliveries.filter("is_new").select("event_id", "first.*")
