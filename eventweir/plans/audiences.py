"""Jobs that materialize user sketches and snapshots so queries can avoid rescanning events."""

from pyspark.sql import DataFrame

from eventweir.operators import engagement, sketches
from eventweir.schema import BINARY, DATE, STRING, build_schema
from eventweir.sources.dated_table import DatePartitionedTable
from eventweir.sources.tables import read_table

USER_SKETCHES_SCHEMA = build_schema(event_date=DATE, platform=STRING, users=BINARY)
AUDIENCE_SKETCHES_SCHEMA = build_schema(audience=STRING, users=BINARY)


def approx_active_users(events: DataFrame, path: str) -> DataFrame:
    """Overwrite sketches for the dates in `events` and estimate active users from all sketches."""
    table = DatePartitionedTable(events.sparkSession, path, USER_SKETCHES_SCHEMA)
    table.overwrite_dates(sketches.daily_user_sketches(events))
    return sketches.active_users_from_sketches(table.read())


def approx_audience_overlap(events: DataFrame, path: str) -> DataFrame:
    """Overwrite all feature and platform sketches and estimate the overlaps between audiences."""
    sketches.audience_sketches(events).write.mode("overwrite").parquet(path)
    stored_sketches = read_table(events.sparkSession, path, AUDIENCE_SKETCHES_SCHEMA)
    return sketches.overlaps_from_sketches(stored_sketches)


def store_user_snapshots(events: DataFrame, path: str) -> DataFrame:
    """Overwrite and return the daily user snapshot table, partitioned by `snapshot_date`."""
    snapshots = engagement.daily_user_snapshots(events)
    table = DatePartitionedTable(
        events.sparkSession, path, snapshots.schema, "snapshot_date"
    )
    table.overwrite(snapshots)
    return table.read()
