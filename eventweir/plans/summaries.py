"""Incrementally maintained summary tables for sessions and user profiles.

A summary maps each event to a partial aggregate and defines how those are merged. Full builds and
incremental updates therefore share one aggregation, and an update never rereads old events.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.functions.frames import create_literal_df
from eventweir.operators.cleaning import (
    get_first_deliveries,
    prefilter_by_keys,
    filter_valid_events,
    exclude_known_ids,
)
from eventweir.operators.rules import DEFAULT_CONTRACT, EventContract
from eventweir.schema import CLEAN_EVENTS_SCHEMA, SESSION_KEY, STRING, build_schema
from eventweir.sources.batch_log import BatchLog
from eventweir.sources.files import Location
from eventweir.sources.keyed_table import KeyedTable
from eventweir.sources.scratch import briefly_written

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SummarySpec:
    """The grouping keys and measures of a summary table.

    `measures` maps each column to a per-event SQL expression and the SQL aggregate that merges
    its values. The expression may reference `folded`, true for events added after the full build.
    `derived_keys` holds the SQL expression for any key that is not an event column.
    """

    keys: Sequence[str]
    measures: Mapping[str, tuple[str, str]]
    events_where: str = "true"
    derived_keys: Mapping[str, str] = field(default_factory=dict)

    def of_events(self, events: DataFrame, folded: bool = False) -> DataFrame:
        """Aggregate the given events into summary rows."""
        measure_exprs = [
            f"{expr} as {name}" for name, (expr, _) in self.measures.items()
        ]
        filtered_events = events.filter(self.events_where).withColumn(
            "folded", F.lit(folded)
        )
        key_exprs = [f"{self.derived_keys.get(key, key)} as {key}" for key in self.keys]
        return self.combined(filtered_events.selectExpr(*key_exprs, *measure_exprs))

    def schema(self, spark: SparkSession) -> StructType:
        """Return the schema of the summary table."""
        return self.of_events(create_literal_df(spark, [], CLEAN_EVENTS_SCHEMA)).schema

    def combined(self, partial_aggs: DataFrame) -> DataFrame:
        """Merge partial aggregates of disjoint event sets into one row per key."""
        agg_exprs = [
            F.expr(agg_sql).alias(name) for name, (_, agg_sql) in self.measures.items()
        ]
        return partial_aggs.groupBy(*self.keys).agg(*agg_exprs)


SESSION_SUMMARY = SummarySpec(
    keys=SESSION_KEY,
    measures={
        "start_ts": ("event_ts", "min(start_ts)"),
        "end_ts": ("event_ts", "max(end_ts)"),
        "events": ("1", "sum(events)"),
        "feature_uses": ("int(event_name = 'feature_use')", "sum(feature_uses)"),
        "purchases": ("int(event_name = 'purchase')", "sum(purchases)"),
        # Status is relative to the full build.
        "status": (
            "if(folded, 'inserted', 'unchanged')",
            "if(min(status) = max(status), min(status), 'updated')",
        ),
    },
    events_where="event_name != 'signup'",
)

PROFILE_SUMMARY = SummarySpec(
    keys=("user_id",),
    measures={
        "first_seen": ("event_ts", "min(first_seen)"),
        "latest": ("struct(event_ts, event_id, platform)", "max(latest)"),
        "signup_ts": ("if(event_name = 'signup', event_ts, null)", "min(signup_ts)"),
        "events": ("1", "sum(events)"),
        "purchases": ("int(event_name = 'purchase')", "sum(purchases)"),
        # Distinct day counts are not additive, so store the dates (at most one per calendar day).
        "dates": ("array(event_date)", "array_distinct(flatten(collect_set(dates)))"),
    },
)


class SummaryTable:
    """A persisted summary table with a log of all processed event ids.

    New events are identified from that log alone, so a feed can be applied either before or after
    it is merged into the clean table.
    """

    def __init__(self, spark: SparkSession, path: str, summary: SummarySpec):
        self._spark = spark
        self._path = path
        self._summary = summary
        self._covered = BatchLog(
            spark, f"{path}/_log/covered", build_schema(event_id=STRING)
        )
        self._marks = Location(spark, f"{path}/_log/marks")

    def read(self) -> DataFrame:
        """Return the current summary, with one row per key."""
        return self._rows(self._batches()).read()

    def build(self, events: DataFrame) -> None:
        """Build the table from the given events, replacing any existing summary."""
        batch_id = max(self._marked("finished"), default=-1) + 1
        (self._marks / f"built={batch_id}").make_folder()
        self._store(range(batch_id, batch_id), events, self._summary.of_events(events))

    def fold(self, feed: DataFrame, contract: EventContract = DEFAULT_CONTRACT) -> None:
        """Merge the feed's unprocessed events into the summary, writing only changed rows."""
        batches, summary = self._batches(), self._summary
        valid_events = filter_valid_events(feed, contract).drop(
            "event_time", "properties_json", "received_at"
        )
        processed_ids = self._covered.read_batches(batches)
        delivery_count = feed.count()
        new_events = exclude_known_ids(
            get_first_deliveries(valid_events), processed_ids, delivery_count
        )
        with briefly_written(new_events) as events:
            filtered_events = events.filter(summary.events_where)
            keys = list(summary.keys)
            existing_rows = prefilter_by_keys(
                self._rows(batches).read(), filtered_events, delivery_count, keys
            )
            matched_rows = existing_rows.join(
                filtered_events.select(keys).distinct(), keys, "left_semi"
            )
            new_aggs = summary.of_events(events, folded=True)
            self._store(
                batches, events, summary.combined(matched_rows.unionByName(new_aggs))
            )

    def _marked(self, marker_type: str) -> list[int]:
        return [int(batch_id) for batch_id in self._marks.partition_values(marker_type)]

    def _batches(self) -> range:
        """Return the batch ids of the latest full build and the committed updates after it."""
        build_batch_id = max(self._marked("built"), default=0)
        batches = range(build_batch_id, max(self._marked("finished"), default=-1) + 1)
        if not batches:
            raise FileNotFoundError(f"there is no summary table at {self._path}")
        return batches

    def _rows(self, batches: range) -> KeyedTable:
        schema = self._summary.schema(self._spark)
        return KeyedTable(
            self._spark, self._path, schema, self._summary.keys, len(batches)
        )

    def _store(
        self, batches: range, events: DataFrame, changed_rows: DataFrame
    ) -> None:
        """Write a batch, then its commit marker, so an interrupted batch is ignored and rewritten."""
        added_count = self._covered.write(events, batches.stop)
        self._rows(batches).write_next(changed_rows)
        (self._marks / f"finished={batches.stop}").make_folder()
        log.info(
            "batch %d added %d events to %s", batches.stop, added_count, self._path
        )


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the session summary table."""
    return SummaryTable(spark, path, SESSION_SUMMARY).read()


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the user profile table."""
    profiles = SummaryTable(spark, path, PROFILE_SUMMARY).read()
    return profiles.selectExpr(
        "user_id",
        "first_seen",
        "latest.event_ts as last_seen",
        "signup_ts",
        "events",
        "purchases",
        "bigint(size(dates)) as active_days",
        "latest.platform as last_platform",
    )
