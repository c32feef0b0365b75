"""Base class for alerting jobs, which emit each alert once and never retract it.

This is only safe for periods whose events have all arrived. Event timestamps cannot prove that,
because client clocks may be wrong. The stream therefore only stores the relevant events, called
signals. They are evaluated when a caller declares the input complete up to an explicit watermark.
"""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from eventweir.functions.times import EPOCH, to_micros
from eventweir.schema import BIGINT, STRING, build_schema
from eventweir.sources.batch_log import BatchLog
from eventweir.sources.files import Location

log = logging.getLogger(__name__)

# Columns identifying the event that a signal or alert refers to.
SUBJECT_SCHEMA = build_schema(
    event_id=STRING, user_id=BIGINT, session_id=STRING, platform=STRING
)

_MIN_TIME_SENTINEL = -(2**62)


@dataclass(frozen=True)
class AlertMonitor(ABC):
    """An append-only table of alerts, with the signals they are derived from.

    An alert depends only on signals within `reach` of the one that triggers it. Each evaluation
    writes its alerts as one batch, which becomes visible once a commit marker records its progress.
    """

    spark: SparkSession
    path: str
    reach: timedelta = timedelta(minutes=30)

    signal_columns: ClassVar[StructType]
    alert_columns: ClassVar[StructType]

    @abstractmethod
    def signals_of(self, events: DataFrame) -> DataFrame:
        """Select the events that can trigger or suppress an alert."""

    @abstractmethod
    def is_decided(self, watermark: int) -> Column:
        """Return whether a signal can be evaluated at `watermark`, in epoch microseconds."""

    @abstractmethod
    def alerts_of(self, signals: DataFrame) -> DataFrame:
        """Return the alerts for signals flagged `is_due`, using all given signals as context."""

    def stream(
        self, events: DataFrame, watermark_delay: timedelta | None = None
    ) -> DataStreamWriter:
        """Build the streaming job that monitors clean events.

        With `watermark_delay`, each batch declares the input complete up to now minus that delay.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store(batch_df, batch_id)
            if watermark_delay is not None:
                self.judge_through(
                    to_micros(datetime.now(UTC) - watermark_delay - EPOCH)
                )

        return events.writeStream.foreachBatch(process_batch)

    def close_input(self) -> None:
        """Declare the input complete up to the latest event and emit any alerts that are due."""
        self.judge_through(-_MIN_TIME_SENTINEL)

    def judge_through(self, cutoff_micros: int) -> None:
        """Declare the input complete up to `cutoff_micros` since the epoch and emit due alerts.

        Signals that arrived behind the previous watermark are evaluated too. The watermark is
        capped at the latest event, so that a stalled source is not mistaken for inactive users.
        """
        batch_ranges = self._marks("arrived")
        evaluations = self._marks("judged")
        prev_watermark, next_batch_id = self._last_judgement()
        latest_ts = max(
            (max_ts for _, max_ts in batch_ranges.values()), default=_MIN_TIME_SENTINEL
        )
        watermark = max(prev_watermark, min(cutoff_micros, latest_ts))
        pending_starts = [
            min_ts
            for batch_id, (min_ts, _) in batch_ranges.items()
            if batch_id >= next_batch_id
        ]
        if watermark == prev_watermark and not pending_starts:
            return

        # Skip batches that end before the scan range, so cost does not grow with history.
        scan_start = min([prev_watermark, *pending_starts]) - 2 * to_micros(self.reach)
        batch_ids = [
            batch_id
            for batch_id, (_, max_ts) in batch_ranges.items()
            if max_ts >= scan_start
        ]
        signals = self._signals.read_batches(batch_ids).filter(
            F.unix_micros("event_ts") >= scan_start
        )
        was_evaluated = (F.col("batch_id") < next_batch_id) & self.is_decided(
            prev_watermark
        )
        flagged_df = signals.withColumn(
            "is_due", self.is_decided(watermark) & ~was_evaluated
        )
        self._alerts.write(self.alerts_of(flagged_df), len(evaluations))
        self._mark("judged", len(evaluations), watermark, max(batch_ranges) + 1)

    def alerts(self) -> DataFrame:
        """Return all committed alerts."""
        return self._alerts.read(before=len(self._marks("judged")))

    @property
    def _alerts(self) -> BatchLog:
        return BatchLog(self.spark, self.path, self.alert_columns)

    @property
    def _signals(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/_log/signals", self.signal_columns)

    def _mark(self, kind: str, *values: int) -> None:
        name = "_".join(map(str, values))
        Location(self.spark, f"{self.path}/_log/marks/{kind}={name}").make_folder()

    def _marks(self, kind: str) -> dict[int, list[int]]:
        """Read markers by ID: min and max event time for `arrived`, else see `_last_judgement`."""
        names = Location(self.spark, f"{self.path}/_log/marks").partition_values(kind)
        return {
            marker_id: values
            for marker_id, *values in (map(int, name.split("_")) for name in names)
        }

    def _last_judgement(self) -> list[int]:
        """Return the last evaluation's watermark and the first unprocessed signal batch ID."""
        return max(self._marks("judged").values(), default=[_MIN_TIME_SENTINEL, 0])

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        event_micros = F.unix_micros("event_ts")
        min_ts, max_ts = batch_df.agg(F.min(event_micros), F.max(event_micros)).first()
        if max_ts is None or batch_id in self._marks("arrived"):
            return
        if min_ts <= self._last_judgement()[0]:
            log.warning(
                "batch %d has events from a time that was already judged", batch_id
            )
        self._signals.write(self.signals_of(batch_df), batch_id)
        self._mark("arrived", batch_id, min_ts, max_ts)
