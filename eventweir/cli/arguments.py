"""Options and input table readers shared by the CLI commands."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from eventweir import schema
from eventweir.operators.rules import EventContract
from eventweir.sources import raw_zone
from eventweir.sources.tables import read_table
from eventweir.streaming import runner

PATH_HELP = {
    "raw": "the raw zone, with one event_date=YYYY-MM-DD folder of JSON lines per day",
    "clean": "the clean Parquet table",
    "feed": "Parquet files of delivered events",
    "arrivals": "a folder that gains Parquet files of clean events, date by date",
    "app_log": "Parquet files of an application's activity table",
    "catalog": "Parquet files of permitted feature actions",
    "requests": "Parquet files of erasure requests",
    "ledger": "where the job accounts for its input",
    "quarantine": "where rejected input is kept",
    "receipts": "where erasure receipts are kept",
    "late": "where events that come too late are kept",
    "output": "where the result is stored",
    "progress": "where the streaming job saves its progress",
}


def contract_file(path: str) -> EventContract:
    """Load the event contract from the JSON file passed to `--contract`."""
    try:
        return EventContract.from_json(Path(path).read_text())
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise ArgumentTypeError(
            f"{path} holds no usable contract: {error!r}"
        ) from error


class Arguments(Namespace):
    """Parsed command-line arguments, with readers for the tables they reference."""

    spark: SparkSession
    contract: EventContract

    def _path(self, option: str) -> str:
        if (path := getattr(self, option)) is None:
            raise SystemExit(f"this report needs --{option}")
        return path

    def lines(self) -> DataFrame:
        return raw_zone.read_lines(self.spark, self._path("raw"))

    def raw_events(self) -> DataFrame:
        return raw_zone.parse_lines(self.lines())

    def raw_envelopes(self) -> DataFrame:
        """Read raw events, omitting payloads unless an extra contract rule might need them."""
        return raw_zone.parse_lines(
            self.lines(), with_payload=bool(self.contract.extra_rules)
        )

    def events(self) -> DataFrame:
        return read_table(self.spark, self._path("clean"), schema.CLEAN_EVENTS_SCHEMA)

    def deliveries(self) -> DataFrame:
        return read_table(self.spark, self._path("feed"), schema.FEED_SCHEMA)

    def activity(self) -> DataFrame:
        return read_table(self.spark, self.app_log, schema.APP_LOG_SCHEMA)

    def features(self) -> DataFrame:
        return read_table(
            self.spark, self._path("catalog"), schema.FEATURE_CATALOG_SCHEMA
        )

    def erasure_requests(self) -> DataFrame:
        return read_table(self.spark, self.requests, schema.ERASURE_REQUESTS_SCHEMA)

    def event_stream(self) -> DataFrame:
        return runner.read_stream(self.spark, self.arrivals, schema.CLEAN_EVENTS_SCHEMA)

    def delivery_stream(self) -> DataFrame:
        return runner.read_stream(
            self.spark, self.feed, schema.FEED_SCHEMA, self.max_files
        )


class Command(NamedTuple):
    """A subcommand. The `run` handler provides its name and help, and may return a result to print.

    `paths` lists required options from `PATH_HELP`; `options` maps names to `add_argument` kwargs.
    """

    run: Callable[[Arguments], object]
    paths: Sequence[str]
    options: Mapping[str, Mapping[str, object]] = {}
