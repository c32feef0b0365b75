"""A star schema for BI tools: an event fact table with user, session and feature dimensions.

Each load covers whole event dates and is committed by writing a marker, so an interrupted load
is never visible and can safely be rerun. Surrogate keys never change once assigned.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.functions.frames import alias_columns, named_struct
from eventweir.operators.payloads import extract_properties, has_event_name
from eventweir.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    SESSION_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from eventweir.sources.dated_table import DatePartitionedTable
from eventweir.sources.files import Location
from eventweir.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

# New rows are numbered within this many hash buckets to avoid a single-partition window.
SURROGATE_KEY_BUCKETS = 4096

FACTS_SCHEMA = build_schema(
    event_id=STRING,
    event_name=STRING,
    event_ts=TIMESTAMP,
    event_date=DATE,
    platform=STRING,
    user_key=BIGINT,
    session_key=BIGINT,
    feature_key=BIGINT,
)


class WarehouseValidationError(RuntimeError):
    """A load failed validation and was not published."""


@dataclass(frozen=True)
class Dimension:
    """A dimension's natural key, schema and the SQL aggregate used to merge each attribute."""

    name: str
    natural_key: Sequence[str]
    columns: StructType
    merges: Mapping[str, str]

    @property
    def key(self) -> str:
        return f"{self.name}_key"


DIM_USER = Dimension(
    "user",
    ["user_id"],
    build_schema(user_id=BIGINT, user_first_date=DATE),
    {"user_first_date": "min"},
)
DIM_SESSION = Dimension(
    "session",
    list(SESSION_KEY),
    build_schema(user_id=BIGINT, session_id=STRING, session_events=BIGINT),
    {"session_events": "sum"},
)
DIM_FEATURE = Dimension(
    "feature",
    ["feature_name", "action"],
    build_schema(feature_name=STRING, action=STRING, in_catalog=BOOLEAN),
    {"in_catalog": "bool_or"},
)
DIMENSIONS = (DIM_USER, DIM_SESSION, DIM_FEATURE)


def _assign_surrogate_keys(
    rows: DataFrame, dimension: Dimension, existing_rows: DataFrame
) -> DataFrame:
    """Fill null surrogate keys with values above the current maximum. Stable across task retries."""
    bucket = F.pmod(F.xxhash64(*dimension.natural_key), F.lit(SURROGATE_KEY_BUCKETS))
    bucket_window = Window.partitionBy(bucket).orderBy(
        dimension.key, *dimension.natural_key
    )
    max_key = F.zeroifnull(existing_rows.agg(F.max(dimension.key)).scalar())
    new_key = (
        max_key
        + F.row_number().over(bucket_window).cast("long") * SURROGATE_KEY_BUCKETS
        + bucket
    )
    return rows.withColumn(dimension.key, F.coalesce(dimension.key, new_key))


class EventWarehouse:
    """The `facts`, `users`, `sessions` and `features` tables under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._facts = DatePartitionedTable(spark, f"{path}/facts", FACTS_SCHEMA)
        self._marks = Location(spark, f"{path}/_loads")

    def load(
        self, events: DataFrame, catalog: DataFrame, before: date | None = None
    ) -> list[str]:
        """Load the event dates not yet in the warehouse and return those dates.

        Each date is loaded only once, so use `before` to exclude dates still receiving events.
        """
        committed_loads = self._loads()
        events = events.filter(~self._facts.on_dates(sum(committed_loads, [])))
        if before is not None:
            events = events.filter(F.col("event_date") < before)
        expected_counts = self._facts.rows_per_date(events)
        if not expected_counts:
            return []

        load_id = len(committed_loads)
        events = extract_properties(
            events, *DIM_FEATURE.natural_key, only="feature_use"
        )
        self._update_dimensions(events, catalog, load_id)
        self._facts.overwrite_dates(self._keyed(events, load_id + 1))
        self._check(expected_counts, load_id + 1)
        (self._marks / str(load_id)).write_text(json.dumps(sorted(expected_counts)))
        log.info(
            "load %d added %d events to %s",
            load_id,
            sum(expected_counts.values()),
            self._path,
        )
        return sorted(expected_counts)

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read a dimension table as of the latest committed load."""
        return self._lookup(dimension, len(self._loads()))

    def facts(self) -> DataFrame:
        """Read the fact rows from all committed loads."""
        return self._facts.read().filter(self._facts.on_dates(sum(self._loads(), [])))

    def create_views(self) -> None:
        """Register the current snapshot of the four tables as temporary views."""
        self.facts().createOrReplaceTempView("facts")
        for dimension in DIMENSIONS:
            self.dimension(dimension).createOrReplaceTempView(f"{dimension.name}s")

    def read(self) -> DataFrame:
        """Return all facts joined to their dimensions."""
        return self._joined(self.facts(), len(self._loads())).select(
            *("event_id", "event_name", "event_ts"),
            *(DIM_USER.key, *DIM_USER.columns.names),
            *(DIM_SESSION.key, "session_id", "session_events"),
            *(DIM_FEATURE.key, *DIM_FEATURE.columns.names),
        )

    def _loads(self) -> list[list[str]]:
        markers = (self._marks / name for name in self._marks.names() if name.isdigit())
        return [json.loads(marker.read_text()) for marker in markers]

    def _table(self, dimension: Dimension, load_count: int) -> KeyedTable:
        schema = build_schema(dimension.columns, **{dimension.key: BIGINT})
        path = f"{self._path}/{dimension.name}s"
        return KeyedTable(self._spark, path, schema, dimension.natural_key, load_count)

    def _update_dimensions(
        self, events: DataFrame, catalog: DataFrame, load_count: int
    ) -> None:
        users = events.groupBy("user_id").agg(
            *alias_columns(user_first_date=F.min("event_date"))
        )
        sessions = events.groupBy(*SESSION_KEY).agg(
            *alias_columns(session_events=F.count("*"))
        )
        for dimension, updates in ((DIM_USER, users), (DIM_SESSION, sessions)):
            matched_rows = self._table(dimension, load_count).rows_for(updates)
            self._merge(
                dimension,
                load_count,
                matched_rows.unionByName(updates, allowMissingColumns=True),
            )

        # Recompute `in_catalog` for every feature/action pair in case the catalog has changed.
        used_pairs = events.filter(has_event_name("feature_use")).select(
            DIM_FEATURE.natural_key
        )
        pairs = (
            self._table(DIM_FEATURE, load_count)
            .read()
            .unionByName(used_pairs, allowMissingColumns=True)
        )
        catalog_pairs = catalog.selectExpr(
            "feature_name", "action_name as action", "true as in_catalog"
        )
        reset_pairs = pairs.withColumn("in_catalog", F.lit(False))
        self._merge(
            DIM_FEATURE,
            load_count,
            reset_pairs.unionByName(catalog_pairs, allowMissingColumns=True),
        )

    def _merge(self, dimension: Dimension, load_count: int, rows: DataFrame) -> None:
        table = self._table(dimension, load_count)
        agg_funcs = {**dimension.merges, dimension.key: "max"}
        merged = rows.groupBy(dimension.natural_key).agg(
            *(
                F.call_function(agg_func, F.col(name)).alias(name)
                for name, agg_func in agg_funcs.items()
            )
        )
        table.write_next(_assign_surrogate_keys(merged, dimension, table.read()))

    def _lookup(self, dimension: Dimension, load_count: int) -> DataFrame:
        return self._table(dimension, load_count).read()

    def _keyed(self, events: DataFrame, load_count: int) -> DataFrame:
        # A struct join key matches even with null fields. Other event types get a null key.
        join_key = named_struct(
            feature_name=F.col("feature_name"), action=F.col("action")
        )
        features = self._lookup(DIM_FEATURE, load_count).select(
            DIM_FEATURE.key, join_key.alias("pair")
        )
        return (
            events.withColumn("pair", F.when(has_event_name("feature_use"), join_key))
            .join(features, "pair", "left")
            .join(
                self._lookup(DIM_SESSION, load_count), DIM_SESSION.natural_key, "left"
            )
            .join(self._lookup(DIM_USER, load_count), DIM_USER.natural_key, "left")
        )

    def _joined(self, facts: DataFrame, load_count: int) -> DataFrame:
        """Join facts to their dimensions, dropping any fact with a missing dimension row."""
        return (
            facts.join(self._lookup(DIM_USER, load_count), DIM_USER.key)
            .join(
                self._lookup(DIM_SESSION, load_count).drop("user_id"), DIM_SESSION.key
            )
            .join(self._lookup(DIM_FEATURE, load_count), DIM_FEATURE.key, "left")
            .filter(has_event_name("feature_use") == F.isnotnull("in_catalog"))
        )

    def _check(self, expected_counts: Mapping[str, int], load_count: int) -> None:
        for dimension in DIMENSIONS:
            key_counts = (
                self._lookup(dimension, load_count).groupBy(dimension.key).count()
            )
            if not key_counts.filter("count > 1").isEmpty():
                raise WarehouseValidationError(
                    f"a {dimension.key} of {self._path} is not unique"
                )
        matched_facts = self._joined(
            self._facts.read_dates(expected_counts), load_count
        )
        if self._facts.rows_per_date(matched_facts) != expected_counts:
            raise WarehouseValidationError(
                f"not every new fact of {self._path} finds its dimension rows"
            )
