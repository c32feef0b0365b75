"""Clean raw events: standardize, validate, and deduplicate by event id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventweir.functions.frames import alias_columns, project_once, named_struct
from eventweir.functions.text import normalize_label
from eventweir.functions.times import SCHEMA_TIME, TimeFormat, parse_time, utc_date
from eventweir.operators.rules import DEFAULT_CONTRACT, EventContract, validate_events
from eventweir.schema import CLEAN_EVENTS_SCHEMA

# Deduplication keeps the earliest row per id; the other columns are deterministic tie-breakers.
DEDUPE_ORDER = (
    "event_ts",
    "event_name",
    "event_time",
    "user_id",
    "session_id",
    "platform",
)

# Maximum number of id hashes (eight bytes each) to broadcast.
MAX_BROADCAST_IDS = 2_000_000


def normalize_labels(
    events: DataFrame, columns: Sequence[str] = ("event_name", "platform")
) -> DataFrame:
    """Normalize case and trim surrounding spaces in the given label columns."""
    return events.withColumns({name: normalize_label(name) for name in columns})


def parse_event_time(
    events: DataFrame, formats: Sequence[TimeFormat] = (SCHEMA_TIME,)
) -> DataFrame:
    """Parse `event_time` into `event_ts` (null if no format matches), keeping the original."""
    parsed = named_struct(event_ts=parse_time(F.col("event_time"), formats))
    return events.drop("event_ts").select("*", project_once(parsed))


def derive_event_date(events: DataFrame) -> DataFrame:
    """Set `event_date` to the UTC date of `event_ts`, regardless of the ingestion date."""
    return events.withColumn("event_date", utc_date("event_ts"))


def serialize_properties(events: DataFrame) -> DataFrame:
    """Replace `properties` with `properties_json`, so that new keys never change a table's schema.

    The payload may be a variant, struct, map or JSON string. Strings pass through unchanged.
    """
    if "properties" not in events.columns:
        return events
    payload = F.col("properties")
    if not isinstance(events.schema["properties"].dataType, StringType):
        payload = F.nullif(F.to_json(payload), F.lit("null"))
    return events.withColumn("properties_json", payload).drop("properties")


def project_clean_columns(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the clean table's ten columns in schema order, followed by any `extra_columns`."""
    return events.select(*CLEAN_EVENTS_SCHEMA.names, *extra_columns)


def standardize(
    events: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Derive the clean table's columns for raw or delivered events, without dropping any rows."""
    return (
        events.transform(normalize_labels)
        .transform(parse_event_time, contract.time_formats)
        .transform(derive_event_date)
        .transform(serialize_properties)
    )


def filter_valid_events(
    events: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return standardized rows that pass every rule, including duplicates. Supports streaming."""
    return validate_events(standardize(events, contract), contract)


def _sortable_row_struct(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Pack a row into a struct that sorts by `order_by`, breaking ties by fewest nulls."""
    value_columns = [name for name in columns if name not in (*keys, *order_by)]
    null_count = sum((F.isnull(name).cast("int") for name in value_columns), F.lit(0))
    return F.struct(*order_by, null_count.alias("_nulls"), *value_columns)


def dedupe_events(
    events: DataFrame,
    keys: Sequence[str] = ("event_id",),
    order_by: Sequence[str] = DEDUPE_ORDER,
) -> DataFrame:
    """Keep the first row per key. Validate beforehand, or an invalid duplicate may be kept.

    Partial aggregation reduces each key's duplicates to one row per task before the shuffle.
    """
    first_row = F.min(_sortable_row_struct(events.columns, keys, order_by))
    deduped = events.groupBy(*keys).agg(first_row.alias("_first"))
    return deduped.select(
        *(name if name in keys else f"_first.{name}" for name in events.columns)
    )


def clean_events(
    raw: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Build the clean table from raw rows: valid events, deduplicated by id across all dates."""
    return dedupe_events(project_clean_columns(filter_valid_events(raw, contract)))


def get_first_deliveries(valid_events: DataFrame) -> DataFrame:
    """Return the first delivery of each event from a feed's valid rows."""
    return dedupe_events(valid_events, order_by=("delivery_id",))


def prefilter_by_keys(
    stored: DataFrame,
    events: DataFrame,
    max_events: int | None,
    keys: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Prefilter `stored` before joining it on `keys` with at most `max_events` events.

    If the batch is known to be small, a broadcast semi join on its key hashes filters the stored
    rows map-side, so a small load never shuffles a large table. Otherwise all rows are returned.
    """
    if max_events is None or max_events > MAX_BROADCAST_IDS:
        return stored
    key_hashes = F.broadcast(events.select(F.xxhash64(*keys).alias("key_hash")))
    return stored.join(key_hashes, F.xxhash64(*keys) == F.col("key_hash"), "left_semi")


def exclude_known_ids(
    events: DataFrame, known: DataFrame, max_events: int | None = None
) -> DataFrame:
    """Drop events whose id is in `known`. Pass `max_events` if their row count has a known bound."""
    known_ids = prefilter_by_keys(known.select("event_id"), events, max_events)
    return events.join(known_ids, "event_id", "left_anti")


def dedupe_with_counts(
    raw: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return the clean events, with the number of valid input rows per id in `copies`.

    Rejected rows are counted in one extra row that is null except for `copies`. This lets
    `stage_metrics` compute every count from the result without rescanning the input.
    """
    events = standardize(raw, contract).withColumn(
        "event_id", F.when(contract.is_valid(), F.col("event_id"))
    )
    row = _sortable_row_struct(CLEAN_EVENTS_SCHEMA.names, ["event_id"], DEDUPE_ORDER)
    candidate = F.when(F.isnotnull("event_id"), row)
    deduped = events.groupBy("event_id").agg(
        *alias_columns(first=F.min(candidate), copies=F.count("*"))
    )
    return project_clean_columns(
        deduped.select("event_id", "first.*", "copies"), "copies"
    )


def stage_metrics(is_output_row: Column) -> list[Column]:
    """Return aggregates that count raw, valid and output rows in a `dedupe_with_counts` result."""
    return alias_columns(
        raw_rows=F.zeroifnull(F.sum("copies")),
        valid_rows=F.zeroifnull(
            F.sum(F.when(F.isnotnull("event_id"), F.col("copies")))
        ),
        output_rows=F.count_if(is_output_row),
    )


def stage_counts(
    raw: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return one row of counts by cleaning stage: `raw_rows`, `valid_rows` and `output_rows`."""
    return dedupe_with_counts(raw, contract).agg(
        *stage_metrics(F.isnotnull("event_id"))
    )
