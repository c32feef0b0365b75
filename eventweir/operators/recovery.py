"""Recover otherwise valid events rejected for their timestamp format or schema version."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.times import EXTENDED_TIME, parse_time
from eventweir.operators.cleaning import (
    dedupe_events,
    normalize_labels,
    project_clean_columns,
    serialize_properties,
    filter_valid_events,
)
from eventweir.operators.rules import DEFAULT_CONTRACT, EventContract
from eventweir.operators.versions import CONVERSIONS, Conversion
from eventweir.schema import SCHEMA_VERSION


def recover_rejected_times(
    feed: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Recover events rejected only for fractional seconds or a colon in the UTC offset.

    The result is deduplicated. Event IDs that also have a valid delivery are excluded, since
    cleaning already keeps that delivery.
    """
    lenient_contract = replace(
        contract, time_formats=(*contract.time_formats, EXTENDED_TIME)
    )
    candidates = filter_valid_events(feed, lenient_contract)
    is_rejected = parse_time(F.col("event_time"), contract.time_formats).isNull()
    recovered = dedupe_events(
        project_clean_columns(candidates.filter(is_rejected), "delivery_id"),
        order_by=("delivery_id",),
    )
    valid_ids = candidates.filter(~is_rejected).select("event_id").distinct()
    return recovered.join(valid_ids, "event_id", "left_anti")


def upgrade_schema_versions(
    feed: DataFrame,
    conversions: Mapping[int, Conversion] = CONVERSIONS,
    contract: EventContract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Convert events to the table's schema version and clean them, adding `source_version`.

    Newer rows are converted down one version at a time and must then pass every rule. Versions
    without a conversion stay rejected, because their fields may have different semantics.
    If an event ID arrives in several versions, the record needing the fewest conversions is kept.
    """
    version = F.col("schema_version")
    events = serialize_properties(normalize_labels(feed)).withColumn(
        "source_version", version
    )
    for from_version in sorted(
        (v for v in conversions if v > SCHEMA_VERSION), reverse=True
    ):
        updates = {**conversions[from_version](), "schema_version": version - 1}
        events = events.withColumns(
            {
                name: F.when(version == from_version, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
    dedupe_order = ("source_version", "delivery_id")
    valid_events = project_clean_columns(
        filter_valid_events(events, contract), *dedupe_order
    )
    return dedupe_events(valid_events, order_by=dedupe_order)
