"""Convert between JSON event payloads and typed columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import named_struct
from eventweir.functions.json_values import decode_members
from eventweir.schema import OBJECT_TYPES, PAYLOAD_KEYS, PAYLOAD_TYPES


def has_event_name(*event_names: str) -> Column:
    """Return a predicate that matches events with any of the given names."""
    return F.col("event_name").isin(*event_names)


def extract_properties(
    events: DataFrame, *keys: str, only: str | None = None
) -> DataFrame:
    """Add a typed column for each of the payload `keys`, defaulting to all known keys.

    A key that is missing, null or of the wrong JSON type yields null. If `only` is set, payloads
    are parsed for that event type only.
    """
    payload_json = F.col("properties_json")
    if only is not None:
        payload_json = F.when(has_event_name(only), payload_json)
    return decode_members(
        events, payload_json, {key: PAYLOAD_TYPES[key] for key in keys or PAYLOAD_TYPES}
    )


def select_events_by_name(events: DataFrame, event_name: str, *keys: str) -> DataFrame:
    """Filter to one event type and extract the given payload keys as columns."""
    return extract_properties(events.filter(has_event_name(event_name)), *keys)


def feature_uses(events: DataFrame, *keys: str) -> DataFrame:
    """Return `feature_use` events with a non-null `feature_name`, also extracting `keys`."""
    uses = select_events_by_name(events, "feature_use", "feature_name", *keys)
    return uses.filter(F.isnotnull("feature_name"))


def object_keys(feature_name: Column, object_number: Column) -> dict[str, Column]:
    """Build `object_type` and `object_id`, both null for features that do not act on objects."""
    object_type = F.coalesce(
        *(
            F.when(feature_name == feature, type_name)
            for feature, type_name in OBJECT_TYPES.items()
        )
    )
    object_id = F.concat(object_type, F.lit("_"), object_number.cast("string"))
    return {"object_type": object_type, "object_id": object_id}


def pack_properties(df: DataFrame, sources: Mapping[str, Column]) -> DataFrame:
    """Serialize `sources` to `properties_json`, using the keys defined for each `event_name`.

    Null values are omitted, and unknown event types get `{}`.
    """
    payloads = []
    for event_name, key_types in PAYLOAD_KEYS.items():
        fields = {
            key: sources[key].cast(dtype)
            for key, dtype in key_types.items()
            if key in sources
        }
        if fields:
            payload = F.to_json(named_struct(**fields), {"ignoreNullFields": "true"})
            payloads.append(F.when(has_event_name(event_name), payload))
    return df.withColumn("properties_json", F.coalesce(*payloads, F.lit("{}")))
