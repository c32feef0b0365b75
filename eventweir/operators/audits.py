"""Audit events against the event schema and feature catalog, reporting reasons for violations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from eventweir.functions.frames import prepare_skew_join, alias_columns, named_struct
from eventweir.functions.json_values import (
    NUMBER_KINDS,
    JsonValue,
    decode_json,
    variant_kind,
)
from eventweir.functions.text import is_not_blank, is_uuid
from eventweir.operators.cleaning import standardize
from eventweir.operators.payloads import select_events_by_name, has_event_name
from eventweir.operators.rules import DEFAULT_CONTRACT, EventContract, reason_list
from eventweir.schema import (
    GENERAL_ACTIONS,
    OBJECT_KEYS,
    OBJECT_TYPES,
    PAYLOAD_KEYS,
    STRING,
)
from eventweir.sources.raw_zone import decode_lines


def audit_contract(
    lines: DataFrame, contract: EventContract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return each non-conforming raw line with its violations and whether cleaning rejects it.

    In addition to the contract rules, four warnings cover schema requirements that producers
    should meet but cleaning does not enforce.
    """
    events = standardize(decode_lines(lines.filter(is_not_blank("raw_line"))), contract)
    is_utc = F.col("event_time").rlike(r"(Z|[+-]00(:?00)?)\z")
    warnings = {
        "malformed_line": ~F.col("well_formed"),
        "non_uuid_id": is_not_blank("event_id") & ~is_uuid("event_id"),
        "non_utc_time": F.isnotnull("event_ts") & ~is_utc,
        "bad_payload": ~F.col("properties_json").startswith("{").eqNullSafe(True),
    }
    audit_cols = alias_columns(
        violations=reason_list(contract.failures() | warnings),
        rejected=~contract.is_valid(),
    )
    return events.select("landing_date", "raw_line", *audit_cols).filter(
        "violations != ''"
    )


def check_feature_actions(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return feature uses whose action is missing or not allowed for the feature.

    Spark broadcasts the catalog when its files are small. Otherwise it uses a shuffle join and
    splits the skewed partitions of popular features.
    """
    allowed = catalog.groupBy("feature_name").agg(
        F.collect_set("action_name").alias("actions")
    )
    uses = select_events_by_name(events, "feature_use", "feature_name", "action")
    actions = F.coalesce("actions", F.lit(list(GENERAL_ACTIONS)))
    return (
        uses.join(prepare_skew_join(allowed), "feature_name", "left")
        .filter(~F.array_contains(actions, F.col("action")).eqNullSafe(True))
        .withColumn("listed", F.isnotnull("actions"))
        .select("event_id", "event_date", "user_id", "feature_name", "action", "listed")
    )


def _per_expected_key(func: Callable[[str, DataType], Column]) -> Column:
    """Build an array by applying `func` to each payload key expected for the event type."""
    return F.coalesce(
        *(
            F.when(
                has_event_name(name),
                F.array(*(func(key, dtype) for key, dtype in keys.items())),
            )
            for name, keys in PAYLOAD_KEYS.items()
            if keys
        )
    )


def audit_payloads(events: DataFrame) -> DataFrame:
    """Return one row per event and required payload key that is missing or has the wrong type."""

    def check_payload(payload: JsonValue) -> Column:
        requires_object = payload["feature_name"].typed(STRING).isin(*OBJECT_TYPES)

        def check_key(key: str, dtype: DataType) -> Column:
            is_invalid = ~payload[key].has_type(dtype).eqNullSafe(True)
            is_missing = payload[key].cast("string").isNull()
            reason = F.when(is_missing, "missing").otherwise("wrong_type")
            is_violation = (
                requires_object & is_invalid if key in OBJECT_KEYS else is_invalid
            )
            return F.when(is_violation, named_struct(payload_key=key, problem=reason))

        return _per_expected_key(check_key)

    def flag_missing(key: str, dtype: DataType) -> Column:
        return (
            F.lit(None)
            if key in OBJECT_KEYS
            else named_struct(payload_key=key, problem="missing")
        )

    checked = decode_json(
        events,
        F.col("properties_json"),
        lambda payload: {"problems": check_payload(payload)},
    )
    violations = F.inline(F.coalesce("problems", _per_expected_key(flag_missing)))
    return (
        checked.select("event_id", "event_name", violations)
        .filter("problem is not null")
        .select("event_id", "payload_key", "event_name", "problem")
    )


def payload_schema_drift(events: DataFrame) -> DataFrame:
    """Profile top-level payload keys and JSON types per event type, with first/last seen dates."""
    payloads = decode_json(
        events,
        F.col("properties_json"),
        lambda payload: {"members": payload.cast("map<string, variant>")},
    )
    fields = payloads.select(
        "event_name", "event_date", F.explode("members").alias("payload_key", "value")
    )
    variant_type = variant_kind("value")
    json_type = (
        F.when(variant_type.isin(*NUMBER_KINDS), "number")
        .when(variant_type == "VOID", "null")
        .otherwise(F.lower(variant_type))
    )
    field_stats = (
        fields.withColumn("json_type", json_type)
        .groupBy("event_name", "payload_key", "json_type")
        .agg(
            *alias_columns(
                events=F.count("*"),
                first_date=F.min("event_date"),
                last_date=F.max("event_date"),
            )
        )
    )
    type_count = F.count("*").over(Window.partitionBy("event_name", "payload_key"))
    return (
        field_stats.join(events.groupBy("event_name").count(), "event_name")
        .withColumns(
            {"share": F.col("events") / F.col("count"), "mixed": type_count > 1}
        )
        .drop("count")
    )
