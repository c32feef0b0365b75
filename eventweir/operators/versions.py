"""Convert payloads from later schema versions to the version 1 format.

Version 2 replaces `feature_name` with `feature`, and `amount` with the integer `amount_cents`.
Version 3 also nests `amount_cents` and `currency` in a `price` object. The newer field takes
precedence when both are present. Unconvertible and unrelated JSON members are left unchanged.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweir.functions.frames import bind_once
from eventweir.functions.json_values import VARIANT_MAP_TYPE, JsonValue, transform_json
from eventweir.operators.payloads import has_event_name
from eventweir.schema import BIGINT

# Returns the column updates that convert a schema version to the previous version.
Conversion = Callable[[], Mapping[str, Column]]

_PRICE_KEYS = ("amount_cents", "currency")


def _edit_payload(event_name: str, transform: Callable[[Column], Column]) -> Column:
    """Transform the payload's members. Return null for other events or if `transform` does."""
    payload_json = F.when(has_event_name(event_name), F.col("properties_json"))
    return transform_json(
        payload_json,
        lambda payload: bind_once(payload.cast(VARIANT_MAP_TYPE), transform),
    )


def _replace_member(members: Column, old_key: str, new_members: Column) -> Column:
    def should_keep(key: Column, _: Column) -> Column:
        return (key != old_key) & ~F.map_contains_key(new_members, key)

    return F.map_concat(F.map_filter(members, should_keep), new_members)


def _move_member(members: Column, old_key: str, new_key: str, value: Column) -> Column:
    updated_members = _replace_member(
        members, old_key, F.create_map(F.lit(new_key), value)
    )
    return F.when(value.isNotNull() & ~F.is_variant_null(value), updated_members)


def _rename_feature_key(members: Column) -> Column:
    return _move_member(members, "feature", "feature_name", members["feature"])


def _convert_cents_to_amount(members: Column) -> Column:
    cents = JsonValue(members["amount_cents"], "$").typed(BIGINT)
    return _move_member(
        members, "amount_cents", "amount", (cents * F.expr("0.01BD")).cast("variant")
    )


def _flatten_price(members: Column) -> Column:
    def unnest(price: Column) -> Column:
        known_members = F.map_filter(price, lambda key, _: key.isin(*_PRICE_KEYS))
        extra_members = F.map_filter(price, lambda key, _: ~key.isin(*_PRICE_KEYS))
        nested_price = F.create_map(F.lit("price"), F.to_variant_object(extra_members))
        new_members = F.when(
            F.size(extra_members) > 0, F.map_concat(known_members, nested_price)
        ).otherwise(known_members)
        return F.when(
            F.size(known_members) > 0, _replace_member(members, "price", new_members)
        )

    return bind_once(F.try_variant_get(members["price"], "$", VARIANT_MAP_TYPE), unnest)


def _from_version_2() -> Mapping[str, Column]:
    converted_payloads = _edit_payload(
        "feature_use", _rename_feature_key
    ), _edit_payload("purchase", _convert_cents_to_amount)
    return {"properties_json": F.coalesce(*converted_payloads, "properties_json")}


def _from_version_3() -> Mapping[str, Column]:
    return {
        "properties_json": F.coalesce(
            _edit_payload("purchase", _flatten_price), "properties_json"
        )
    }


CONVERSIONS: Mapping[int, Conversion] = {2: _from_version_2, 3: _from_version_3}
