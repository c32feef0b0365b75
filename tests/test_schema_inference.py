import json
import random
from contextlib import suppress

from eventweir.operators.schema_inference import infer_raw_schema, raw_schema_changes
from eventweir.queries import cleaning
from eventweir.schema import RAW_LINES_SCHEMA
from tests.builders import date_at, make_df, text_line
from tests.comparing import run_sql

TYPE_NAMES = {
    bool: "boolean",
    float: "double",
    str: "string",
    list: "array",
    dict: "struct",
}


def type_name(value) -> str:
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return TYPE_NAMES[type(value)]


def members_of(objects: list[dict], prefix: str = "") -> dict[str, str]:
    schema = {}
    for key in {key for obj in objects for key in obj}:
        schema |= reference_infer_schema(
            [obj.get(key) for obj in objects], prefix + key
        )
    return schema


def reference_infer_schema(values: list, path: str) -> dict[str, str]:
    """Recursively infer the schema of a path and its nested fields from all values at that path."""
    values = [value for value in values if value is not None]
    types = {type_name(value) for value in values}
    if types == {"struct"}:
        nested_schema = members_of(values, f"{path}.")
        return {path: "struct", **nested_schema} if nested_schema else {}
    if types == {"array"}:
        nested_schema = reference_infer_schema(sum(values, []), f"{path}[]")
        return {path: "array", **nested_schema} if nested_schema else {}
    if types == {"bigint", "double"}:
        return {path: "double"}
    return {path: types.pop() if len(types) == 1 else "string"}


def test_types_merge_at_any_depth(spark):
    objects = [
        {
            "n": 1,
            "N": "",
            "mixed": {"hidden": 1},
            "hollow": {"inner": {}},
            "nulls": None,
        },
        {"n": 1.5, "N": 2, "mixed": [1], "none": [], "huge": 2**70, "shells": [{}]},
        {"deep": {"a": [{"b": [[{"c": {"d": [True, None]}}]]}, {"b": [], "e": 1}]}},
        {"grid": [[1], [2.5]], "ragged": [[1], 2]},
    ]
    lines = make_df(
        spark, RAW_LINES_SCHEMA, [text_line(json.dumps(obj)) for obj in objects]
    )
    inferred = infer_raw_schema(lines).collect()
    assert len(inferred) == len(dict(inferred))
    assert dict(inferred) == members_of(objects)
    assert dict(inferred)["deep.a[].b[][].c.d[]"] == "boolean"


def test_schema_of_random_nested_values_matches_reference(spark):
    rng = random.Random(3)

    def make_random_value(depth: int):
        kind = rng.choice(
            ["scalar", "array", "array", "object"] if depth else ["scalar"]
        )
        if kind == "array":
            return [make_random_value(depth - 1) for _ in range(rng.randrange(3))]
        if kind == "object":
            return {
                key: make_random_value(depth - 1)
                for key in rng.sample("abé", rng.randrange(3))
            }
        return rng.choice([None, None, 1, 2.5, 1e30, 2**64, "", True])

    objects = [{f"field_{number // 2}": make_random_value(6)} for number in range(1200)]
    lines = make_df(
        spark, RAW_LINES_SCHEMA, [text_line(json.dumps(obj)) for obj in objects]
    )
    assert dict(infer_raw_schema(lines).collect()) == members_of(objects)


def test_lines_differing_in_keys_types_or_validity_are_not_deduplicated(spark):
    raw_lines = [
        *('{"x":[{"id":2},{"ID":3}]}', '{"x":[{"id":1}]}'),
        *(f'{{"n":{number}}}' for number in (2**63 - 1, 2**63)),
        *(f'{{"m":{number}}}' for number in (1, -(2**63))),
        '{"a.b":1,"a":{"b":1},"k\\":1":"v\\":"}',
        # Intentionally malformed JSON.
        *(
            '{"bad":"\\q"}',
            '{"bad":"\t"}',
            '{"bad":012}',
            '{"bad":1.}',
            '{"bad":"open}',
        ),
    ]
    lines = make_df(spark, RAW_LINES_SCHEMA, list(map(text_line, raw_lines)))
    assert dict(infer_raw_schema(lines).collect()) == {
        **{"x": "array", "x[]": "struct", "x[].id": "bigint", "x[].ID": "bigint"},
        **{
            "n": "double",
            "m": "bigint",
            "a": "struct",
            "a.b": "bigint",
            'k":1': "string",
        },
    }


def test_schema_changes_compare_against_previous_non_empty_day(spark):
    text_by_day = {
        0: '{"a":1,"b":1}',
        5: '{"a":1.5,"c":null}',
        6: "no object",
        9: '{"a":1.5}',
    }
    lines = make_df(
        spark,
        RAW_LINES_SCHEMA,
        [text_line(text, landing_day) for landing_day, text in text_by_day.items()],
    )
    assert sorted(map(tuple, raw_schema_changes(lines).collect())) == [
        (date_at(0), "a", "bigint", None, "added"),
        (date_at(0), "b", "bigint", None, "added"),
        (date_at(5), "a", "double", "bigint", "retyped"),
        (date_at(5), "b", None, "bigint", "removed"),
        (date_at(5), "c", "string", None, "added"),
        (date_at(6), "a", None, "double", "removed"),
        (date_at(6), "c", None, "string", "removed"),
        (date_at(9), "a", "double", None, "added"),
    ]


def test_overall_and_daily_raw_schemas_match_reference(spark, data_dir):
    objects_by_date = {}
    for row in run_sql("SELECT * FROM event_lines ORDER BY landing_date", data_dir):
        daily_objects = objects_by_date.setdefault(row["landing_date"], [])
        with suppress(json.JSONDecodeError):
            daily_objects += [
                value
                for value in [json.loads(row["raw_line"])]
                if isinstance(value, dict)
            ]
    expected_schema = members_of(sum(objects_by_date.values(), []))
    assert dict(cleaning.infer_raw_schema(spark, data_dir).collect()) == expected_schema

    daily_schemas = list(map(members_of, objects_by_date.values()))
    expected_changes = [
        (date, path, current.get(path), previous.get(path))
        for date, current, previous in zip(
            objects_by_date, daily_schemas, [{}, *daily_schemas]
        )
        for path in current | previous
    ]
    changes = cleaning.raw_schema_changes(spark, data_dir).drop("change")
    assert sorted(map(tuple, changes.collect())) == sorted(expected_changes)
