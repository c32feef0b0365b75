"""Infer the schema of raw JSON lines as DataFrames, overall and per landing date.

Spark's built-in inference builds a single schema on the driver, conflates keys that differ only
in case, and treats empty strings as null. Each of these can mask schema drift from a producer.

Field paths use dot notation, with `[]` for array elements. Mixed numeric types widen to double.
Any other type conflict falls back to string and drops the nested paths. Paths containing only
nulls are also typed as string. Structs and arrays with no remaining child paths are omitted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import bind_once, prepare_skew_join, named_struct
from eventweir.functions.json_values import (
    JSON_STRING_PATTERN,
    VARIANT_MAP_TYPE,
    decode_json,
    variant_kind,
)
from eventweir.sources.scratch import checkpoint_to_scratch

_UNESCAPED_CHARS_PATTERN = r'(?>[^"\\\x00-\x1f]*)'
_ESCAPE_PATTERN = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'

# Matches JSON tokens, capturing only the characters that determine a key or a type.
_TOKEN_PATTERN = "|".join(
    (
        # An object key.
        rf"({JSON_STRING_PATTERN}\s*+:)",
        # A valid string value.
        rf'("){_UNESCAPED_CHARS_PATTERN}(?:{_ESCAPE_PATTERN}{_UNESCAPED_CHARS_PATTERN})*+(")',
        # Integers guaranteed to fit in 64 bits, and fractional digits.
        r"([1-9])\d{0,17}+(?!\d)",
        r"(\.\d)\d*+",
        # Any other digits, or a malformed string and the rest of the line.
        r'(\d++|"(?s:.*))',
    )
)

_CONTAINER_TYPES = ("struct", "array")


def _truncate_json_values(line: Column) -> Column:
    """Truncate the values in a JSON line, preserving its keys, types and validity."""
    return F.regexp_replace(line, _TOKEN_PATTERN, "$1$2$3$4$5$6")


def _type_of(value: Column) -> Column:
    type_names = {"OBJECT": "struct", "DECIMAL": "double"}
    type_names |= {
        kind: kind.lower()
        for kind in ("ARRAY", "BIGINT", "BOOLEAN", "DOUBLE", "STRING")
    }
    return F.map_from_arrays(F.lit(list(type_names)), F.lit(list(type_names.values())))[
        variant_kind(value)
    ]


def _children(node: Column) -> Column:
    """Return a node's direct children, treating an empty array as a single null element."""
    parent_path = F.try_element_at(node.route, F.lit(-1)).field_path

    def build_child(field_path: Column, value: Column) -> Column:
        typed_path = named_struct(field_path=field_path, seen_as=_type_of(value))
        return named_struct(
            route=F.concat(node.route, F.array(typed_path)), value=value
        )

    def build_array_children(items: Column) -> Column:
        items = F.when(
            F.size(items) == 0, F.array(F.parse_json(F.lit("null")))
        ).otherwise(items)
        return F.transform(
            items, lambda item: build_child(F.concat(parent_path, F.lit("[]")), item)
        )

    entries = F.map_entries(F.try_variant_get(node.value, "$", VARIANT_MAP_TYPE))
    return F.coalesce(
        F.transform(
            entries,
            lambda entry: build_child(
                F.concat_ws(".", parent_path, entry.key), entry.value
            ),
        ),
        bind_once(
            F.try_variant_get(node.value, "$", "array<variant>"), build_array_children
        ),
        F.array(),
    )


def _extract_typed_paths(document: Column, max_depth: Column) -> Column:
    """Return each value's `route`: the field paths and types from the document root to it."""

    def expand_level(nodes: Column, depth: Column) -> Column:
        frontier = F.filter(nodes, lambda node: F.size(node.route) == depth)
        expanded = F.concat(nodes, F.flatten(F.transform(frontier, _children)))
        return F.when(
            F.size(F.element_at(nodes, -1).route) == depth, expanded
        ).otherwise(nodes)

    root = F.array(named_struct(route=F.array(), value=document)).cast(
        "array<struct<route: array<struct<field_path: string, seen_as: string>>, value: variant>>"
    )
    return F.aggregate(F.sequence(F.lit(0), max_depth), root, expand_level)["route"]


@dataclass(frozen=True)
class ObservedSchema:
    """Distinct root-to-value typed paths per landing date, from a single scan of raw lines."""

    routes: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "ObservedSchema":
        """Scan all lines eagerly. Lines that match after value truncation are parsed only once."""
        truncated_line = F.col("outline")
        grouped_lines = lines.groupBy(
            _truncate_json_values(F.col("raw_line")).alias("outline"), "landing_date"
        )
        distinct_lines = (
            grouped_lines.count()
            .groupBy(truncated_line)
            .agg(F.collect_list("landing_date").alias("days"))
        )
        max_depth = F.regexp_count(truncated_line, F.lit(r"[{\[]"))
        parsed = decode_json(
            distinct_lines,
            truncated_line,
            lambda line: {"top": F.when(line.is_object(), line.cast("variant"))},
        )
        routes = parsed.select(
            "days",
            F.explode_outer(_extract_typed_paths(F.col("top"), max_depth)).alias(
                "route"
            ),
        )
        daily_routes = routes.select(
            F.explode_outer("days").alias("landing_date"), "route"
        )
        return cls(checkpoint_to_scratch(daily_routes.distinct()))

    def _fields(self, *keys: str) -> DataFrame:
        typed_paths = self.routes.select(*keys, "route", F.inline("route"))
        observed_types = F.array_sort(F.collect_set("seen_as"))
        data_type = (
            F.when(F.size(observed_types) == 1, observed_types[0])
            .when(observed_types == F.lit(["bigint", "double"]), "double")
            .otherwise("string")
        )
        merged_types = typed_paths.groupBy(*keys, "field_path").agg(
            data_type.alias("data_type")
        )
        # Keep a route only if every ancestor is a container and its last field is not.
        is_last = F.col("field_path") == F.element_at("route", -1).field_path
        return (
            typed_paths.join(prepare_skew_join(merged_types), [*keys, "field_path"])
            .groupBy(*keys, "route")
            .agg(
                F.bool_and(F.col("data_type").isin(*_CONTAINER_TYPES) != is_last).alias(
                    "counts"
                ),
                F.collect_set(F.struct("field_path", "data_type")).alias("fields"),
            )
            .filter("counts")
            .select(*keys, F.inline("fields"))
            .distinct()
        )

    def fields(self) -> DataFrame:
        """Return each `field_path` with its `data_type`, merged across all landing dates."""
        return self._fields()

    def changes(self) -> DataFrame:
        """Compare each landing date's schema with that of the previous landing date.

        `change` is `added`, `removed`, `retyped` or `same`. On the first date it is always `added`.
        """
        fields = checkpoint_to_scratch(self._fields("landing_date"))
        next_date = F.lead("landing_date").over(Window.orderBy("landing_date"))
        dates = (
            self.routes.select("landing_date")
            .distinct()
            .withColumn("following", next_date)
        )
        previous_fields = fields.join(dates.dropna(), "landing_date").selectExpr(
            "following as landing_date", "field_path", "data_type as previous_type"
        )
        change_type = (
            F.when(F.isnull("previous_type"), "added")
            .when(F.isnull("data_type"), "removed")
            .when(F.col("data_type") != F.col("previous_type"), "retyped")
            .otherwise("same")
        )
        schema_diff = fields.join(
            previous_fields, ["landing_date", "field_path"], "full"
        )
        return schema_diff.withColumn("change", change_type)


def infer_raw_schema(lines: DataFrame) -> DataFrame:
    """Infer the `field_path` and merged `data_type` of every field in the lines' JSON objects."""
    return ObservedSchema.of(lines).fields()


def raw_schema_changes(lines: DataFrame) -> DataFrame:
    """Report schema drift per landing date: added, removed, retyped and unchanged fields."""
    return ObservedSchema.of(lines).changes()
