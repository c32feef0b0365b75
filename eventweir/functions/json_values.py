"""Strict JSON parsing without type coercion. Each input string is parsed once.

Spark's parsers stop after the first value and ignore trailing content. To detect this, each input
is parsed with its checksum appended. The checksum appears at the expected position only if the
input has no trailing content.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from eventweir.functions.frames import bind_once, project_once, named_struct
from eventweir.schema import BINARY, STRING, VARIANT, build_schema

NUMBER_KINDS = ("BIGINT", "DECIMAL", "DOUBLE")
VARIANT_MAP_TYPE = "map<string, variant>"

JSON_STRING_PATTERN = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'

# Numbers with a fraction, an exponent or 20+ digits, which a parser may round or reformat.
_LOSSY_NUMBER_PATTERN = r"(?=-?(?:\d++[.eE]|\d{20}))-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+(?:[,\]}]|\z))"


def variant_kind(value: Column | str) -> Column:
    """Return the type name: STRING, BOOLEAN, BIGINT, DECIMAL, DOUBLE, ARRAY, OBJECT or VOID.

    VOID denotes a JSON null.
    """
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )


@dataclass(frozen=True)
class JsonValue:
    """The value at a path in a parsed JSON document. A missing path reads as null."""

    document: Column
    path: str

    def __getitem__(self, key: str) -> "JsonValue":
        return JsonValue(self.document, f"{self.path}['{key}']")

    def cast(self, sql_type: str) -> Column:
        """Cast the value using Spark's lenient rules, returning null if the cast fails."""
        return F.try_variant_get(self.document, self.path, sql_type)

    def is_object(self) -> Column:
        """Check whether the value is a JSON object, regardless of its fields."""
        return self.cast("struct<>").isNotNull()

    def has_type(self, data_type: DataType) -> Column:
        """Check whether the JSON type matches `data_type`. Quoted numbers count as strings."""
        if data_type == STRING:
            return self.typed(data_type).isNotNull()
        if isinstance(data_type, DecimalType):
            return variant_kind(self.cast("variant")).isin(*NUMBER_KINDS)
        return (
            F.schema_of_variant(self.cast("variant"))
            == data_type.simpleString().upper()
        )

    def typed(self, data_type: DataType) -> Column:
        """Return the value as `data_type`, or null on a type mismatch or overflow."""
        if data_type == STRING:
            # Only JSON strings can be cast to binary, so no type lookup is needed.
            return self.cast("binary").cast("string")
        return F.when(self.has_type(data_type), self.cast(data_type.simpleString()))


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_with_checksum(text: Column) -> Column:
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), _checksum(text), F.lit("]"))
    )


def _has_valid_checksum(document: Column, text: Column) -> Column:
    return JsonValue(document, "$[1]").cast("bigint") == F.xxhash64(text)


def decode_json(
    df: DataFrame, text: Column, extract: Callable[[JsonValue], Mapping[str, Column]]
) -> DataFrame:
    """Add the columns returned by `extract`. All are null unless `text` is a single JSON value."""
    document = F.col("_document")
    columns = extract(JsonValue(document, "$[0]"))
    parsed_df = df.select(
        "*", project_once(named_struct(_document=_parse_with_checksum(text)))
    )
    values = F.when(_has_valid_checksum(document, text), named_struct(**columns))
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return parsed_df.select(*passthrough_cols, project_once(values))


def decode_members(
    df: DataFrame, text: Column, field_types: Mapping[str, DataType]
) -> DataFrame:
    """Add a column for each top-level key in `field_types`, with null on a type mismatch.

    All keys are extracted in a single pass over the object, which is faster than per-key lookups.
    """
    schema = build_schema(
        **{
            key: BINARY if data_type == STRING else VARIANT
            for key, data_type in field_types.items()
        }
    )
    extracted_df = decode_json(
        df, text, lambda value: {"_picked": value.cast(schema.simpleString())}
    )

    def cast_field(key: str, data_type: DataType) -> Column:
        field = F.col("_picked")[key]
        return (
            field.cast(STRING)
            if data_type == STRING
            else JsonValue(field, "$").typed(data_type)
        )

    columns = {
        key: cast_field(key, data_type) for key, data_type in field_types.items()
    }
    return extracted_df.withColumns(columns).drop("_picked")


def decode_object(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse `text` into a `fields` struct and add a `mistyped` flag for type mismatches.

    `fields` is null unless `text` is a single JSON object. This is several times faster than
    `decode_json` when most of the object's fields are needed.
    """
    checksum = _checksum(text)
    # Read the checksum as a string, so a `_seal` field in the input object may have any type.
    parsed = F.from_json(
        F.concat(
            F.lit('{"_pair":['), text, F.lit(',{"_seal":'), checksum, F.lit("}]}")
        ),
        build_schema(
            _pair=ArrayType(build_schema(schema, _seal=STRING)), _trouble=STRING
        ),
        {
            "columnNameOfCorruptRecord": "_trouble",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    # The parser flags both syntax and type errors as corrupt; recheck syntax only for those rows.
    is_corrupt = F.isnotnull("_trouble")
    is_well_formed = F.when(
        is_corrupt, _has_valid_checksum(_parse_with_checksum(text), text)
    ).otherwise(F.get("_pair", 1)["_seal"] == checksum)
    result = named_struct(
        fields=F.when(is_well_formed, F.get("_pair", 0)), mistyped=is_corrupt
    )
    return df.select("*", project_once(parsed)).select(
        *df.columns, project_once(result)
    )


def minify_json(json_text: Column) -> Column:
    """Remove whitespace between tokens. The input must be well-formed JSON."""
    return F.regexp_replace(json_text, rf"({JSON_STRING_PATTERN})|\s++", "$1")


def with_plain_unicode(json_text: Column) -> Column:
    """Unescape non-ASCII characters in minified JSON, leaving everything else unchanged.

    The input is quoted as a single JSON string with all other escapes protected, then decoded.
    """
    # A lone surrogate is not a valid character, so it stays escaped.
    non_ascii_pattern = r"(?i:\\ud[89ab]..\\ud[c-f]|\\u(?!00[0-7]|d[89a-f]))"
    escaped = F.regexp_replace(json_text, rf"({non_ascii_pattern})|(\\\\?)", "$1$2$2")
    string_body = F.replace(escaped, F.lit('"'), F.lit('\\"'))
    decoded = F.try_parse_json(F.concat(F.lit('"'), string_body, F.lit('"'))).cast(
        "string"
    )
    return F.when(json_text.contains("\\u"), decoded).otherwise(json_text)


def _may_need_escaping(text: Column) -> Column:
    """Cheaply check for lossy numbers or escaped surrogates, with no false negatives."""
    has_lossy_number = text.rlike(r"[:,\[]\s*+-?\d++(?:[.eE]|(?<=\d{20}))")
    return (
        ~text.startswith("{")
        | text.contains("\\ud")
        | text.contains("\\uD")
        | has_lossy_number
    )


def escape_lossy_tokens(text: Column) -> Column:
    """Escape tokens that parsing would alter, returning a struct of `text` and its marker, `mark`.

    Spark's parsers round-trip numbers through doubles and replace lone surrogates with `?`.
    Affected numbers become strings prefixed with the marker, and the marker replaces the backslash
    in surrogate escapes. The marker is derived from the input's checksum, or is null if no escaping
    is needed. Escaping does not affect JSON validity.
    """
    marker = F.concat(F.lit("~"), _checksum(text), F.lit("~"))
    prefix_pattern = (
        rf'(?:{JSON_STRING_PATTERN}|(?!{_LOSSY_NUMBER_PATTERN})(?:\d++|[^"]))*+'
    )
    replacement = F.concat(F.lit('$1"'), marker, F.lit('$2"'))
    escaped = F.regexp_replace(
        text, rf"\G({prefix_pattern})({_LOSSY_NUMBER_PATTERN})", replacement
    )
    # Rewrite escaped backslashes as Unicode escapes, so that every backslash starts an escape.
    escaped = F.replace(escaped, F.lit("\\\\"), F.lit("\\u005c"))
    escaped = F.regexp_replace(escaped, r"\\(?=u[dD][89a-fA-F]\p{XDigit}{2})", marker)
    unchanged = named_struct(text=text, mark=None)
    return F.when(
        _may_need_escaping(text), named_struct(text=escaped, mark=marker)
    ).otherwise(unchanged)


def restore_lossy_tokens(json_text: Column, marker: Column) -> Column:
    """Restore tokens escaped by `escape_lossy_tokens` to their original form."""
    surrogates_restored = F.replace(
        json_text, F.concat(marker, F.lit("u")), F.lit("\\u")
    )
    restored = F.regexp_replace(
        surrogates_restored, F.concat(F.lit('"?'), marker, F.lit('([^"]*+)"?')), "$1"
    )
    return F.when(marker.isNull(), json_text).otherwise(restored)


def transform_json(text: Column, transform: Callable[[JsonValue], Column]) -> Column:
    """Apply `transform` to JSON text and return minified JSON, preserving retained values exactly.

    The result is null unless `text` is a single JSON value. `transform` receives fractional numbers
    as opaque strings.
    """

    def transform_escaped(escaped: Column) -> Column:
        def transform_and_serialize(document: Column) -> Column:
            serialized = F.to_json(transform(JsonValue(document, "$[0]")))
            return F.when(_has_valid_checksum(document, escaped.text), serialized)

        result = bind_once(_parse_with_checksum(escaped.text), transform_and_serialize)
        return bind_once(restore_lossy_tokens(result, escaped.mark), with_plain_unicode)

    return bind_once(escape_lossy_tokens(text), transform_escaped)


def canonical_json(text: Column) -> Column:
    """Return minified JSON with sorted keys, preserving the original number formatting."""
    return transform_json(text, lambda value: value.cast("variant"))
