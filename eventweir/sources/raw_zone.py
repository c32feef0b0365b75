"""Raw zone I/O: JSON Lines files in one `event_date=YYYY-MM-DD` partition per landing date.

The partition value is the date the lines arrived, which often differs from the date of the events
themselves. Readers therefore expose it as `landing_date`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.frames import (
    bind_once,
    create_literal_df,
    alias_columns,
    project_once,
    named_struct,
)
from eventweir.functions.json_values import (
    JsonValue,
    decode_json,
    decode_object,
    escape_lossy_tokens,
    restore_lossy_tokens,
    with_plain_unicode,
    minify_json,
)
from eventweir.functions.text import is_not_blank
from eventweir.schema import ENVELOPE_SCHEMA, RAW_LINES_SCHEMA, STRING, build_schema
from eventweir.sources.files import Location
from eventweir.sources.partitions import WriteMode, rebalance_by_partition, write_files

PARTITION_COLUMN = "event_date"
RAW_EVENT_COLUMNS = (
    "landing_date",
    *ENVELOPE_SCHEMA.names,
    "properties_json",
    "corrupt_record",
)


def list_landing_dates(spark: SparkSession, path: str) -> list[date]:
    """List the raw zone's partition dates in ascending order."""
    raw_dir = Location(spark, path)
    raw_dir.require("raw zone")
    return [
        date.fromisoformat(value)
        for value in raw_dir.partition_values(PARTITION_COLUMN)
    ]


def read_lines(
    spark: SparkSession, path: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read unparsed raw lines. If `dates` is given, only those partitions are listed and read."""
    input_paths = (
        [path]
        if dates is None
        else [f"{path}/{PARTITION_COLUMN}={day}" for day in dates]
    )
    if not input_paths:
        return create_literal_df(spark, [], RAW_LINES_SCHEMA)
    lines = spark.read.option("basePath", path).text(input_paths)
    # Spark only discovers the partition column if at least one partition contains a file.
    partition_date = (
        F.col(PARTITION_COLUMN) if PARTITION_COLUMN in lines.columns else F.lit(None)
    )
    return lines.select(
        *alias_columns(
            landing_date=partition_date.cast("date"), raw_line=F.col("value")
        )
    )


def decode_lines(lines: DataFrame, with_payload: bool = True) -> DataFrame:
    """Add the parsed event fields and `well_formed`, true if `raw_line` is exactly one JSON object.

    String fields accept any value as text, while integer fields accept only JSON integers. On a
    type mismatch or malformed line, `corrupt_record` contains the raw line. Numbers keep their
    original precision. If `with_payload` is false, payloads are skipped and set to null.
    """
    line, fields = F.col("raw_line"), F.col("fields")
    schema = (
        build_schema(ENVELOPE_SCHEMA, properties=STRING)
        if with_payload
        else ENVELOPE_SCHEMA
    )
    parsed_cols = {name: fields[name] for name in schema.names}
    string_cols = {
        field.name: parsed_cols[field.name]
        for field in schema
        if field.dataType == STRING
    }

    def reparse_losslessly(escaped: Column) -> Column:
        return named_struct(
            **parsed_cols
            | {
                name: _extract_exact_text(name, string_cols[name], escaped)
                for name in string_cols
            }
        )

    needs_reparse = fields.isNotNull() & _may_be_lossy(
        line, F.concat_ws("", *string_cols.values())
    )
    decoded_df = decode_object(lines, line, schema).select(
        *lines.columns,
        *alias_columns(
            event=F.when(
                needs_reparse, bind_once(escape_lossy_tokens(line), reparse_losslessly)
            ).otherwise(named_struct(**parsed_cols)),
            well_formed=fields.isNotNull(),
            corrupt_record=F.when(fields.isNull() | F.col("mistyped"), line),
        ),
    )
    events = decoded_df.select(
        *lines.columns, project_once(F.col("event")), "well_formed", "corrupt_record"
    )
    payload = (
        with_plain_unicode(F.col("properties"))
        if with_payload
        else F.lit(None).cast(STRING)
    )
    return events.withColumn("properties_json", payload).drop("properties")


def _may_be_lossy(line: Column, parsed_text: Column) -> Column:
    """Check whether parsing the line's fields as strings may have lost information.

    A number converted through a double contains a decimal point or becomes infinity. A JSON string
    payload loses its quotes. Unicode escapes can hide that payload's key or an unpaired surrogate.
    """
    may_have_double = parsed_text.contains(".") | parsed_text.contains("Infinity")
    return may_have_double | line.contains("\\u") | line.rlike(r'"properties"\s*:\s*"')


def _extract_exact_text(
    field_name: str, parsed_value: Column, escaped: Column
) -> Column:
    field = JsonValue(F.try_parse_json(escaped.text), "$")[field_name]
    text = F.get_json_object(escaped.text, field.path)
    if field_name == "properties":
        quoted_text = F.when(field.has_type(STRING), F.to_json(field.cast("variant")))
        return restore_lossy_tokens(F.coalesce(quoted_text, text), escaped.mark)
    was_string = JsonValue(F.try_parse_json("raw_line"), field.path).has_type(STRING)
    needs_restore = parsed_value.rlike(r"\.|Infinity") & ~was_string
    return F.when(needs_restore, restore_lossy_tokens(text, escaped.mark)).otherwise(
        parsed_value
    )


def parse_lines(lines: DataFrame, with_payload: bool = True) -> DataFrame:
    """Parse each non-blank line into a typed row, including malformed lines."""
    return decode_lines(lines.filter(is_not_blank("raw_line")), with_payload).select(
        *RAW_EVENT_COLUMNS
    )


def read_raw_events(
    spark: SparkSession, path: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read raw events with the declared schema in a single scan, without schema inference.

    Files are read as text because Spark's JSON source is too permissive: it expands arrays,
    ignores trailing text after an object, and keeps the leading fields of a truncated line.
    """
    return parse_lines(read_lines(spark, path, dates))


def _write_date_partitions(lines: DataFrame, path: str) -> None:
    output_df = lines.select(F.col("landing_date").alias(PARTITION_COLUMN), "raw_line")
    write_files(
        output_df,
        path,
        WriteMode.WRITTEN_PARTITIONS,
        PARTITION_COLUMN,
        file_format="text",
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write raw lines unchanged, overwriting only the partitions they belong to."""
    _write_date_partitions(rebalance_by_partition(lines, "landing_date"), path)


def encode_lines(events: DataFrame) -> DataFrame:
    """Serialize envelope fields and `properties_json` as compact JSON lines with explicit nulls.

    Payload key order and number formatting are preserved. Non-JSON payloads are written as null.
    """
    payload_json = F.col("properties_json")
    minified_df = decode_json(
        events, payload_json, lambda _: {"payload": minify_json(payload_json)}
    )
    envelope = F.to_json(
        F.struct(*ENVELOPE_SCHEMA.names), {"ignoreNullFields": "false"}
    )
    line = F.concat(
        F.rtrim(envelope, F.lit("}")),
        F.lit(',"properties":'),
        F.coalesce(with_plain_unicode(F.col("payload")), F.lit("null")),
        F.lit("}"),
    )
    return minified_df.withColumn("raw_line", line).drop("payload")


def write_raw_jsonl(events: DataFrame, path: str) -> None:
    """Write events as JSON Lines by `landing_date`, overwriting only the affected partitions.

    Reading a partition's files in name order yields its lines in `event_time` order. Large dates
    are split across tasks, as are large runs of duplicate lines from many input partitions.
    """
    sort_columns = ("landing_date", "event_time", "event_id")
    repartitioned_df = events.withColumn(
        "_source", F.spark_partition_id()
    ).repartitionByRange(*sort_columns, "_source")
    _write_date_partitions(
        encode_lines(repartitioned_df).sortWithinPartitions(*sort_columns, "raw_line"),
        path,
    )
