"""Write web pages to `.warc.gz` archives, and read archives with integrity checks."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventweir.functions.frames import prepare_skew_join, alias_columns
from eventweir.functions.hashing import sha256_digest
from eventweir.llm.expressions import text_or_empty
from eventweir.llm.warc_records import (
    format_record,
    gzip_member,
    labelled_digest,
    read_records,
)
from eventweir.llm.workers import SLICE_BYTES, map_values
from eventweir.sources.files import Location
from eventweir.sources.scratch import briefly_written
from eventweir.sources.shipping import ship_package

SUFFIX = ".warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Archives up to this size are loaded by Spark. Larger ones are streamed by the task itself.
MAX_FETCHED_BYTES = 128 << 20

# Maps output columns to WARC headers. `Page-ID` is this library's extension.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to_record": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

_ROW_DELIMITER = "\0"


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {digest} {page['url']}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _target_uri(page: dict) -> str:
    """Return the page URL, percent-encoding any characters that could break a header line."""
    return quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = labelled_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if not original:
        return format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http_headers)


def _serialize_page(page: dict, date: str) -> tuple[bytes]:
    """Serialize a page as a gzip member, minus the final zero byte that the text writer restores.

    Spark's text writer supports every storage backend and commits each task's file exactly once,
    but it must end each row with a delimiter. A member ends with the most significant byte of its
    uncompressed size, which is zero below 16 MiB. Otherwise an empty member is appended, which
    readers skip.
    """
    member = gzip_member(_format_page_record(page, date))
    return ((member + gzip_member(b"") if member[-1] else member)[:-1],)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    stored as a response and the others as revisits that refer to it. Each task writes one archive.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and null ids sort first.
    Payloads are never truncated. Duplicate rows produce duplicate records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page_payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    page_payloads = page_payloads.withColumn("content", sha256_digest("payload"))
    duplicate_groups = (
        page_payloads.where(F.length("payload") >= min_revisit_bytes)
        .select("content", F.struct("page_id", "url").alias("page"))
        .groupBy("content")
        .agg(*alias_columns(latest=F.max("page"), copies=F.count("*")))
        .where("copies > 1")
    )
    with briefly_written(duplicate_groups) as originals:
        original = F.when(
            ~F.col("latest.page_id").eqNullSafe(F.col("page_id")), F.col("latest")
        )
        page = F.struct("page_id", "url", "payload", original.alias("original"))
        joined = page_payloads.join(originals, "content", "left")
        members = map_values(
            joined, page, partial(_serialize_page, date=date), "member binary", keep=()
        )
        members.select(F.col("member").cast("string")).write.text(
            path, "none", _ROW_DELIMITER
        )

    output_dir = Location(pages.sparkSession, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).move_to(
                output_dir / (name.removesuffix(".txt") + SUFFIX)
            )


def _open_archive(archive_uri: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", archive_uri), safe="/:@")
    )
    return fs.open_input_stream(path, compression=None, buffer_size=SLICE_BYTES)


def _read_archives(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for archive_uri, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open_archive(archive_uri, content.as_py()) as stream:
                for record in read_records(stream):
                    size = None if record.payload is None else len(record.payload)
                    headers = map(record.headers.get, HEADER_COLUMNS.values())
                    payload = record.payload if payloads else None
                    rows.append(
                        (
                            archive_uri,
                            record.offset,
                            *headers,
                            size,
                            payload,
                            record.problem,
                        )
                    )
                    buffered_bytes += 1024 + len(payload or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    max_fetched_bytes: int = MAX_FETCHED_BYTES,
) -> DataFrame:
    """Read the `.warc.gz` files under a directory, one row per record (empty if there are none).

    Rows have `archive`, `offset`, the `HEADER_COLUMNS`, `payload_bytes`, `payload` and `problem`.
    `problem` is null if the record is well formed and its digests match. Corruption is always
    reported and never aborts the read. With `payloads=False`, payloads are still verified but
    returned as null.

    Archives larger than `max_fetched_bytes` are streamed, and need a filesystem PyArrow supports.
    """
    ship_package(spark)
    options = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": "true"}
    files = spark.read.load(path, "binaryFile", **options)
    small_files = files.where(F.col("length") <= max_fetched_bytes).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > max_fetched_bytes).select("path")
    records = small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        partial(_read_archives, payloads=payloads), from_arrow_schema(_RECORD_SCHEMA)
    )
    column_types = {"page_id": "long", "captured_at": "timestamp"}
    return records.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to get `payload_bytes` and the page id as `refers_to`.

    Sets `problem` on revisits whose response is missing or corrupt. `records` is scanned twice, so
    materialize it first.
    """
    responses = (
        records.where("record_type = 'response' and problem is null")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            *alias_columns(
                refers_to=F.max("page_id"), full_bytes=F.max("payload_bytes")
            )
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    missing_response_error = F.when(
        is_revisit & F.col("full_bytes").isNull(), "revisit of a missing response"
    )
    updates = {
        "payload_bytes": F.when(is_revisit, F.col("full_bytes")).otherwise(
            F.col("payload_bytes")
        ),
        "problem": F.coalesce("problem", missing_response_error),
    }
    joined = records.select(_RECORD_SCHEMA.names).join(
        prepare_skew_join(responses), "refers_to_record", "left"
    )
    return joined.withColumns(updates).select(*_RECORD_SCHEMA.names, "refers_to")
