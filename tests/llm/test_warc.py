import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest

from eventweir.llm import queries, statements
from eventweir.llm.warc import read_warc, resolve_revisits, write_warc
from eventweir.llm.warc_records import format_record, gzip_member, read_records
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    collect_sorted,
    make_df,
)


def make_pages(spark, rows):
    return make_df(spark, rows, "page_id long, url string, html string")


def make_resource_record(content: bytes, **headers) -> bytes:
    return format_record({"WARC-Type": "resource", **headers}, content)


def read_payloads_or_errors(archive: bytes) -> list:
    return [
        record.problem or record.payload for record in read_records(io.BytesIO(archive))
    ]


def test_edge_case_and_large_pages_round_trip(spark, tmp_path):
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    bodies = [*EDGE_CASE_TEXTS[1:], fake_record, "<p>long</p>" * 1_700_000]
    urls = [
        None,
        "http://example.org/a b\r\nX: é",
        *["http://example.org/"] * len(bodies),
    ]
    path = str(tmp_path / "with space")
    write_warc(
        add_conflicting_columns(make_pages(spark, zip(range(99), urls, bodies))), path
    )

    records = collect_by_id(read_warc(spark, path), "page_id")
    for page_id, body in enumerate(bodies):
        digest = base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
        record = records[page_id]
        assert (record.problem, record.payload_digest) == (None, f"sha1:{digest}")
        assert record.payload == body.encode()
    assert [records[i].url for i in (0, 1)] == [
        "about:blank",
        "http://example.org/a%20b%0D%0AX:%20%C3%A9",
    ]
    assert (
        collect_by_id(read_warc(spark, path, max_fetched_bytes=0), "page_id") == records
    )


def test_each_record_is_a_standalone_gzip_member(spark, tmp_path):
    pages_df = make_pages(
        spark, [(i, f"http://example.org/{i}", f"page {i}") for i in range(20)]
    )
    captured_at = datetime(2026, 3, 1, 12, tzinfo=UTC)
    write_warc(pages_df.coalesce(1), str(tmp_path / "out"), captured_at=captured_at)
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    content = archive.read_bytes()
    offsets = sorted(
        row.offset for row in read_warc(spark, str(tmp_path / "out")).collect()
    )
    assert len(offsets) == 20 and offsets[0] == 0
    for start, stop in zip(offsets, [*offsets[1:], None]):
        header, _, body = gzip.decompress(content[start:stop]).partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2026-03-01T12:00:00Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(body) - 4))


@pytest.mark.parametrize(
    "least, empty", [(0, (4, "revisit", 5, 0)), (1, (4, "response", None, 0))]
)
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, least, empty
):
    rows = [(1, "é"), (3, "é"), (3, "é"), (None, "é"), (4, None), (5, ""), (6, "other")]
    pages_df = make_pages(
        spark, [(page_id, f"urn:{page_id}", html) for page_id, html in rows]
    )
    write_warc(pages_df, str(tmp_path / "out"), min_revisit_bytes=least)
    records_df = read_warc(spark, str(tmp_path / "out"))
    resolved_df = resolve_revisits(records_df)
    assert collect_sorted(
        resolved_df.select("page_id", "record_type", "refers_to", "payload_bytes")
    ) == [
        (1, "revisit", 3, 2),
        (3, "response", None, 2),
        (3, "response", None, 2),
        empty,
        (5, "response", None, 0),
        (6, "response", None, 5),
        (None, "revisit", 3, 2),
    ]
    orphaned_df = resolve_revisits(records_df.filter("page_id = 1"))
    assert orphaned_df.first().problem == "revisit of a missing response"


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(make_pages(spark, []), str(tmp_path / "out"))
    assert resolve_revisits(read_warc(spark, str(tmp_path / "out"))).isEmpty()


VALID_RECORD = make_resource_record(b"xyz")
INVALID_DIGEST_HEADER = {"WARC-Payload-Digest": "md5:0"}

# Synthetic corrupt archives, keyed by the expected error message.
CORRUPT_ARCHIVES = {
    "block digest does not match": gzip_member(VALID_RECORD.replace(b"xyz", b"zyx")),
    "payload digest does not match": gzip_member(
        make_resource_record(b"xyz", **INVALID_DIGEST_HEADER)
    ),
    "Content-Length does not frame the block": gzip_member(
        VALID_RECORD.replace(b": 3", b": 2")
    ),
    "no valid Content-Length": gzip_member(VALID_RECORD.replace(b": 3", b": -3")),
    "malformed header": gzip_member(b"WARC/1.0\r\nno colon\r\n\r\n"),
    "no WARC version line": gzip_member(b"plain text"),
    "broken gzip member": gzip_member(VALID_RECORD)[:-8] + bytes(8),
    "bytes outside any gzip member": b"stray",
}


@pytest.mark.parametrize("problem", CORRUPT_ARCHIVES)
def test_reader_reports_corruption_and_continues(problem):
    first, last = (
        gzip_member(make_resource_record(content)) for content in (b"first", b"last")
    )
    assert read_payloads_or_errors(first + CORRUPT_ARCHIVES[problem] + last) == [
        b"first",
        problem,
        b"last",
    ]


def test_truncated_member_is_detected_at_any_offset():
    first, second = (
        gzip_member(make_resource_record(content)) for content in (b"first", b"second")
    )
    for length in range(1, len(second)):
        payload, error = read_payloads_or_errors(first + second[:length])
        assert payload == b"first" and isinstance(error, str)


def test_reader_supports_folded_headers_hex_digests_and_multi_record_members():
    digest = hashlib.sha256(b"abc").hexdigest().encode()
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n\ttwo\r\n"
        b"WARC-Block-Digest: SHA-256:%s\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"
        % digest
    )
    records = list(read_records(io.BytesIO(gzip.compress(record * 2))))
    assert [(r.problem, r.payload, r.headers["note"]) for r in records] == [
        (None, b"abc", "one two")
    ] * 2


def test_reading_is_incremental():
    contents = [random.Random(size).randbytes(size) for size in range(0, 400_000, 9973)]
    stream = io.BytesIO(
        b"".join(gzip_member(make_resource_record(content)) for content in contents)
    )
    for content, record in zip(contents, read_records(stream), strict=True):
        assert (record.problem, record.payload) == (None, content)
        assert stream.tell() < record.offset + len(content) + 40_000


def test_archived_pages_query_matches_sql(spark, corpus_dir):
    records_df = queries.archived_pages(spark, corpus_dir)
    assert records_df.filter(
        "problem is not null or length(payload_digest) != 32"
    ).isEmpty()
    actual_df = records_df.drop("payload_digest", "problem")
    assert_matches_sql(actual_df, statements.ARCHIVED_PAGES_SQL, corpus_dir)
