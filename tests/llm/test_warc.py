"""Tests for WARC write/read round trips and the handling of corrupted archives."""

import gzip
import hashlib
import zlib
from collections import Counter

import pytest

from holdfast.errors import ConfigurationError
from holdfast.llm import jobs, warc_format, warc_reader, warc_writer
from holdfast.llm.warc_writer import ArchiveConfig
from holdfast.operators.reshape import create_local_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text, load_sample_rows, with_conflicting_columns
from tests.samples import write_tables

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS + b"5;note=1\r\nHello\r\nB\r\n, archive!\n\r\n0\r\nTrailer: x\r\n\r\n"
)
WARC_LIKE_CONTENT = "\r\n\r\nWARC/1.1\r\nWARC-Type: request\r\nContent-Length: 0\r\n\r\n\r\n\r\n0\r\n\r\n\0é"


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


def make_warc_record(block, length=None, **fields):
    header_lines = [
        f"WARC-{name.replace('_', '-')}: {value}" for name, value in fields.items()
    ]
    header_lines += [
        "Content-Type: application/http",
        f"Content-Length: {length or len(block)}",
    ]
    return (
        "\r\n".join(["WARC/1.0", *header_lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


def make_segments(record_id, block=CHUNKED_RESPONSE, total=None):
    """Split a block into three WARC segments, with the second starting inside a chunk-size line."""
    offset = len(HTTP_HEADERS) + 1
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        make_warc_record(
            block[:offset], Type="response", Record_ID=record_id, Segment_Number=1
        ),
        make_warc_record(block[offset:-9], **continuation_fields, Segment_Number=2),
        make_warc_record(
            block[-9:],
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total or len(block),
        ),
    ]


def test_pages_round_trip_and_duplicate_payloads_become_revisit_records(
    spark, tmp_path
):
    long_page = generate_text(60_000, 1)
    edge_cases = [
        None,
        "",
        "é" * 49 + "x",
        "é" * 50,
        WARC_LIKE_CONTENT * 3,
        long_page,
    ] * 2
    rows = [
        {"page_id": -n, "url": "http://a\r\nb", "html": html}
        for n, html in enumerate(edge_cases, 1)
    ]
    rows += load_sample_rows("pages")
    payloads = {row["page_id"]: (row["html"] or "").encode() for row in rows}

    expected = []
    for page_id, payload in payloads.items():
        original_id = min(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id < page_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_ref,
                None,
            )
        )
    result_df = jobs.archive_pages(spark, write_tables(tmp_path, pages=rows))
    assert_rows_equal(result_df.drop("n_segments"), expected)
    assert result_df.filter("n_segments > 10").count() == 1


def test_writes_one_gzip_member_per_record_including_duplicate_rows(spark, tmp_path):
    html = WARC_LIKE_CONTENT * 9
    output_dir = str(tmp_path / "crawl")
    rows = [
        (1, None, html),
        (1, None, html),
        (None, "http://a", html),
        *[(2, "u", "tiny")] * 2,
    ]
    warc_writer.write_archives(
        make_pages_df(spark, rows), output_dir, ArchiveConfig(64, chunk_bytes=7)
    )

    records_df = warc_reader.read_archives(spark, output_dir).select(
        "record_type", "url", "payload"
    )
    assert Counter(map(tuple, records_df.collect())) == {
        ("response", "about:blank", html.encode()): 1,
        ("revisit", "about:blank", None): 1,
        ("revisit", "http://a", None): 1,
        ("response", "u", b"tiny"): 2,
    }
    remaining_bytes = b"".join(
        file.read_bytes() for file in (tmp_path / "crawl").glob("*.warc.gz")
    )
    while remaining_bytes:
        decompressor = zlib.decompressobj(31)
        [record] = warc_format.read_records([decompressor.decompress(remaining_bytes)])
        assert decompressor.eof and record.problem is None
        remaining_bytes = decompressor.unused_data
    with pytest.raises(ConfigurationError, match="exists"):
        warc_writer.write_archives(make_pages_df(spark, rows), output_dir)


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    complete = make_segments("whole")
    incomplete = make_segments("gap")
    conflicting = make_segments("clash")
    records_a = [
        complete[2],
        incomplete[0],
        *conflicting,
        make_segments("clash", CHUNKED_RESPONSE.replace(b"Hello", b"Jello"))[1],
    ]
    records_a += [
        *make_segments("short", total=999),
        *make_segments("framing", CHUNKED_RESPONSE.replace(b"B\r", b"F\r")),
    ]
    records_b = [
        complete[1],
        complete[0],
        incomplete[2],
        complete[1],
        *make_segments("endless")[:2],
    ]
    records_c = [
        make_warc_record(CHUNKED_RESPONSE, 9, Record_ID="length"),
        make_warc_record(CHUNKED_RESPONSE, Record_ID="plain"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records_a)))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    (tmp_path / "c.warc").write_bytes(
        b"".join(records_c) + make_warc_record(CHUNKED_RESPONSE, Record_ID="cut")[:-20]
    )

    records_df = warc_reader.read_archives(spark, str(tmp_path))
    assert_rows_equal(
        records_df.select("record_id", "payload", "problem"),
        [
            ("whole", b"Hello, archive!\n", None),
            ("plain", b"Hello, archive!\n", None),
            ("gap", None, "missing segments"),
            ("endless", None, "missing segments"),
            ("clash", None, "conflicting segments"),
            ("short", None, "wrong total length"),
            ("framing", None, "broken HTTP framing"),
            ("length", None, "wrong content length"),
            ("cut", None, "cut off"),
        ],
    )


def test_records_are_parsed_across_read_boundaries():
    warc_bytes = make_warc_record(WARC_LIKE_CONTENT.encode(), Type="resource") * 2
    records = warc_format.read_records(
        warc_bytes[i : i + 1] for i in range(len(warc_bytes))
    )
    assert [record.block for record in records] == [WARC_LIKE_CONTENT.encode()] * 2


def test_non_chunked_bodies_are_returned_unchanged():
    assert (
        warc_format.extract_payload(b"HTTP/1.0 200 OK\n\n3\r\n", "application/http")
        == b"3\r\n"
    )
    assert (
        warc_format.extract_payload(CHUNKED_RESPONSE, "text/plain") == CHUNKED_RESPONSE
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert jobs.archive_pages(spark, write_tables(tmp_path, pages=[])).isEmpty()
