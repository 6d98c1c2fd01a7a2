"""Serialization and parsing of WARC 1.1 records (ISO 28500) and their HTTP responses."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

MAGIC = b"WARC/"
LINE_END = b"\r\n"
BLANK_LINE = LINE_END * 2
HTTP_RESPONSE = "application/http;msgtype=response"
COMPRESSION_LEVEL = 3

_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")


class Record(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, content block and any parse error."""

    fields: dict[str, str]
    block: bytes | None
    problem: str | None = None


def record_id(name: str) -> str:
    """Derive a deterministic record id from ``name``, stable across tasks and retries."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response, or only its header if ``payload`` is None."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    header += b"Transfer-Encoding: chunked" + BLANK_LINE
    if payload is None:
        return header
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_payload(block: bytes, content_type: str | None) -> bytes | None:
    """Return the dechunked HTTP body, or None if malformed. Non-HTTP blocks pass through as is."""
    if not (content_type or "").lower().startswith("application/http"):
        return block
    header_end = _HTTP_HEAD_END.search(block)
    if not header_end:
        return None
    pos, chunks = header_end.end(), []
    if not _CHUNKED.search(block, 0, header_end.start()):
        return block[pos:]
    while size_line := _CHUNK_SIZE.match(block, pos):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        if size > len(block) or not (
            chunk_end := _CHUNK_END.match(block, start + size)
        ):
            break
        chunks.append(block[start : start + size])
        pos = chunk_end.end()
    return None


def write_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting null fields and escaping control characters."""
    lines = [
        f"{name}: {_CONTROL_CHARACTER.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    header = MAGIC + "\r\n".join(["1.1", *lines]).encode()
    return zlib.compress(
        header + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, wbits=31
    )


def write_segments(
    fields: Mapping[str, object], block: bytes, max_bytes: int
) -> Iterator[bytes]:
    """Yield a record, followed by continuation records if its block exceeds ``max_bytes``."""
    if len(block) <= max_bytes:
        yield write_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield write_record({**fields, "WARC-Segment-Number": 1}, block[:max_bytes])
    for number, start in enumerate(range(max_bytes, len(block), max_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}#{number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + max_bytes >= len(block) else None
            ),
        }
        yield write_record(continuation, block[start : start + max_bytes])


def read_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from a file's stream of byte chunks, buffering one record at a time."""
    buffer, fields, length = bytearray(), None, 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is None:
                start = buffer.find(MAGIC)
                end = buffer.find(BLANK_LINE, start) if start >= 0 else -1
                if end < 0:
                    break
                fields = _read_fields(buffer[start:end])
                del buffer[: end + len(BLANK_LINE)]
                raw_length = fields.get("content-length", "")
                length = (
                    int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else -1
                )
            if length >= 0 and len(buffer) < length + len(BLANK_LINE):
                break
            if length >= 0 and buffer.startswith(BLANK_LINE, length):
                yield Record(fields, bytes(buffer[:length]))
                del buffer[: length + len(BLANK_LINE)]
            else:
                yield Record(fields, None, "wrong content length")
            fields = None
    if fields is not None or MAGIC in buffer:
        yield Record(fields or {}, None, "cut off")


def _read_fields(header: bytearray) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}
