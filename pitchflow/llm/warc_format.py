"""Streaming reader and writer for WARC 1.1 records (ISO 28500) that process payloads in chunks."""

import hashlib
import re
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Maps chunk columns to their WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
}

_BRACKETED_FIELDS = ("record_id", "refers_to")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_CRLF = b"\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_LINE_BYTES = 1 << 24


class WarcError(ValueError):
    """Raised when an archive is corrupt or chunks do not form a complete record."""


def write_records(
    chunks: Iterable[dict], target: BinaryIO, compression_level: int
) -> int:
    """Write ordered chunks as one gzip member per record and return the number of records."""
    n_records, expected_key = 0, None
    for chunk in chunks:
        if (chunk["record_id"], chunk["chunk_no"]) != (
            expected_key or (chunk["record_id"], 0)
        ):
            raise WarcError(
                f"chunk {chunk['chunk_no']} of {chunk['record_id']} is out of order"
            )
        if expected_key is None:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            remaining_bytes = (
                0 if chunk["record_type"] == REVISIT else chunk["payload_bytes"]
            )
            target.write(
                compressor.compress(_build_record_headers(chunk, remaining_bytes))
            )
        target.write(compressor.compress(chunk["data"]))
        remaining_bytes -= len(chunk["data"])
        expected_key = (chunk["record_id"], chunk["chunk_no"] + 1)
        if chunk["is_last"]:
            if remaining_bytes:
                raise WarcError(
                    f"the chunks of {chunk['record_id']} do not have its length"
                )
            target.write(compressor.compress(2 * _CRLF) + compressor.flush())
            n_records, expected_key = n_records + 1, None
    if expected_key:
        raise WarcError(f"the last chunk of {expected_key[0]} is missing")
    return n_records


def read_records(source: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of each record in an uncompressed stream. A record with no payload yields one empty chunk."""
    while version := source.readline(_MAX_LINE_BYTES):
        if version.isspace():
            continue
        warc_headers, _ = _read_fields(source)
        if (
            not version.startswith(b"WARC/")
            or not warc_headers.get("content-length", "").isdecimal()
        ):
            raise WarcError(f"no record begins at {version[:40]!r}")
        remaining_bytes = int(warc_headers["content-length"])
        http_headers = {}
        if is_http := warc_headers.get("content-type", "").startswith(
            "application/http"
        ):
            http_headers, header_size = _read_fields(source, remaining_bytes)
            remaining_bytes -= header_size
        record = {
            column: warc_headers.get(name.lower()) for column, name in FIELDS.items()
        }
        record |= {
            column: record[column].strip("<>")
            for column in _BRACKETED_FIELDS
            if record[column]
        }
        record["content_type"] = (http_headers if is_http else warc_headers).get(
            "content-type"
        )
        record["payload_digest"] = _parse_sha1_digest(
            warc_headers.get("warc-payload-digest", "")
        )
        record["payload_bytes"] = remaining_bytes
        if record["record_type"] == REVISIT:
            content_length = http_headers.get("content-length", "")
            record["payload_bytes"] = (
                int(content_length) if content_length.isdecimal() else None
            )

        digest = hashlib.sha1()
        for chunk_no in range(max(1, -(-remaining_bytes // chunk_bytes))):
            data = source.read(min(remaining_bytes, chunk_bytes))
            if len(data) < min(remaining_bytes, chunk_bytes):
                raise WarcError(f"{record['record_id']} is cut off")
            remaining_bytes -= len(data)
            digest.update(data)
            yield record | {
                "chunk_no": chunk_no,
                "is_last": not remaining_bytes,
                "data": data,
                "digest": digest.hexdigest(),
            }


def _build_record_headers(record: dict, stored_bytes: int) -> bytes:
    """Serialise the WARC header, followed by the HTTP header for response and revisit records."""
    fields = {name: record[column] for column, name in FIELDS.items()}
    fields |= {
        FIELDS[column]: f"<{record[column]}>"
        for column in _BRACKETED_FIELDS
        if record[column]
    }
    if record["payload_digest"]:
        fields["WARC-Payload-Digest"] = (
            "sha1:" + b32encode(bytes.fromhex(record["payload_digest"])).decode()
        )
    if record["record_type"] == REVISIT:
        fields["WARC-Profile"] = _REVISIT_PROFILE
    content_fields = {
        "Content-Type": record["content_type"],
        "Content-Length": record["payload_bytes"],
    }
    http_header = b""
    if record["record_type"] in (RESPONSE, REVISIT):
        http_header = _format_header("HTTP/1.1 200 OK", content_fields)
        content_fields = {
            "Content-Type": _HTTP_RESPONSE,
            "Content-Length": len(http_header) + stored_bytes,
        }
    return _format_header("WARC/1.1", fields | content_fields) + http_header


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(
        line if line.isprintable() else _escape_controls(line) for line in lines
    ).encode()


def _escape_controls(line: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)


def _read_fields(
    source: BinaryIO, max_bytes: int = _MAX_LINE_BYTES
) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line or `max_bytes`. Return the fields by lower-case name and the byte count."""
    fields, name, bytes_read = {}, None, 0
    while line := source.readline(min(max_bytes - bytes_read, _MAX_LINE_BYTES)):
        bytes_read += len(line)
        if line in (_CRLF, b"\n"):
            break
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            key, _, value = line.partition(b":")
            name = key.lower().decode(errors="replace")
            fields[name] = value.strip().decode(errors="replace")
    return fields, bytes_read


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    """Convert a labelled base32 or base16 SHA-1 digest to lower-case hex. Return None for any other input."""
    if match := re.fullmatch(
        r"sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", labelled_digest.lower()
    ):
        return match[2] or b32decode(match[1], casefold=True).hex()
    return None
