"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RECORD_SCHEMA = """record_id long, uri string, record_type string, payload_bytes long,
    payload_digest string, refers_to long, payload binary"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def serialize_record(
    row: dict, occurrence: int, original: dict | None, date: str, content_type: str
) -> bytes:
    """Serialize `row` as one gzip member: a revisit of `original` if given, otherwise a response.

    All headers are derived from the arguments, so the output is deterministic. `occurrence` is the
    number of preceding identical rows, and gives duplicates distinct WARC ids.
    """
    payload = row["payload"]
    http_headers = {"Content-Type": content_type, "Content-Length": len(payload)}
    block = _head("HTTP/1.1 200 OK", http_headers) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_urn(row["key"], occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(row),
        "WARC-Payload-Digest": _sha1_digest(payload),
        "WARC-Block-Digest": _sha1_digest(block),
        "Source-ID": row["record_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_urn(original["key"], 0),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Source-ID": original["record_id"],
        }
    return zlib.compress(
        _head("WARC/1.1", fields) + block + b"\r\n\r\n", wbits=_GZIP_WBITS
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse a decompressed archive into `RECORD_SCHEMA` rows. Raise on a digest mismatch."""
    while stream.readline():
        fields = _parse_header_fields(
            iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        )
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(4) != b"\r\n\r\n"
            or _sha1_digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        http_headers, _, payload = block.partition(b"\r\n\r\n")
        source_ids = {
            name: int(value)
            for name, value in fields.items()
            if name.endswith("Source-ID")
        }
        yield {
            "record_id": source_ids.get("Source-ID"),
            "uri": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "payload_bytes": int(
                _parse_header_fields(http_headers.splitlines()[1:])["Content-Length"]
            ),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": source_ids.get("Refers-To-Source-ID"),
            "payload": payload if fields["WARC-Type"] == "response" else None,
        }


def _head(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _parse_header_fields(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _record_urn(key: str, occurrence: int) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{key} {occurrence}').urn}>"


def _target_uri(row: dict) -> str:
    return quote(row["uri"] or "about:blank", safe=string.punctuation)


def _sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
