"""Serialize and parse WARC records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

from riskloom.llm.warc.frames import DamagedArchive

# Non-standard headers that link a record, and the original it revisits, to their source rows.
PAGE_ID_HEADER = "Page-ID"
REFERS_TO_PAGE_ID_HEADER = "Refers-To-Page-ID"

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_HEADER_TERMINATOR = b"\r\n\r\n"
_REQUIRED_HEADERS = {
    "WARC-Type": re.compile(r"\S+"),
    "WARC-Record-ID": re.compile(r"<\S+>"),
    "WARC-Date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?"),
    "Content-Length": re.compile("[0-9]{1,18}"),
}
_TYPES_WITH_TARGET = (
    "response",
    "request",
    "resource",
    "revisit",
    "conversion",
    "continuation",
)
_DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")


class WarcRecord(NamedTuple):
    """A parsed record: its WARC and HTTP headers, both keyed by lowercase name, and the message body."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def encode_base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header section, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record from its headers and content block."""
    return b"".join(
        [
            serialize_headers(
                _SUPPORTED_VERSIONS[-1], {**headers, "Content-Length": len(block)}
            ),
            block,
            _HEADER_TERMINATOR,
        ]
    )


def parse_record(data: bytes) -> WarcRecord:
    """Parse a single WARC record. Raises ``DamagedArchive`` if its headers, length or digests are invalid."""
    raw_headers, _, body = data.partition(_HEADER_TERMINATOR)
    version, *lines = _unfold_header_lines(raw_headers)
    if version not in _SUPPORTED_VERSIONS:
        raise DamagedArchive("the record does not start with a known WARC version")
    if not all(":" in line for line in lines):
        raise DamagedArchive("a header line is not a field")
    headers = _parse_headers(lines)
    for name, pattern in _REQUIRED_HEADERS.items():
        if not pattern.fullmatch(headers.get(name.lower(), "")):
            raise DamagedArchive(f"{name} is missing or malformed")
    if headers["warc-type"] in _TYPES_WITH_TARGET and "warc-target-uri" not in headers:
        raise DamagedArchive("WARC-Target-URI is missing")
    length = int(headers["content-length"])
    if body[length:] != _HEADER_TERMINATOR:
        raise DamagedArchive("the record does not end where its Content-Length says")

    payload, http_headers = body[:length], {}
    _check_digest(headers, "WARC-Block-Digest", payload)
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(_HEADER_TERMINATOR)
        http_headers = _parse_headers(_unfold_header_lines(raw_http_headers)[1:])
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "WARC-Payload-Digest", payload)
    return WarcRecord(headers, http_headers, payload)


def _unfold_header_lines(raw_headers: bytes) -> list[str]:
    return re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )


def _parse_headers(lines: list[str]) -> dict[str, str]:
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name.lower(), "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            encode_base32(digest).lower().rstrip("="),
            digest.hex(),
        ):
            raise DamagedArchive(f"{name} does not match the content")
