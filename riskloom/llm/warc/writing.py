"""Write a DataFrame of pages to WARC archives, deduplicating identical payloads."""

import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import salt
from riskloom.llm.texts import as_text, null_to_empty, limit_arrow_batch_size
from riskloom.llm.warc.frames import compress_records, build_skippable_frame
from riskloom.llm.warc.records import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    encode_base32,
    serialize_headers,
    serialize_record,
)
from riskloom.sources import files
from riskloom.sources.workspace import materialize

EXTENSION = ".warc.zst"
PLACEHOLDER_URL = "about:blank"
ARCHIVE_BYTES = 2**25

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_BYTES = 2**22
_ROW_BATCH_SIZE = 256
_RENAMING_THREADS = 16


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory, in archives of ``archive_bytes``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest (id, url) is written
    as a response and the rest as revisits. Null html becomes an empty payload, long html is not truncated, a null url
    becomes ``PLACEHOLDER_URL`` and null ids sort first. Duplicate rows produce duplicate records. Extra columns are
    ignored, and empty input produces no records.

    Files go through Spark's commit protocol, so failed or retried tasks leave no partial or duplicate archives.
    """
    limit_arrow_batch_size(pages.sparkSession)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunks_per_archive = math.ceil(archive_bytes / _CHUNK_BYTES)
    to_chunks = partial(
        _iter_archive_chunks, date=date, level=level, per_archive=chunks_per_archive
    )
    chunks = _with_originals(pages, min_revisit_bytes).mapInArrow(
        to_chunks, "chunk binary"
    )
    writer = chunks.select(F.col("chunk").cast("string")).write.option(
        "maxRecordsPerFile", chunks_per_archive
    )
    writer.text(output_dir, compression="none")

    def rename_part_file(part_path: str) -> None:
        files.rename(
            pages.sparkSession, part_path, part_path.removesuffix(".txt") + EXTENSION
        )

    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(
            pool.map(
                rename_part_file,
                files.glob_paths(pages.sparkSession, f"{output_dir}/part-*.txt"),
            )
        )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page``, its ``payload`` and, for revisits, the ``original`` page. Digests are salted to avoid skew."""
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.struct(
            F.col("page_id").cast("bigint").alias("page_id"),
            as_text("url").alias("url"),
        ).alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
        salt(pages.sparkSession, "page_id", "url").alias("salt"),
    )
    digest_window = Window.partitionBy("digest")
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest", "salt")
        .agg(F.max("page").alias("last"), F.count("*").alias("n"))
        .withColumns(
            {
                "original": F.max("last").over(digest_window),
                "n": F.sum("n").over(digest_window),
            }
        )
        .filter(F.col("n") > 1)
        .select("digest", "salt", "original")
    )
    # Materialize the lookup so Spark knows its size: pages are shuffled only if it is too large to broadcast.
    joined = hashed_pages.join(
        materialize(originals, "originals"), ["digest", "salt"], "left"
    )
    return joined.select(
        "page", "payload", F.nullif("original", "page").alias("original")
    )


def _iter_archive_chunks(
    batches: Iterator[pa.RecordBatch], date: str, level: int, per_archive: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's archives in chunks of a few megabytes. Each archive's first chunk starts with the dictionary.

    Spark's text sink writes each value's bytes unchanged and appends a newline. Every chunk therefore ends with a
    skippable frame header, making that newline the content of a frame that any conforming reader ignores.
    """

    def iter_records() -> Iterator[bytes]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                yield from (
                    _build_record(date, **row)
                    for row in batch.slice(start, _ROW_BATCH_SIZE).to_pylist()
                )

    dictionary_frame, frames = compress_records(iter_records(), level)
    for chunk_index, first_frame in enumerate(frames):
        chunk = bytearray(
            first_frame if chunk_index % per_archive else dictionary_frame + first_frame
        )
        while len(chunk) < _CHUNK_BYTES and (frame := next(frames, None)):
            chunk += frame
        yield pa.record_batch(
            {"chunk": [bytes(chunk) + build_skippable_frame(b"\n")[:-1]]}
        )


def _build_record(
    date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    digest = f"sha1:{encode_base32(hashlib.sha1(payload).digest())}"

    def build_record_id(target_page: dict) -> str:
        name = f"{target_page['page_id']} {target_page['url']} {date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID_HEADER: page["page_id"],
    }
    raw_http_headers = serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return serialize_record(headers, raw_http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID_HEADER: original["page_id"],
    }
    return serialize_record(headers | revisit_headers, raw_http_headers)


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in the URL to prevent header injection."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else PLACEHOLDER_URL
    )
