"""Read WARC archives into a DataFrame of records."""

import io
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.texts import limit_arrow_batch_size
from riskloom.llm.warc.frames import MAX_FRAME_BYTES, DamagedArchive, FrameReader
from riskloom.llm.warc.records import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    WarcRecord,
    parse_record,
)
from riskloom.llm.warc.writing import EXTENSION

RECORDS_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, url string, page_id bigint, "
    "refers_to bigint, payload_digest string, payload_bytes bigint, payload binary, fields map<string, string>, "
    "error string"
)
MAX_RECORD_BYTES = 2**26

_BATCH_BYTES = 2**22
_BYTES_PER_ROW = 2**10


def read_archives(
    spark: SparkSession,
    path: str,
    keep_damaged: bool = False,
    max_whole_bytes: int = MAX_RECORD_BYTES,
    max_record_bytes: int = MAX_FRAME_BYTES,
) -> DataFrame:
    """Read the archives at ``path`` in parallel, frame by frame, into one ``RECORDS_SCHEMA`` row per record.

    ``payload_digest`` (without the algorithm prefix) and ``payload_bytes`` describe the full payload even for revisit
    records, whose ``payload`` is null. ``page_id`` and ``refers_to`` are null for archives written by other tools.
    Empty files and directories produce no rows, and duplicate records are preserved.

    Corrupt data fails the job unless ``keep_damaged`` is set, in which case it produces a row with only ``archive``,
    ``offset`` and ``error``. Reading then resumes at the next frame, or stops for that archive if the frame cannot be
    located. Records that decompress to more than ``max_record_bytes`` (by default, Spark's limit) count as corrupt.

    Spark loads archives of up to ``max_whole_bytes`` fully into memory. Larger ones are streamed through Arrow's
    filesystem API, so task memory does not depend on their size.
    """
    limit_arrow_batch_size(spark)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(path)
    )
    small_archives = archives.where(F.col("length") <= max_whole_bytes).select(
        "path", "content"
    )
    large_archives = archives.where(F.col("length") > max_whole_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))
    decode = partial(
        _read_record_batches,
        schema=schema,
        keep_damaged=keep_damaged,
        max_record_bytes=max_record_bytes,
    )
    return small_archives.union(large_archives).mapInArrow(decode, RECORDS_SCHEMA)


def _read_record_batches(
    archives: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    keep_damaged: bool,
    max_record_bytes: int,
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in archives:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open_archive(path)
            ) as stream:
                for row in iter_archive_rows(stream, max_record_bytes):
                    if "error" in row and not keep_damaged:
                        raise DamagedArchive(
                            f"{path} at byte {row['offset']}: {row['error']}"
                        )
                    rows.append({"archive": path, **row})
                    n_bytes += len(row.get("payload") or b"") + _BYTES_PER_ROW
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _open_archive(uri: str) -> BinaryIO:
    filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), _BATCH_BYTES
    )


def iter_archive_rows(
    stream: BinaryIO, max_record_bytes: int = MAX_FRAME_BYTES
) -> Iterator[dict]:
    """Yield one row per frame of an archive, with its ``offset`` and either the record's columns or an ``error``."""
    reader = FrameReader(stream, max_record_bytes)
    try:
        for frame in reader:
            try:
                yield {
                    "offset": reader.offset,
                    **_record_to_row(parse_record(reader.decode(frame))),
                }
            except DamagedArchive as error:
                yield {"offset": reader.offset, "error": str(error)}
    except DamagedArchive as error:
        yield {"offset": reader.offset, "error": f"{error}; the rest cannot be read"}


def _record_to_row(record: WarcRecord) -> dict:
    headers = record.fields
    is_revisit = headers["warc-type"] == "revisit"
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int64(headers.get(PAGE_ID_HEADER.lower())),
        "refers_to": _parse_int64(headers.get(REFERS_TO_PAGE_ID_HEADER.lower())),
        "payload_digest": headers.get("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload_bytes": (
            _parse_int64(record.http_fields.get("content-length"))
            if is_revisit
            else len(record.payload)
        ),
        "payload": None if is_revisit else record.payload,
        "fields": headers,
    }


def _parse_int64(value: str | None) -> int | None:
    return (
        int(value)
        if re.fullmatch("-?[0-9]{1,19}", value or "") and -(2**63) <= int(value) < 2**63
        else None
    )
