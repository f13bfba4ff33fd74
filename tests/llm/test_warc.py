"""Test WARC writing and reading, using synthetic pages and deliberately corrupted archives."""

import base64
import hashlib
import io
import random

import pytest
import zstandard
from pyspark.errors import PythonException

from riskloom.llm.warc import read_archives, write_archives
from riskloom.llm.warc.frames import compress_records, build_skippable_frame
from riskloom.llm.warc.reading import iter_archive_rows
from riskloom.llm.warc.records import serialize_record
from riskloom.llm.warc.writing import PLACEHOLDER_URL
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import column, collect_rows
from tests.faults import fail_first_task_attempts
from tests.llm.builders import EDGE_CASE_TEXTS, prose, with_conflicting_columns

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
DICTIONARY_MAGIC = 0x184D2A5D
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-03-07T00:00:00Z",
    "WARC-Target-URI": "http://example.com/",
}
WARC_RECORD = serialize_record(WARC_HEADERS, b"hello")


def make_pages_df(spark, *rows: tuple):
    return create_small_dataframe(
        spark, [dict(zip(PAGES_SCHEMA, row)) for row in rows], PAGES_SCHEMA
    )


def parse_payloads_or_errors(*frames: bytes) -> list:
    return [
        row.get("error") or row["payload"]
        for row in iter_archive_rows(io.BytesIO(b"".join(frames)))
    ]


def test_edge_case_and_large_pages_round_trip_and_decode_with_standard_zstd(
    spark, tmp_path
):
    noise = base64.b64encode(random.Random(1).randbytes(5_000_000)).decode()
    bodies = [
        *map(prose, range(300)),
        *EDGE_CASE_TEXTS[1:],
        "a\r\n\r\nWARC/1.1\r\n",
        noise,
        "after",
    ]
    pages_df = make_pages_df(
        spark, *[(n, f"http://example.com/{n}", body) for n, body in enumerate(bodies)]
    )
    write_archives(
        with_conflicting_columns(pages_df, "payload").coalesce(1), f"{tmp_path}/out"
    )

    records = collect_rows(read_archives(spark, f"{tmp_path}/out"), "page_id")
    assert [record["payload"].decode() for record in records] == bodies
    for record in records:
        assert (
            base64.b32decode(record["payload_digest"])
            == hashlib.sha1(record["payload"]).digest()
        )
    assert (
        collect_rows(
            read_archives(spark, f"{tmp_path}/out", max_whole_bytes=0), "page_id"
        )
        == records
    )

    [data] = [path.read_bytes() for path in tmp_path.glob("out/*.warc.zst")]
    assert int.from_bytes(data[:4], "little") == DICTIONARY_MAGIC
    dictionary = zstandard.decompress(data[8 : 8 + int.from_bytes(data[4:8], "little")])
    decoder = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    assert decoder.stream_reader(data, read_across_frames=True).read().count(
        b"WARC-Type: response"
    ) == len(bodies)
    assert decoder.decompress(data[records[-1]["offset"] :]).endswith(b"after\r\n\r\n")


@pytest.mark.parametrize(("min_revisit_bytes", "empty_refers_to"), [(0, 4), (1, None)])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, min_revisit_bytes, empty_refers_to
):
    rows = [
        (None, "a", "é"),
        (1, "b\r\nX: y", "é"),
        (3, None, None),
        (4, "", ""),
        *[(9, "c", "é")] * 2,
    ]
    write_archives(make_pages_df(spark, *rows), f"{tmp_path}/out", min_revisit_bytes)
    records = collect_rows(read_archives(spark, f"{tmp_path}/out"), "page_id")

    assert [record["refers_to"] for record in records] == [
        9,
        9,
        empty_refers_to,
        None,
        None,
        None,
    ]
    assert [record["payload_bytes"] for record in records] == [2, 2, 0, 0, 2, 2]
    assert [record["url"] for record in records[1:4]] == [
        "b%0D%0AX:%20y",
        PLACEHOLDER_URL,
        PLACEHOLDER_URL,
    ]
    assert (records[0]["record_type"], records[0]["payload"]) == ("revisit", None)
    assert dict(records[0]["fields"])["warc-refers-to"] == records[-1]["record_id"]


def test_rolled_over_archives_are_independently_readable(spark, tmp_path):
    noise = base64.b64encode(random.Random(1).randbytes(5_000_000)).decode()
    pages_df = make_pages_df(
        spark,
        *[
            (n, None, body)
            for n, body in enumerate([*map(prose, range(300)), noise, "after"])
        ],
    )
    write_archives(pages_df.coalesce(1), f"{tmp_path}/out", archive_bytes=1)
    counts = [
        read_archives(spark, str(path)).count()
        for path in sorted(tmp_path.glob("out/*.warc.zst"))
    ]
    assert counts == [301, 1]


def test_task_retries_write_each_record_exactly_once(spark, tmp_path):
    pages_df = fail_first_task_attempts(
        make_pages_df(spark, *[(n, None, str(n)) for n in range(40)]), tmp_path
    )
    write_archives(pages_df, f"{tmp_path}/out")
    assert column(read_archives(spark, f"{tmp_path}/out"), "page_id") == list(range(40))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark), f"{tmp_path}/out")
    assert read_archives(spark, f"{tmp_path}/out").collect() == []


def test_reads_frames_from_third_party_writers():
    records = [serialize_record(WARC_HEADERS, prose(n).encode()) for n in range(200)]
    dictionary = zstandard.train_dictionary(4096, records)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    folded_header_record = WARC_RECORD.replace(
        b"WARC-Type: resource", b"warc-type:\r\n resource"
    )
    frames = [
        compressor.compress(record)
        for record in (
            folded_header_record,
            serialize_record(WARC_HEADERS, b"a" * 500_000),
        )
    ]
    raw_dictionary_frame = build_skippable_frame(
        dictionary.as_bytes(), DICTIONARY_MAGIC
    )
    assert parse_payloads_or_errors(
        raw_dictionary_frame, frames[0], build_skippable_frame(b"note"), frames[1]
    ) == [b"hello", b"a" * 500_000]
    assert "ictionary" in parse_payloads_or_errors(frames[0])[0]


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (WARC_RECORD.replace(b"WARC/1.1", b"WARC/9"), "version"),
        (WARC_RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length says"),
        (WARC_RECORD.replace(b"Length: 5", b"Length: 500"), "Content-Length says"),
        (WARC_RECORD.replace(b"Length: 5", b"Length: -5"), "Content-Length is missing"),
        (WARC_RECORD * 2, "Content-Length says"),
        (WARC_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "not a field"),
        (serialize_record(WARC_HEADERS | {"WARC-Date": "today"}, b""), "WARC-Date"),
        (
            serialize_record(WARC_HEADERS | {"WARC-Target-URI": None}, b""),
            "WARC-Target-URI",
        ),
        (
            serialize_record(
                WARC_HEADERS | {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b""
            ),
            "does not match",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_malformed_record_and_continues_reading(record, complaint):
    before, error, after = parse_payloads_or_errors(
        *compress_records([WARC_RECORD, record, WARC_RECORD], level=3)[1]
    )
    assert complaint in error
    assert before == after == b"hello"


def test_reports_byte_corruption_and_truncation_without_raising():
    _, [frame] = compress_records([WARC_RECORD], level=3)
    for offset in range(len(frame)):
        corrupt_frame = (
            frame[:offset] + bytes([frame[offset] ^ 0xFF]) + frame[offset + 1 :]
        )
        assert isinstance(parse_payloads_or_errors(corrupt_frame)[0], str)
        assert (
            parse_payloads_or_errors(frame, frame[:offset])[1:]
            == ["the archive ends within a frame; the rest cannot be read"][:offset]
        )


@pytest.mark.parametrize("states_length", [True, False])
def test_reports_oversized_record_and_continues_reading(spark, tmp_path, states_length):
    compress = zstandard.ZstdCompressor(write_content_size=states_length).compress
    (tmp_path / "huge.warc.zst").write_bytes(
        compress(serialize_record(WARC_HEADERS, bytes(5_000_000)))
        + compress(WARC_RECORD)
    )
    rows = collect_rows(
        read_archives(
            spark, str(tmp_path), keep_damaged=True, max_record_bytes=len(WARC_RECORD)
        ),
        "offset",
    )
    assert [row["error"] or row["payload"] for row in rows] == [
        f"the frame's content exceeds {len(WARC_RECORD)} bytes",
        b"hello",
    ]


def test_corrupt_archive_fails_job_unless_keep_damaged_is_set(spark, tmp_path):
    _, [frame] = compress_records([WARC_RECORD], level=3)
    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:-9])
    with pytest.raises(PythonException, match=f"cut.warc.zst at byte {len(frame)}"):
        read_archives(spark, str(tmp_path)).collect()
    rows = collect_rows(
        read_archives(spark, str(tmp_path), keep_damaged=True), "offset"
    )
    assert [(row["payload"], row["error"] is None) for row in rows] == [
        (b"hello", True),
        (None, False),
    ]
