"""Test payload resolution for WARC revisit records. All pages are synthetic."""

from riskloom.llm.warc import read_archives, with_revisited_payloads, write_archives
from tests.builders import collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_warc import make_pages_df


def round_trip_archives(spark, base_dir, *rows: tuple):
    write_archives(make_pages_df(spark, *rows), f"{base_dir}/out")
    return read_archives(spark, f"{base_dir}/out")


def test_resolves_all_payloads_with_skewed_duplicates(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[prose(1, 20_000)] * 15,
        *map(prose, range(12)),
    ]
    rows = [(n, f"http://example.com/{n}", body) for n, body in enumerate(bodies)]
    rows += [(None, None, "twice"), *[(99, None, "twice")] * 2]
    records_df = with_conflicting_columns(
        round_trip_archives(spark, tmp_path, *rows), "original", "copy"
    )

    resolved_df = with_revisited_payloads(records_df)
    results = collect_rows(resolved_df, "page_id")
    assert resolved_df.columns == records_df.columns
    assert [row["payload"].decode() for row in results] == [
        "twice",
        *(body or "" for body in bodies),
        "twice",
        "twice",
    ]
    assert all(map(keeps_clashing_columns, results))


def test_revisit_payload_is_null_when_original_is_missing(spark, tmp_path):
    records_df = round_trip_archives(
        spark, tmp_path, (1, "a", "same"), (2, "b", "same"), (3, "c", "other")
    )
    results = collect_rows(
        with_revisited_payloads(records_df.filter("page_id != 2")), "page_id"
    )
    assert [row["payload"] for row in results] == [None, b"other"]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert with_revisited_payloads(round_trip_archives(spark, tmp_path)).collect() == []
