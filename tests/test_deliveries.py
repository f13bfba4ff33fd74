"""Tests for the CSV ingestion jobs: line numbering, archiving, validation, merging, cleaning and publishing."""

import gzip
import json
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from riskloom.jobs import intake
from riskloom.jobs.publishing import publish_deliveries
from riskloom.operators.csv_lines import (
    HEADER,
    validate_records,
    find_header_mismatches,
)
from riskloom.operators.messages import SENDER_DEFAULTS
from riskloom.schemas import DELIVERY_LINES_SCHEMA, SCREENINGS_SCHEMA
from riskloom.sources.dataset import read_table
from riskloom.sources.deliveries import read_csv_lines, read_deliveries
from riskloom.sources.tables import BatchTable
from riskloom.sources.workspace import create_small_dataframe
from riskloom.streaming.deliveries import start_archiving
from riskloom.streaming.runner import AVAILABLE_NOW
from tests.builders import (
    DEFAULT_SCREENING_FIELDS,
    column,
    list_parquet_files,
    make_csv_line,
    collect_rows,
    make_screening,
    write_delivery_csv,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_line_numbers_are_preserved_across_file_splits(spark, inbox, configure):
    lines_by_file = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(900)],
        "b c.csv": ["x", "y"],
        "d.csv.gz": ["z"],
    }
    (inbox / "a.csv").write_text(
        "".join(f"{line}\n" for line in lines_by_file["a.csv"])
    )
    (inbox / "b c.csv").write_bytes(b"x\r\ny")
    (inbox / "d.csv.gz").write_bytes(gzip.compress(b"z\n"))
    configure("spark.sql.files.maxPartitionBytes", "1000")

    lines_df = read_csv_lines(spark, str(inbox))
    assert column(lines_df, "line_id") == list(range(1, 904))
    expected = [
        pair
        for file_lines in lines_by_file.values()
        for pair in enumerate(file_lines, start=1)
    ]
    assert (
        lines_df.orderBy("line_id").select("line_no", "line_text").collect() == expected
    )


def test_archive_ingests_each_file_once_with_increasing_ids(
    spark, inbox, checkpoint, tmp_path
):
    archive = BatchTable(f"{tmp_path}/lines.parquet", DELIVERY_LINES_SCHEMA)
    for file_name, patient_id in (("z.csv", 1), ("a.csv", 2)):
        write_delivery_csv(inbox / file_name, make_csv_line(patient_id))
        start_archiving(
            spark, str(inbox), archive, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    lines_df = (
        read_deliveries(spark, archive.path)
        .orderBy("line_id")
        .select("line_no", "line_text")
    )
    assert lines_df.collect() == [
        (1, HEADER),
        (2, make_csv_line(1)),
        (1, HEADER),
        (2, make_csv_line(2)),
    ]


def test_rejected_lines_and_header_mismatches_are_reported(
    spark, inbox, tmp_path, caplog
):
    # These lines are deliberately malformed.
    errors_by_line = {
        "": "blank",
        "1,2": "field_count",
        make_csv_line(3, age="61y"): "bad_number",
        HEADER: "bad_number",
    }
    write_delivery_csv(
        inbox / "a.csv", make_csv_line(1, remark='"a ""b"", c"'), *errors_by_line
    )
    (inbox / "b.csv").write_text("id,sex\n")

    valid_df, quarantine_df = intake.validate_deliveries(
        spark, str(inbox), f"{tmp_path}/out"
    )
    assert valid_df.select("patient_id", "remark").collect() == [(1, 'a "b", c')]
    rejected_rows = sorted(
        quarantine_df.filter(F.col("file_name").endswith("/a.csv"))
        .drop("line_id", "file_name")
        .collect()
    )
    assert rejected_rows == [
        (line_no, *line_error)
        for line_no, line_error in enumerate(errors_by_line.items(), start=3)
    ]
    assert column(
        spark.read.parquet(f"{tmp_path}/out/header_mismatches"), "header"
    ) == ["id,sex"]
    assert "1 files do not have the declared header" in caplog.text


def test_missing_or_null_header_is_a_mismatch(spark, awkward_dir):
    mismatches_df = find_header_mismatches(
        read_table(spark, awkward_dir, "screening_lines")
    )
    expected = {
        "_hidden.csv": "1,m,3,0,0,4,5,s,0,",
        "a folder/é:*.csv": None,
        "whole.csv": None,
    }
    assert dict(mismatches_df.collect()) == expected


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    def make_delivery(first_id: int, *lines: str):
        rows = [
            {"line_id": n, "file_name": "f", "line_no": n, "line_text": line}
            for n, line in enumerate(lines, first_id)
        ]
        return create_small_dataframe(spark, rows, DELIVERY_LINES_SCHEMA)

    initial_df = create_small_dataframe(
        spark,
        [make_screening(1), make_screening(2), make_screening(3, patient_id=1, age=51)],
        SCREENINGS_SCHEMA,
    )
    deliveries = [
        make_delivery(10, make_csv_line(2, age=60), make_csv_line(5, age=61), "junk"),
        make_delivery(20, make_csv_line(2, age=""), make_csv_line(5)),
    ]
    for index, ordered_deliveries in enumerate(permutations(deliveries)):
        cohort_path = f"{tmp_path}/cohort-{index}"
        quarantine_path = f"{tmp_path}/quarantine"
        intake.initialise_cohort(initial_df, cohort_path)
        for lines_df in ordered_deliveries:
            intake.merge_deliveries(lines_df, cohort_path, quarantine_path)
        files_before = list_parquet_files(cohort_path)
        merged_df = intake.merge_deliveries(
            deliveries[0], cohort_path, quarantine_path
        ).select("patient_id", "origin", "age")
        assert sorted(merged_df.collect()) == [
            (1, "kept", 51),
            (2, "replaced", None),
            (5, "added", 50),
        ]
        assert list_parquet_files(cohort_path) == files_before
        assert column(spark.read.parquet(quarantine_path), "line_text") == ["junk"]


def test_incremental_merge_preserves_rejected_lines_and_unchanged_buckets(
    spark, inbox, tmp_path
):
    cohort_path = f"{tmp_path}/cohort"
    quarantine_path = f"{tmp_path}/quarantine"
    intake.initialise_cohort(
        create_small_dataframe(
            spark, [make_screening(n) for n in range(100)], SCREENINGS_SCHEMA
        ),
        cohort_path,
    )
    files_before = set(intake.get_cohort_table(cohort_path).read(spark).inputFiles())
    for dir_name in "aba":
        write_delivery_csv(
            inbox / dir_name / "lines.csv",
            make_csv_line(1, age=60),
            f"junk of {dir_name}",
        )
        merged_df = intake.merge_deliveries(
            read_csv_lines(spark, f"{inbox}/{dir_name}"), cohort_path, quarantine_path
        )
    assert column(spark.read.parquet(quarantine_path), "line_text") == [
        "junk of a",
        "junk of b",
    ]
    assert len(files_before - set(merged_df.inputFiles())) == 1 < len(files_before)


@pytest.mark.parametrize(
    ("remark", "status"),
    [
        ('"a, {}"', "ok"),
        ('a "b {}', "ok"),
        ("\uffff{}", "ok"),
        ('"open, {}', "field_count"),
        ("\uffff,{}", "field_count"),
    ],
)
def test_csv_parsing_is_independent_of_line_length(spark, remark, status):
    remarks = [remark.format("x" * length) for length in (1, 1200, 300_000)]
    lines_df = create_small_dataframe(
        spark,
        [{"line_text": make_csv_line(1, remark=text)} for text in remarks],
        {"line_text": "string"},
    )
    expected = [
        (status, text.strip('"') if status == "ok" else None) for text in remarks
    ]
    assert validate_records(lines_df).select("status", "remark").collect() == expected


def test_parsing_materialises_lines_once_and_accepts_record_id_column(spark, inbox):
    write_delivery_csv(inbox / "a.csv", make_csv_line(70), make_csv_line(50))
    lines_df = intake.parse_deliveries(spark, str(inbox), record_id=F.col("patient_id"))
    assert sorted(
        lines_df.filter("status = 'ok'").select("line_no", "line_id").collect()
    ) == [(2, 70), (3, 50)]
    staged_tables = {
        path.split("/")[-3].rpartition("-")[0] for path in lines_df.inputFiles()
    }
    assert staged_tables == {"landed-lines", "blocks"}


def test_published_messages_have_seven_fields_and_defaults_for_nulls(
    spark, inbox, topic
):
    edge_case_fields = {"bmi": " 27;4", "gender": "féminin"}
    write_delivery_csv(
        inbox / "a.csv",
        make_csv_line(1, age=1.9, **edge_case_fields),
        ",,,,,,,,,",
        "junk",
        make_csv_line(2, age="3e9"),
    )
    assert publish_deliveries(spark, str(inbox), topic) == (3, 1)
    payloads = [
        json.loads(row["payload"].decode())
        for row in collect_rows(topic.read(spark), "message_id")
    ]
    assert payloads == [
        DEFAULT_SCREENING_FIELDS | edge_case_fields | {"age": 1},
        SENDER_DEFAULTS,
        DEFAULT_SCREENING_FIELDS | {"age": 0},
    ]
    assert list(payloads[0]) == list(DEFAULT_SCREENING_FIELDS)


def test_publish_can_preserve_nulls_and_assigns_increasing_ids(spark, inbox, topic):
    write_delivery_csv(inbox / "a.csv", ",,,,,,,,,")
    publish_deliveries(spark, str(inbox), topic)
    publish_deliveries(spark, str(inbox), topic, defaults={})
    payloads_by_id = {
        row["message_id"]: json.loads(row["payload"])
        for row in collect_rows(topic.read(spark), "message_id")
    }
    assert list(payloads_by_id.values()) == [
        SENDER_DEFAULTS,
        dict.fromkeys(DEFAULT_SCREENING_FIELDS),
    ]
