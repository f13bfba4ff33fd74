"""Test that stored tables remain consistent when writes are retried or fail."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from riskloom.sources.snapshots import HashPartitioning, SnapshotTable
from riskloom.sources.tables import Batch, BatchTable
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import make_timestamp, column, list_parquet_files
from tests.faults import INJECTED_FAILURE_MESSAGE

SCHEMA = {"id": "bigint", "note": "string"}


def make_notes_df(spark, note: str, *ids: int | None):
    return create_small_dataframe(
        spark, [{"id": row_id, "note": note} for row_id in ids], SCHEMA
    )


def test_replayed_batch_preserves_files_already_visible_to_readers(spark, tmp_path):
    table = BatchTable(str(tmp_path), SCHEMA)
    table.append(make_notes_df(spark, "same", 1, 2), Batch("a", 0))
    partial_batch_files = list_parquet_files(tmp_path)
    assert table.append(make_notes_df(spark, "same", 1, 2, 2, None), Batch("a", 0)) == 4
    complete_batch_files = list_parquet_files(tmp_path)
    assert table.append(make_notes_df(spark, "same", 1, 2, 2, None), Batch("a", 0)) == 4
    assert partial_batch_files < complete_batch_files == list_parquet_files(tmp_path)
    assert column(table.read(spark), "id") == [None, 1, 2, 2]


def test_upsert_matches_null_keys(spark, tmp_path):
    table = SnapshotTable(str(tmp_path), SCHEMA)
    table.upsert(make_notes_df(spark, "old", None, 1, 2), ["id"])
    table.upsert(make_notes_df(spark, "new", None, 2, 3), ["id"])
    assert table.read(spark).orderBy("id").collect() == [
        (None, "new"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(str(tmp_path), SCHEMA)
    table.replace(make_notes_df(spark, "old", 1), ["one"])
    with pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE):
        table.replace(
            spark.range(9).withColumn(
                "note",
                F.assert_true(F.col("id") < 8, INJECTED_FAILURE_MESSAGE).cast("string"),
            ),
            ["two"],
        )
    assert (column(table.read(spark), "note"), table.tags(spark)) == (["old"], ["one"])
    table.replace(make_notes_df(spark, "new", 1))
    assert column(table.read(spark), "note") == ["new"]


def test_writer_deletes_only_its_own_superseded_snapshots(spark, tmp_path):
    SnapshotTable(str(tmp_path), SCHEMA).replace(make_notes_df(spark, "earlier run", 0))
    table = SnapshotTable(str(tmp_path), SCHEMA, states_kept=2)
    for row_id in range(4):
        table.replace(make_notes_df(spark, "this run", row_id))
    assert sorted(
        int(snapshot_dir.name.split("-")[1]) for snapshot_dir in tmp_path.iterdir()
    ) == [1, 4, 5]
    [superseded_path] = table.superseded(spark)
    assert column(spark.read.parquet(superseded_path), "note") == ["earlier run"]


def test_upsert_rewrites_only_affected_bucket_and_retains_others_across_snapshots(
    spark, tmp_path
):
    table = SnapshotTable(str(tmp_path), SCHEMA, HashPartitioning("id"), states_kept=1)
    table.replace(make_notes_df(spark, "old", *range(100)))
    files_before = list_parquet_files(tmp_path)
    for note in ("new", "newer"):
        table.upsert(make_notes_df(spark, note, 7), ["id"])
    assert (
        len(files_before - list_parquet_files(tmp_path))
        == len(list_parquet_files(tmp_path) - files_before)
        == 1
        < len(files_before)
    )
    assert column(table.read(spark), "note") == ["newer"] + ["old"] * 99


def test_bucket_count_increases_when_buckets_exceed_max_bytes(spark, tmp_path):
    table = SnapshotTable(str(tmp_path), SCHEMA, HashPartitioning("id", max_bytes=3000))
    table.replace(
        spark.range(1000).withColumn("note", F.md5(F.col("id").cast("string"))), ["tag"]
    )
    assert len(table.parts_of(table.read(spark))) > 8
    assert table.tags(spark) == ["tag"]
    table.upsert(make_notes_df(spark, "new", 7), ["id"])
    assert column(table.read(spark), "id") == list(range(1000))
