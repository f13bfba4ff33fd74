"""Test the jobs that read and maintain the prediction table."""

import dataclasses

import pytest

from riskloom.jobs import scoring
from riskloom.jobs.dashboard import merge_increment, refresh_dashboard
from riskloom.operators.keyed import latest_per_key
from riskloom.schemas import PREDICTIONS_SCHEMA
from riskloom.sources.tables import BatchTable
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import (
    RELEASE,
    make_timestamp,
    column,
    list_parquet_files,
    prediction,
)


def predictions(spark, *rows: dict):
    return create_small_dataframe(spark, rows, PREDICTIONS_SCHEMA)


def test_dashboard_refresh_reports_no_predictions_for_empty_table(spark, tmp_path):
    dashboard = refresh_dashboard(
        spark,
        BatchTable(f"{tmp_path}/predictions", PREDICTIONS_SCHEMA),
        f"{tmp_path}/out",
    )
    assert dashboard.headline == "No predictions to show"
    assert dashboard.series.isEmpty() and dashboard.latest.isEmpty()


def test_merge_increment_is_idempotent_and_assigns_late_rows_to_scoring_date(
    spark, tmp_path
):
    increments = {
        "a": [prediction(1), prediction(1)],
        "b": [prediction(2), prediction(3, scored_at=make_timestamp(days=1))],
    }
    for name in "abab":
        summary_df = merge_increment(
            predictions(spark, *increments[name]), name, str(tmp_path)
        )
    assert sorted(summary_df.select("scored_on", "n_rows").collect()) == [
        (make_timestamp().date(), 3),
        (make_timestamp(days=1).date(), 1),
    ]


def test_compaction_partitions_by_date_and_overwrites_previous_output(spark, tmp_path):
    scoring.compact(predictions(spark, prediction(1)), str(tmp_path))
    predictions_df = predictions(
        spark,
        prediction(1),
        prediction(1),
        prediction(1, scored_at=make_timestamp(days=1), release_id=2),
    )
    assert scoring.compact(predictions_df, str(tmp_path)).select(
        "release_id", "n_removed"
    ).collect() == [(2, 2)]
    assert [partition_dir.name for partition_dir in tmp_path.glob("scored_on=*")] == [
        f"scored_on={make_timestamp(days=1).date()}"
    ]


def test_compaction_raises_on_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        scoring, "latest_per_key", lambda *args: latest_per_key(*args).limit(1)
    )
    with pytest.raises(RuntimeError, match="every row"):
        scoring.compact(predictions(spark, prediction(1), prediction(2)), str(tmp_path))


def test_backfill_updates_each_stale_row_once(spark, tmp_path):
    history_path = str(tmp_path)
    release = dataclasses.replace(RELEASE, release_id=2)
    rows = [
        prediction(1, age=70),
        prediction(2, age=70, bmi=None),
        prediction(3, age=70, release_id=2),
    ]
    scoring.append_to_history(predictions(spark, *rows[:2]), history_path)
    scoring.backfill(spark, history_path, release)
    scoring.append_to_history(predictions(spark, *rows), history_path)
    files_before = list_parquet_files(history_path)

    merged_df = scoring.backfill(spark, history_path, release).select(
        "message_id", "release_id", "prediction", "rescored"
    )
    assert sorted(merged_df.collect()) == [
        (1, 2, 1.0, True),
        (2, 1, 0.0, False),
        (3, 2, 0.0, False),
    ]
    assert list_parquet_files(history_path) == files_before


def test_backfill_and_summary_rewrite_only_changed_date_partitions(spark, tmp_path):
    predictions_df = predictions(
        spark,
        prediction(1),
        prediction(2, scored_at=make_timestamp(days=1), release_id=2),
    )
    scoring.append_to_history(predictions_df, f"{tmp_path}/history")
    files_before = (
        scoring.get_history_table(f"{tmp_path}/history").read(spark).inputFiles()
    )
    files_after = scoring.backfill(
        spark, f"{tmp_path}/history", dataclasses.replace(RELEASE, release_id=2)
    ).inputFiles()
    assert (
        len(files_before),
        len(files_after),
        len({*files_before} & {*files_after}),
    ) == (2, 2, 1)

    files_before = merge_increment(
        predictions_df, "both days", f"{tmp_path}/summary"
    ).inputFiles()
    files_after = merge_increment(
        predictions(spark, prediction(3)), "first day", f"{tmp_path}/summary"
    ).inputFiles()
    assert (
        len(files_before),
        len(files_after),
        len({*files_before} & {*files_after}),
    ) == (2, 2, 1)
