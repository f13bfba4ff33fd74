"""End-to-end CLI tests. Each command reads the output written by the commands before it."""

import shutil

import pytest

from riskloom.cli import build_parser, main
from riskloom.jobs.dashboard import DAILY_SUMMARY_SCHEMA
from riskloom.models.release import Registry
from riskloom.plans.catalog import get_named_queries
from riskloom.schemas import OUTCOME_REPORTS_SCHEMA
from riskloom.sources.dataset import table_path
from riskloom.sources.feeds import Feed
from riskloom.sources.snapshots import SnapshotTable
from tests.builders import (
    column,
    make_separable_csv_lines,
    make_csv_line,
    make_message,
    payload,
    read_report,
    make_outcome_report,
    collect_rows,
    append_to_feed,
    write_delivery_csv,
)

N_SCORABLE = 200
DRAIN_ARGS = "--interval drain --checkpoint {new}/checkpoint"


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Return a directory with the output of each pipeline stage and an outcome report for every prediction."""
    root = tmp_path_factory.mktemp("site")
    write_delivery_csv(
        root / "inbox" / "a.csv",
        *make_separable_csv_lines(N_SCORABLE),
        make_csv_line(999, bmi="N/A"),
        "junk",
    )
    for command in (
        "archive --folder {0}/inbox --archive {0}/lines.parquet --checkpoint {0}/archiving --interval drain",
        "clean --deliveries {0}/lines.parquet --output {0}/clean",
        "train --clean {0}/clean --model {0}/model --trees 1 --depth 3",
        "evaluate --clean {0}/clean --model {0}/model",
        "release --clean {0}/clean --model {0}/model --registry {0}/releases",
        "publish --deliveries {0}/inbox --topic {0}/topic",
        "consume --topic {0}/topic --registry {0}/releases --output {0} --interval drain",
    ):
        main(command.format(root).split(), spark)
    predictions = collect_rows(spark.read.parquet(f"{root}/predictions"))
    reports = [
        make_outcome_report(row["message_id"], int(row["age"] >= 70), row["scored_at"])
        for row in predictions
    ]
    append_to_feed(spark, Feed(f"{root}/reports", OUTCOME_REPORTS_SCHEMA), *reports)
    return root


@pytest.fixture
def run(spark, site, tmp_path):
    return lambda command: main(command.format(site=site, new=tmp_path).split(), spark)


def count_rows(spark, path) -> int:
    snapshot_table = SnapshotTable(str(path), {"any_column": "int"})
    return (
        snapshot_table.read(spark)
        if snapshot_table.exists(spark)
        else spark.read.parquet(str(path))
    ).count()


def test_pipeline_learns_and_serves_age_threshold(spark, site):
    assert all(
        row["score"] > 0.85 for row in read_report(site / "model")["Hold-out metrics"]
    )
    predictions_df = spark.read.parquet(f"{site}/predictions")
    assert predictions_df.count() == N_SCORABLE
    assert predictions_df.filter(
        "age < 66 AND prediction = 1 OR age > 73 AND prediction = 0"
    ).isEmpty()


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        ("validate --deliveries {site}/inbox", "quarantine", 1),
        ("merge --archive {site}/lines.parquet", "cohort", N_SCORABLE + 1),
        (
            "refresh --table {site}/predictions --ages 10 19 --classes 0 --points {new}/out/points",
            "points",
            20,
        ),
        ("compact --predictions {site}/predictions", "", N_SCORABLE),
        (
            "backfill --predictions {site}/predictions --registry {site}/releases",
            "",
            N_SCORABLE,
        ),
        ("count --topic {site}/topic " + DRAIN_ARGS, "", 1),
        (
            "preprocess --topic {site}/topic --registry {site}/releases " + DRAIN_ARGS,
            "",
            N_SCORABLE,
        ),
        ("triage --topic {site}/topic " + DRAIN_ARGS, "quarantine", 1),
        ("clinic-status --topic {site}/topic " + DRAIN_ARGS, "", 1),
        (
            "risk-windows --topic {site}/topic --registry {site}/releases "
            + DRAIN_ARGS,
            "untimely",
            N_SCORABLE,
        ),
        (
            "track-patients --archive {site}/lines.parquet --registry {site}/releases",
            "versions",
            N_SCORABLE + 1,
        ),
        ("totals --predictions {site}/predictions " + DRAIN_ARGS, "", 2),
        (
            "match-outcomes --predictions {site}/predictions --reports {site}/reports "
            + DRAIN_ARGS,
            "",
            N_SCORABLE,
        ),
        ("watch --folder {site}/inbox " + DRAIN_ARGS, "", 3),
        ("drop-resends --topic {site}/topic " + DRAIN_ARGS, "", N_SCORABLE + 1),
    ],
    ids=lambda value: str(value).split(" ")[0],
)
def test_command_writes_output_table(spark, run, tmp_path, command, table, n_rows):
    run(command + " --output {new}/out")
    assert count_rows(spark, tmp_path / "out" / table) == n_rows


def test_quarantined_messages_can_be_repaired_and_scored(spark, run, topic, tmp_path):
    # The payloads have deliberately invalid types; only the first can be repaired unambiguously.
    invalid_fields = [
        {"age": "81.5", "bmi": "27,4", "hypertension": True},
        {"bmi": "1,234"},
        {"heart_disease": "maybe"},
    ]
    append_to_feed(
        spark,
        topic,
        *[
            make_message(message_id, payload=payload(**fields))
            for message_id, fields in enumerate(invalid_fields)
        ],
    )
    run(
        "triage --topic {new}/topic --output {new} --checkpoint {new}/triaging --interval drain"
    )
    run("repair --quarantine {new}/quarantine --output {new}/mended")
    run(
        "predict --topic {new}/mended --registry {site}/releases --table {new}/predictions "
        + DRAIN_ARGS
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/predictions").select(
        "message_id", "age", "bmi", "hypertension"
    )
    assert predictions_df.collect() == [(0, 81, 27.4, 1)]


def test_summaries_and_calibration_cover_every_prediction(spark, run, tmp_path, capsys):
    run(
        "summarise --predictions {site}/predictions --increment-id first --output {new}/summary"
    )
    run(
        "calibrate --predictions {site}/predictions --reports {site}/reports --output {new}/steps"
    )
    assert (
        sum(
            column(
                SnapshotTable(f"{tmp_path}/summary", DAILY_SUMMARY_SCHEMA).read(spark),
                "n_rows",
            )
        )
        == N_SCORABLE
    )
    assert sum(column(spark.read.parquet(f"{tmp_path}/steps"), "n_cases")) == N_SCORABLE
    run("superseded --snapshots {new}/summary")
    assert "state-" not in capsys.readouterr().out


def test_tuned_forest_can_be_released_and_compared_with_challenger(
    spark, run, tmp_path
):
    run("tune --clean {site}/clean --model {new}/model --sizes 1 --depths 1")
    run("release --clean {site}/clean --model {new}/model --registry {new}/releases")
    input_args = (
        "--table {site}/predictions --reports {site}/reports --registry {new}/releases"
    )
    run(f"keep-training {input_args} --output {{new}}/out --every drain --trees 1")
    assert count_rows(spark, tmp_path / "out" / "decisions") == 1


def test_archived_tables_support_retraining_scoring_and_sessionization(
    spark, run, site, small_dir, tmp_path
):
    screenings_path = table_path(small_dir, "screenings")
    messages_path = table_path(small_dir, "topic_messages")
    reports_path = table_path(small_dir, "outcome_reports")
    shutil.copytree(site / "releases", tmp_path / "releases")
    run(
        f"retrain --messages {messages_path} --reports {reports_path} --registry {{new}}/releases --output {{new}}/out --trees 2"
    )
    run(
        f"score --screenings {screenings_path} --registry {{new}}/releases --output {{new}}/scores"
    )
    run(
        f"upload-sessions --topic {messages_path} --output {{new}}/sessions {DRAIN_ARGS}"
    )

    assert [
        release.release_id for release in Registry(spark, f"{tmp_path}/releases").all()
    ] == [1, 2]
    assert {row["model"] for row in read_report(tmp_path / "out")["Test metrics"]} == {
        "old",
        "new",
    }
    assert set(column(spark.read.parquet(f"{tmp_path}/scores"), "release_id")) == {2}
    assert count_rows(spark, tmp_path / "sessions") > 0


def test_archived_tables_support_risk_refresh_similarity_search_and_alerts(
    spark, run, site, small_dir, tmp_path
):
    input_args = f"--screenings {table_path(small_dir, 'screenings')} --registry {{new}}/releases"
    messages_path = table_path(small_dir, "topic_messages")
    shutil.copytree(site / "releases", tmp_path / "releases")
    run(f"refresh-risks {input_args}")
    run(
        f"find-similar {input_args} --messages {messages_path} --output {{new}}/similar"
    )
    run(
        f"risk-alerts --topic {messages_path} --registry {{new}}/releases --output {{new}}/alerts {DRAIN_ARGS}"
    )

    assert Registry(spark, f"{tmp_path}/releases").latest().release_id == 2
    assert count_rows(spark, tmp_path / "similar") > 0
    assert count_rows(spark, tmp_path / "checkpoint" / "clinics") > 0


def test_full_pipeline_runs_only_once_per_work_directory(spark, run, tmp_path):
    command = "run --deliveries {site}/inbox --work {new}/work --trees 1"
    run(command)
    panels_df = spark.read.parquet(f"{tmp_path}/work/dashboard/panels")
    assert column(panels_df.filter("panel = 'total'"), "n_rows") == [N_SCORABLE]
    with pytest.raises(FileExistsError, match="sent twice"):
        run(command)


def test_named_queries_are_listed_shown_and_saved(
    spark, run, small_dir, tmp_path, capsys
):
    main(["queries"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_named_queries())
    run(f"query --name class_weights --data {small_dir}")
    assert "share_pct" in capsys.readouterr().out
    run(f"query --name class_weights --data {small_dir} --save-to {{new}}/out")
    assert count_rows(spark, tmp_path / "out") == 2


def test_trigger_interval_defaults_to_five_seconds():
    args = build_parser().parse_args(
        "count --topic t --output o --checkpoint c".split()
    )
    assert args.interval.total_seconds() == 5
