"""Test the physical plan properties that determine whether a query scales to much larger inputs."""

import re

import pytest

from riskloom.operators import csv_lines
from riskloom.operators.messages import clean_messages
from riskloom.plans.catalog import get_named_queries
from riskloom.sources.dataset import read_table
from riskloom.sources.parquet import repartition_small_input
from tests.builders import RELEASE


@pytest.fixture
def plan_of(spark, small_dir, capsys, configure):
    """Provide a function that returns the physical plan of a DataFrame or named query, with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "10000")

    def get_physical_plan(query) -> str:
        (
            get_named_queries()[query](spark, small_dir)
            if isinstance(query, str)
            else query
        ).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "scatter_points",
        "risk_over_time",
        "latest_predictions",
        "database_append_and_read",
    ],
)
def test_dashboard_filters_are_pushed_down(plan_of, name):
    [pushed_filters] = re.findall("PushedFilters: .*", plan_of(name))
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThanOrEqual(age,0)",
            "LessThanOrEqual(age,100)",
            "In(prediction",
        )
    )


def test_latest_predictions_avoid_global_sort(plan_of):
    plan = plan_of("latest_predictions")
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "cohort_profile",
        "feature_vectors",
        "train_serve_skew",
        "prediction_contributions",
    ],
)
def test_remark_column_is_pruned(plan_of, name):
    assert "remark" not in plan_of(name)


def test_metrics_prune_columns_and_reuse_aggregation_shuffles_for_join(plan_of):
    plan = plan_of("classification_metrics")
    assert (
        "struct<message_id:bigint,prediction:double,release_id:bigint,scored_at:timestamp>"
        in plan
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(message_id.*\n.*partial_max", plan))
        == 2
    )
    assert plan.count("Exchange") == 3


@pytest.mark.parametrize("name", ["highest_risk_per_clinic", "scatter_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(
        r"Exchange hashpartitioning\((clinic_id|.*heat).*\n.*WindowGroupLimit.*Partial",
        plan_of(name),
    )


def test_scoring_parses_and_scores_each_message_once_without_a_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(
        RELEASE.score(clean_messages(read_table(spark, small_dir, "topic_messages")))
    )
    assert [
        plan.count(fragment)
        for fragment in ("from_json(", "forest_risk(", "Exchange", "BatchEvalPython")
    ] == [1, 1, 0, 0]


def test_calibration_shuffles_predictions_only_to_deduplicate(plan_of):
    plan = plan_of("calibrated_predictions")
    assert (
        plan.count("Exchange"),
        plan.count("Join"),
        plan.count("stored_predictions"),
    ) == (1, 0, 1)


def test_each_csv_line_is_split_once(spark, small_dir, plan_of):
    lines_df = read_table(spark, small_dir, "screening_lines")
    assert (
        plan_of(
            csv_lines.get_accepted_records(csv_lines.validate_lines(lines_df))
        ).count("regexp_extract_all(")
        == 1
    )


@pytest.mark.parametrize("name", ["age_partial_dependence", "forest_size_curve"])
def test_repeated_scoring_runs_on_grouped_records(plan_of, name):
    _, before_scoring = plan_of(name).split("ArrowEvalPython")
    assert "partial_min" in before_scoring


@pytest.mark.parametrize(
    "name",
    ["dashboard_filter_kpis", "threshold_sweep", "ranking_quality", "impute_bmi_mean"],
)
def test_queries_avoid_cross_joins_and_broadcasts(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan_of(name))


def test_input_is_repartitioned_only_when_cores_would_be_idle(
    spark, medium_dir, tmp_path
):
    single_file_df = read_table(spark, medium_dir, "topic_messages")
    assert (
        repartition_small_input(single_file_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    repartition_small_input(single_file_df).write.parquet(f"{tmp_path}/parts")
    multi_file_df = spark.read.parquet(f"{tmp_path}/parts")
    assert repartition_small_input(multi_file_df) is multi_file_df
