import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from riskloom.functions import draws, encoding, metrics, numbers, times
from riskloom.operators.evaluation import (
    compute_confusion_matrix,
    compute_classification_metrics,
)
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import collect_rows


def evaluate_expression(spark, data_type, values, expression) -> list:
    df = create_small_dataframe(
        spark, [{"x": value} for value in values], {"x": data_type}
    )
    return [row["y"] for row in collect_rows(df.select(expression.alias("y")))]


def assert_expression_results(spark, data_type, expression, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, data_type, expected, expression)))
        == expected
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parse_decimal_accepts_only_finite_decimal_strings(spark, either_ansi_mode):
    valid_cases = {" 27.1 ": 27.1, "2.71E+01": 27.1, "+3": 3.0, "-.5": -0.5, "7.": 7.0}
    invalid_inputs = [
        None,
        "",
        "N/A",
        "NaN",
        "Infinity",
        "1e999",
        "27,4",
        "5d",
        "0x1p3",
        "4\n",
        "\t4",
        "1 2",
        ".",
        "e5",
        "٢٧",
    ]
    assert_expression_results(
        spark,
        "string",
        numbers.parse_decimal(F.col("x")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_integer_accepts_only_in_range_integer_strings(spark, either_ansi_mode):
    valid_cases = {" 7 ": 7, "+8": 8, "007": 7, "-2147483648": -(2**31)}
    invalid_inputs = [None, "1.0", "1e2", "9L", "2147483648", "yes"]
    assert_expression_results(
        spark,
        "string",
        numbers.parse_integer(F.col("x"), "int"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_truncate_to_int_rounds_toward_zero_and_returns_null_on_overflow(
    spark, either_ansi_mode
):
    valid_cases = {0.9: 0, -1.9: -1, 2**31 - 0.5: 2**31 - 1, -(2**31) - 0.5: -(2**31)}
    invalid_inputs = [2.0**31, math.nan, -math.inf, None]
    assert_expression_results(
        spark,
        "double",
        numbers.truncate_to_int(F.col("x")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_floor_to_multiple_rounds_down_positive_and_negative_values(spark):
    expected = {19.9: 10, 20.0: 20, -0.1: -10, -10.0: -10}
    assert_expression_results(
        spark, "double", numbers.floor_to_multiple(F.col("x"), 10), expected
    )


def test_sample_std_is_zero_for_constant_input_and_stable_for_large_offset(spark):
    stddev = numbers.sample_std(F.col("x"))
    assert evaluate_expression(spark, "double", [0.1] * 999, stddev) == [0.0]
    assert evaluate_expression(spark, "double", [5.0], stddev) == [None]
    assert evaluate_expression(
        spark, "double", [1e12 + 1, 1e12 + 2, 1e12 + 3], stddev
    ) == [pytest.approx(1.0)]


def test_time_buckets_use_utc_regardless_of_session_time_zone(spark):
    midnight = datetime(2025, 3, 9, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=UTC)
    expected_days = {midnight: date(2025, 3, 9), before_epoch: date(1969, 12, 31)}
    assert_expression_results(
        spark, "timestamp", times.utc_day(F.col("x")), expected_days
    )
    expected_buckets = {
        midnight: midnight,
        before_epoch: datetime(1969, 12, 31, 23, 55, tzinfo=UTC),
    }
    assert_expression_results(
        spark,
        "timestamp",
        times.floor_time(F.col("x"), timedelta(minutes=5)),
        expected_buckets,
    )


def test_one_hot_encodes_known_categories_and_returns_zeros_for_unknown(spark):
    labels = ["never", "", 'a "b"']
    expected = {
        "never": [1, 0, 0],
        "": [0, 1, 0],
        'a "b"': [0, 0, 1],
        "Never": [0, 0, 0],
        None: [0, 0, 0],
    }
    assert_expression_results(
        spark,
        "string",
        encoding.one_hot(encoding.label_index(F.col("x"), labels), F.lit(3)),
        expected,
    )
    assert_expression_results(
        spark,
        "string",
        encoding.one_hot(encoding.label_index(F.col("x"), []), F.lit(0)),
        {"never": []},
    )


def test_random_buckets_are_uniform_and_independent_across_salts(spark):
    key = F.col("id") * 1024
    bucket_counts = (
        spark.range(9000)
        .groupBy(
            draws.assign_random_bucket(key, 3, "one"),
            draws.assign_random_bucket(key, 3, "other"),
        )
        .count()
        .collect()
    )
    assert len(bucket_counts) == 9
    assert all(abs(row["count"] - 1000) < 120 for row in bucket_counts)


def test_metrics_match_spark_ml(spark):
    confusion_counts = {(1.0, 1): 7, (1.0, 0): 11, (0.0, 1): 3, (0.0, 0): 40}
    rows = [
        {"prediction": prediction, "stroke": label}
        for (prediction, label), n in confusion_counts.items()
        for _ in range(n)
    ]
    predictions_df = create_small_dataframe(
        spark, rows, {"prediction": "double", "stroke": "int"}
    )
    spark_ml_metrics = {
        "accuracy": ("accuracy", 1),
        "precision": ("precisionByLabel", 1),
        "recall": ("recallByLabel", 1),
        "specificity": ("recallByLabel", 0),
        "f1": ("f1", 1),
    }
    evaluator = MulticlassClassificationEvaluator(labelCol="stroke")
    expected = {
        name: evaluator.setMetricName(metric)
        .setMetricLabel(label)
        .evaluate(predictions_df)
        for name, (metric, label) in spark_ml_metrics.items()
    }
    assert dict(
        compute_classification_metrics(compute_confusion_matrix(predictions_df))
        .select("metric", "score")
        .collect()
    ) == pytest.approx(expected)


def test_metrics_are_zero_for_empty_input(spark):
    empty_df = create_small_dataframe(
        spark, [], {"prediction": "double", "stroke": "int"}
    )
    [scores] = collect_rows(
        compute_confusion_matrix(empty_df).withColumns(metrics.scores())
    )
    assert set(scores.values()) == {0}
