"""Data quality checks for issues that pass type validation but would silently affect a model or a metric."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import percent, total
from riskloom.functions.times import to_micros, micros_between, utc_day
from riskloom.operators.cohort import TrainTestSplit, filter_labelled
from riskloom.operators.reshape import unpivot_columns
from riskloom.sources.workspace import materialize

# Physiologically plausible ranges, inclusive. Glucose is in mg/dL: a reading in mmol/L falls below its range, as does
# the 0 that senders use for a missing value.
PLAUSIBLE_RANGES = {
    "age": (0, 120),
    "avg_glucose_level": (30, 600),
    "bmi": (10, 100),
    "hypertension": (0, 1),
    "heart_disease": (0, 1),
}


def count_out_of_range(records: DataFrame) -> DataFrame:
    """Count the values below and above the plausible range of each numeric input and flag."""

    def count_violations(name: str, low: int, high: int) -> Column:
        return F.struct(
            F.count(name).alias("n_values"),
            F.count_if(F.col(name) < low).alias("n_below"),
            F.count_if(F.col(name) > high).alias("n_above"),
        ).alias(name)

    wide = records.agg(
        *[count_violations(name, *bounds) for name, bounds in PLAUSIBLE_RANGES.items()]
    )
    per_column = wide.select(
        unpivot_columns(wide.columns, "column_name", "counts")
    ).select("column_name", "counts.*")
    return per_column.withColumn(
        "implausible_pct",
        percent(F.col("n_below") + F.col("n_above"), F.col("n_values")),
    )


def measure_patient_leakage(records: DataFrame, split: TrainTestSplit) -> DataFrame:
    """Return a one-row summary of test records whose patient also appears in the training set.

    This leakage inflates hold-out metrics. ``TrainTestSplit("patient_id")`` prevents it.
    """
    is_test = split.side() == "test"
    patients = records.groupBy("patient_id").agg(
        F.count_if(is_test).alias("n_test"), F.max(~is_test).alias("trained")
    )
    n_leaked = F.when(
        F.col("patient_id").isNotNull() & F.col("trained"), F.col("n_test")
    )
    return patients.agg(
        total(F.col("n_test")).alias("n_test"),
        F.count_if(n_leaked > 0).alias("n_shared_patients"),
        total(n_leaked).alias("n_leaked"),
        percent(total(n_leaked), F.sum("n_test")).alias("leaked_pct"),
    )


def compute_daily_outcome_coverage(
    predictions: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count messages with an outcome within a day, within a week and overall, by date and class of first prediction.

    Recent days show the label delay that an evaluation must allow for. A gap between the classes means that one is
    followed up more often, which biases every metric. Reports dated before the prediction are excluded from the delay:
    ``n_early`` counts the messages that have one, and their delay is measured to the first report after the prediction.
    """
    keys = ["scored_on", "at_risk"]
    first_predictions = predictions.groupBy("message_id").agg(
        F.min("scored_at").alias("scored_at"),
        F.min_by(F.col("prediction") == 1, "scored_at").alias("at_risk"),
    )
    first_predictions = materialize(first_predictions, "first-scorings").withColumn(
        "scored_on", utc_day(F.col("scored_at"))
    )
    delay = micros_between(F.col("scored_at"), F.col("reported_at"))
    # Grouping by a struct avoids depending on the join's partitioning, so Spark can still split skewed partitions.
    report_delays = (
        filter_labelled(reports)
        .join(first_predictions, "message_id")
        .groupBy(F.struct("message_id", *keys).alias("message"))
        .agg(
            F.min(F.when(delay >= 0, delay)).alias("wait"),
            F.max(delay < 0).alias("is_early"),
        )
    )
    counts = {
        "n_early": F.count_if("is_early"),
        "n_within_day": F.count_if(F.col("wait") <= to_micros(timedelta(days=1))),
        "n_within_week": F.count_if(F.col("wait") <= to_micros(timedelta(weeks=1))),
        "n_reported": F.count("*"),
    }
    daily_groups = report_delays.select("message.*", "wait", "is_early").groupBy(keys)
    return (
        first_predictions.groupBy(keys)
        .agg(F.count("*").alias("n_messages"))
        .join(
            daily_groups.agg(*[count.alias(name) for name, count in counts.items()]),
            keys,
            "left",
        )
        .fillna(0, list(counts))
        .withColumn("reported_pct", percent(F.col("n_reported"), F.col("n_messages")))
    )


def count_prediction_flips(predictions: DataFrame) -> DataFrame:
    """Count rescored messages whose predicted class changed between their first and latest release."""
    comparison_columns = {
        "release_id": F.col("release_id"),
        "at_risk": F.col("prediction") == 1,
        "probability": F.when(F.col("probability").between(0, 1), F.col("probability")),
    }
    messages = predictions.groupBy("message_id").agg(
        (F.min("scored_at") < F.max("scored_at")).alias("is_rescored"),
        *[
            F.min_by(value, "scored_at").alias(f"first_{name}")
            for name, value in comparison_columns.items()
        ],
        *[
            F.max_by(value, "scored_at").alias(f"last_{name}")
            for name, value in comparison_columns.items()
        ],
    )
    was_at_risk = F.col("first_at_risk")
    is_at_risk = F.col("last_at_risk")
    return (
        messages.filter("is_rescored")
        .groupBy("first_release_id", "last_release_id")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(is_at_risk & ~was_at_risk).alias("n_now_at_risk"),
            F.count_if(was_at_risk & ~is_at_risk).alias("n_cleared"),
            F.avg(F.col("last_probability") - F.col("first_probability")).alias(
                "mean_shift"
            ),
        )
    )
