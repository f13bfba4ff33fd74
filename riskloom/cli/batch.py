"""CLI commands for batch jobs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom import schemas
from riskloom.cli.options import (
    Settings,
    resolve_prediction_table,
    get_docstring_summary,
)
from riskloom.jobs import (
    chain,
    cleaning,
    dashboard,
    experiments,
    intake,
    publishing,
    releasing,
    retraining,
    scoring,
    training,
)
from riskloom.jobs.patient_history import PatientHistory
from riskloom.jobs.similar_cases import find_similar_cases
from riskloom.models.release import Registry
from riskloom.models.training import ForestSettings
from riskloom.operators.cohort import TrainTestSplit
from riskloom.operators.dashboard import DashboardFilter
from riskloom.operators.evaluation import build_labelled_cases, count_cases_by_score
from riskloom.operators.messages import repair_messages
from riskloom.plans.catalog import get_named_queries
from riskloom.sources.parquet import read_parquet
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.topics import Topic
from riskloom.streaming.preprocessing import QUARANTINE_SCHEMA


def validate(spark: SparkSession, deliveries: str, output: str) -> None:
    """Parse valid CSV delivery lines into typed records and quarantine invalid lines."""
    intake.validate_deliveries(spark, deliveries, output)


def merge(
    spark: SparkSession, archive: str, output: str, start_from: str | None
) -> None:
    """Upsert archived deliveries into the cohort table, keeping one current record per patient."""
    if start_from:
        intake.initialise_cohort(
            read_parquet(spark, start_from, schemas.SCREENINGS_SCHEMA),
            f"{output}/cohort",
        )
    lines_df = read_parquet(spark, archive, schemas.DELIVERY_LINES_SCHEMA)
    intake.merge_deliveries(lines_df, f"{output}/cohort", f"{output}/quarantine")


def clean(spark: SparkSession, deliveries: str, output: str) -> None:
    """Build the feature table from CSV deliveries, and save the fitted preprocessing and a data profile."""
    cleaning.clean_deliveries(spark, deliveries, output)


def train(
    spark: SparkSession, clean: str, model: str, trees: int, depth: int, seed: int
) -> None:
    """Train the class-weighted random forest using an 80/20 train/test split of the feature table."""
    features_path = cleaning.CleanFolder(clean).table
    training.train_model(
        spark,
        features_path,
        model,
        TrainTestSplit("line_id", seed=seed),
        ForestSettings(trees, depth, seed),
    )


def evaluate(spark: SparkSession, clean: str, model: str) -> None:
    """Report accuracy, precision, recall, specificity and F1 on the held-out test set."""
    training.evaluate_model(spark, cleaning.CleanFolder(clean).table, model)


def tune(
    spark: SparkSession,
    clean: str,
    model: str,
    sizes: Sequence[int],
    depths: Sequence[int],
    seed: int,
) -> None:
    """Tune tree count and depth by cross-validation, and save the best model refitted on all rows."""
    features_df = spark.read.parquet(cleaning.CleanFolder(clean).table)
    results_df = experiments.cross_validate_forest(
        features_df, "line_id", model, sizes, depths, seed=seed
    )
    results_df.show(results_df.count())


def release(spark: SparkSession, clean: str, model: str, registry: str) -> None:
    """Register the fitted preprocessing and forest as the latest release."""
    releasing.release_model(clean, model, Registry(spark, registry))


def adopt(
    spark: SparkSession,
    smoking_indexer: str,
    gender_indexer: str,
    scaler: str,
    forest: str,
    registry: str,
) -> None:
    """Import saved Spark ML indexer, scaler and forest models as a release."""
    releasing.import_spark_ml_models(
        smoking_indexer, gender_indexer, scaler, forest, Registry(spark, registry)
    )


def publish(spark: SparkSession, deliveries: str, topic: Topic) -> None:
    """Publish each valid CSV record to the topic as a JSON message."""
    publishing.publish_deliveries(spark, deliveries, topic)


def repair(spark: SparkSession, quarantine: str, output: str) -> None:
    """Repair recoverable quarantined messages and write them to a new directory that predict can use as its topic."""
    repair_messages(read_parquet(spark, quarantine, QUARANTINE_SCHEMA)).write.parquet(
        output
    )


def score(spark: SparkSession, screenings: str, registry: str, output: str) -> None:
    """Score a table of screenings with the latest release."""
    screenings_df = read_parquet(spark, screenings, schemas.SCREENINGS_SCHEMA)
    scoring.score_screenings(screenings_df, Registry(spark, registry).latest(), output)


def refresh(
    spark: SparkSession,
    table: str,
    database_url: str | None,
    database_option: Settings,
    output: str,
    ages: Sequence[int],
    classes: Sequence[int],
    points: str | None,
) -> None:
    """Compute the dashboard metrics and panels from the prediction table."""
    source = resolve_prediction_table(table, database_url, database_option)
    dashboard_data = dashboard.refresh_dashboard(
        spark, source, output, DashboardFilter(*ages, classes)
    )
    if points:
        dashboard_data.points.write.parquet(points)


def summarise(
    spark: SparkSession, predictions: str, increment_id: str, output: str
) -> None:
    """Merge an incremental batch of predictions into the dashboard's daily summary."""
    dashboard.merge_increment(
        read_parquet(spark, predictions, schemas.PREDICTIONS_SCHEMA),
        increment_id,
        output,
    )


def compact(spark: SparkSession, predictions: str, output: str) -> None:
    """Rewrite the prediction table partitioned by day, keeping only the latest row per message."""
    scoring.compact(
        read_parquet(spark, predictions, schemas.PREDICTIONS_SCHEMA), output
    )


def backfill(spark: SparkSession, predictions: str, registry: str, output: str) -> None:
    """Backfill the prediction history (one row per message) using the latest release."""
    scoring.append_to_history(
        read_parquet(spark, predictions, schemas.PREDICTIONS_SCHEMA), output
    )
    scoring.backfill(spark, output, Registry(spark, registry).latest())


def superseded(spark: SparkSession, snapshots: str) -> None:
    """List snapshot table directories that no recent snapshot references and that can be deleted."""
    for path in SnapshotTable(snapshots, {}).superseded(spark):
        print(path)


def calibrate(spark: SparkSession, predictions: str, reports: str, output: str) -> None:
    """Save each release's calibration mapping from scores to observed stroke rates."""
    predictions_df = read_parquet(spark, predictions, schemas.PREDICTIONS_SCHEMA)
    cases_df = build_labelled_cases(
        predictions_df, read_parquet(spark, reports, schemas.OUTCOME_REPORTS_SCHEMA)
    )
    scoring.save_calibration(count_cases_by_score(cases_df, ["release_id"]), output)


def retrain(
    spark: SparkSession,
    messages: str,
    reports: str,
    registry: str,
    output: str,
    trees: int,
    depth: int,
    seed: int,
) -> None:
    """Train a new release on messages with known outcomes, and evaluate it against the deployed release."""
    messages_df = read_parquet(spark, messages, schemas.TOPIC_MESSAGES_SCHEMA)
    reports_df = read_parquet(spark, reports, schemas.OUTCOME_REPORTS_SCHEMA)
    retraining.retrain(
        messages_df,
        reports_df,
        Registry(spark, registry),
        output,
        settings=ForestSettings(trees, depth, seed),
    )


def refresh_risks(spark: SparkSession, screenings: str, registry: str) -> None:
    """Re-estimate the latest forest's node risks from labelled screenings and register a new release."""
    retraining.refresh_risks(
        read_parquet(spark, screenings, schemas.SCREENINGS_SCHEMA),
        Registry(spark, registry),
    )


def track_patients(
    spark: SparkSession,
    archive: str,
    registry: str,
    output: str,
    start_from: str | None,
) -> None:
    """Add archived deliveries to each patient's scored history to track changes in risk class."""
    history = PatientHistory(output, Registry(spark, registry).latest())
    if start_from:
        history.add_screenings(
            read_parquet(spark, start_from, schemas.SCREENINGS_SCHEMA)
        )
    history.add_deliveries(read_parquet(spark, archive, schemas.DELIVERY_LINES_SCHEMA))


def find_similar(
    spark: SparkSession, messages: str, screenings: str, registry: str, output: str
) -> None:
    """Write the five most similar labelled screenings and their outcomes for each at-risk message."""
    messages_df = read_parquet(spark, messages, schemas.TOPIC_MESSAGES_SCHEMA)
    screenings_df = read_parquet(spark, screenings, schemas.SCREENINGS_SCHEMA)
    find_similar_cases(
        messages_df, screenings_df, Registry(spark, registry).latest()
    ).write.parquet(output)


def run(
    spark: SparkSession, deliveries: str, work: str, trees: int, depth: int, seed: int
) -> None:
    """Run every stage from CSV deliveries to the dashboard."""
    chain.run_pipeline(
        spark, deliveries, work, ForestSettings(trees, depth, seed)
    ).show(truncate=False)


def query(spark: SparkSession, name: str, data: str, save_to: str | None) -> None:
    """Run a named query on a data directory, and show the first rows or save the full result."""
    result_df = get_named_queries()[name](spark, data)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show()


def queries() -> None:
    """List the named queries."""
    for name, query_fn in get_named_queries().items():
        print(f"{name}: {get_docstring_summary(query_fn)}")
