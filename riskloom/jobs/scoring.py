"""Batch scoring with a saved release, and maintenance of the prediction table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import is_finite, total
from riskloom.functions.times import utc_day
from riskloom.models.release import Release
from riskloom.operators.calibration import fit_isotonic
from riskloom.operators.cohort import is_complete, filter_complete
from riskloom.operators.evaluation import get_latest_predictions
from riskloom.operators.keyed import latest_per_key
from riskloom.operators.messages import smoking_status_or_unknown
from riskloom.schemas import PREDICTIONS_SCHEMA
from riskloom.session import run_in_parallel
from riskloom.sources.snapshots import TimePartitioning, SnapshotTable
from riskloom.sources.workspace import write_table

log = logging.getLogger(__name__)

# One row per message. ``old_prediction`` is the original prediction, before any backfill.
HISTORY_SCHEMA = {
    **PREDICTIONS_SCHEMA,
    "old_prediction": "double",
    "rescored": "boolean",
}


def score_screenings(screenings: DataFrame, release: Release, output: str) -> DataFrame:
    """Score complete screenings, imputing missing bmi with the release's mean, then write and return the scores."""
    scored_df = release.score(filter_complete(screenings))
    return write_table(
        scored_df.select("record_id", "release_id", "probability", "prediction"), output
    )


def compact(predictions: DataFrame, output: str) -> DataFrame:
    """Write each message's latest prediction to a table partitioned by day, verify its checksum and return it.

    Retried writes and lost checkpoints create duplicates; ``n_removed`` counts those dropped for each message.
    """
    latest_df = latest_per_key(
        predictions, "message_id", "scored_at", (F.count("*") - 1).alias("n_removed")
    )
    compacted_df = write_table(
        latest_df.withColumn("scored_on", utc_day(F.col("scored_at"))),
        output,
        ["scored_on"],
    )
    input_checksum, output_checksum = run_in_parallel(
        predictions.sparkSession,
        lambda: _checksum(predictions, F.lit(1)),
        lambda: _checksum(compacted_df, F.col("n_removed") + 1),
    )
    if input_checksum != output_checksum:
        raise RuntimeError(
            f"{output} does not account for every row of the prediction table"
        )
    return compacted_df.select(*predictions.columns, "scored_on", "n_removed")


def _checksum(df: DataFrame, n_copies: Column) -> tuple:
    """Return the row count and id hash sum, weighted by ``n_copies``, to detect lost messages without a shuffle."""
    id_hash = F.xxhash64("message_id").cast("decimal(19, 0)")
    return tuple(df.agg(total(n_copies), total(id_hash * n_copies)).first())


def get_history_table(path: str) -> SnapshotTable:
    """Return the prediction history table that backfills update, partitioned by scoring date."""
    return SnapshotTable(path, HISTORY_SCHEMA, TimePartitioning("scored_at"))


def append_to_history(predictions: DataFrame, history_path: str) -> None:
    """Append the latest prediction for each message not yet in the history. Existing rows are not rewritten."""
    table = get_history_table(history_path)
    new_df = get_latest_predictions(predictions).join(
        table.read(predictions.sparkSession), "message_id", "left_anti"
    )
    table.append(
        new_df.withColumns(
            {"old_prediction": F.col("prediction"), "rescored": F.lit(False)}
        )
    )


def backfill(spark: SparkSession, history_path: str, release: Release) -> DataFrame:
    """Rescore messages scored by an older release, merge in the new scores and return the history.

    The history has one row per message and includes the model inputs, so each score is updated in its own row
    without a join. Only date partitions with stale rows are rewritten. The merge is atomic,
    so an interrupted backfill can safely be rerun.
    """
    table = get_history_table(history_path)
    is_stale = (
        (F.col("release_id") < release.release_id)
        & is_complete()
        & is_finite(F.col("bmi"))
    )
    if stale_days := table.parts_of(table.read(spark).filter(is_stale)):
        history_df = table.read(spark, stale_days)
        rescored_df = release.score(
            history_df.filter(is_stale), {"smoking_status": smoking_status_or_unknown()}
        )
        merged_df = rescored_df.withColumn("rescored", F.lit(True)).unionByName(
            history_df.filter(~is_stale)
        )
        table.replace(merged_df, parts=stale_days, regroup=False)
    log.info(
        "Release %d scored %d days of %s again",
        release.release_id,
        len(stale_days),
        history_path,
    )
    return table.read(spark)


def save_calibration(score_counts: DataFrame, output: str) -> DataFrame:
    """Fit an isotonic calibration for each release from its score counts, then write and return the steps."""
    return write_table(fit_isotonic(score_counts), output)
