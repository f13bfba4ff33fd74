"""Evaluation metrics for predictions with known outcomes.

A *case* is a row with a ``prediction``, a ``probability`` and a true label of 0 or 1.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import metrics
from riskloom.functions.draws import SEED
from riskloom.functions.numbers import is_finite
from riskloom.operators.cohort import age_band, filter_labelled
from riskloom.operators.keyed import latest_per_key, top_n_per_group
from riskloom.operators.ordered import with_running_totals
from riskloom.operators.reshape import unpivot_values
from riskloom.schemas import CATEGORICAL_INPUTS, LABEL


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per message, dropping earlier scores and duplicates from retried writes."""
    return latest_per_key(predictions, "message_id", "scored_at")


def resolve_outcome_labels(reports: DataFrame) -> DataFrame:
    """Return one label per message, ignoring codes other than 0 and 1. Conflicting reports resolve to 1 (stroke)."""
    return filter_labelled(reports).groupBy("message_id").agg(F.max(LABEL).alias(LABEL))


def build_labelled_cases(predictions: DataFrame, reports: DataFrame) -> DataFrame:
    """Join the latest predictions to their outcome labels.

    Both sides are aggregated by the join key, so the join needs no extra shuffle.
    """
    return get_latest_predictions(predictions).join(
        resolve_outcome_labels(reports), "message_id"
    )


def compute_confusion_matrix(cases: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count tp, fp, fn and tn per group. Without keys, return one row even for empty input."""
    return cases.groupBy(*keys).agg(
        *metrics.confusion_counts(F.col("prediction") == 1, F.col(LABEL) == 1)
    )


def compute_classification_metrics(counts: DataFrame) -> DataFrame:
    """Return the five headline metrics per confusion matrix as rows of ``metric``, ``score`` and the input columns."""
    scores = metrics.scores()
    return counts.select(
        unpivot_values(
            {name: scores[name] for name in metrics.HEADLINE_METRICS}, "metric", "score"
        ),
        "*",
    )


def compute_subgroup_metrics(cases: DataFrame) -> DataFrame:
    """Compute precision, recall and specificity per gender, smoking status, age band and clinic."""
    factors = {
        **{name: F.col(name) for name in CATEGORICAL_INPUTS},
        "age_band": age_band(),
        "clinic_id": F.col("clinic_id"),
    }
    subgroups = unpivot_values(
        {name: value.cast("string") for name, value in factors.items()},
        "factor",
        "item",
    )
    counts = compute_confusion_matrix(
        cases.select("prediction", LABEL, subgroups), ["factor", "item"]
    )
    return counts.withColumns(
        metrics.metric_columns("precision", "recall", "specificity")
    )


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions for ``n_positive`` and ``n_negative``."""
    return [
        F.count_if(F.col(LABEL) == 1).alias("n_positive"),
        F.count_if(F.col(LABEL) == 0).alias("n_negative"),
    ]


def count_cases_by_score(
    cases: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count positive and negative cases per group and distinct finite probability."""
    return (
        cases.filter(is_finite(F.col("probability")))
        .groupBy(*keys, "probability")
        .agg(*class_count_aggregates(), *aggregates)
    )


def compute_ranking_metrics(
    score_counts: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute exact ROC AUC and average precision per group from the output of ``count_cases_by_score``.

    Both are derived from cumulative class counts below each distinct probability, which avoids pairwise comparison
    and binning. Tied pairs count as 0.5. Pair counts are doubles because they can overflow 64-bit integers.
    """
    cumulative = with_running_totals(
        score_counts, keys, ["probability"], ["n_positive", "n_negative"]
    )
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    concordant_pairs = positives * (F.col("n_negative_before") + negatives / 2)
    true_positives = F.col("n_positive_total") - F.col("n_positive_before")
    false_positives = F.col("n_negative_total") - F.col("n_negative_before")
    precision_at_threshold = true_positives / (true_positives + false_positives)
    return cumulative.groupBy(*keys).agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        F.try_divide(
            F.sum(concordant_pairs), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_area"),
        F.try_divide(F.sum(positives * precision_at_threshold), F.sum(positives)).alias(
            "average_precision"
        ),
        *aggregates,
    )


def quality_aggregates() -> list[Column]:
    """Return aggregate expressions for the confusion matrix at the decision threshold and the mean squared error.

    The expressions apply to the output of ``count_cases_by_score``.
    """
    probability = F.col("probability")
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    squared_errors = (
        positives * (probability - 1) * (probability - 1)
        + negatives * probability * probability
    )
    return [
        *metrics.weighted_confusion_counts(
            probability > metrics.DECISION_THRESHOLD, positives, negatives
        ),
        F.try_divide(F.sum(squared_errors), F.sum(positives + negatives)).alias(
            "squared_error"
        ),
    ]


def compute_model_quality(
    score_counts: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the metrics of ``compute_ranking_metrics`` and ``quality_aggregates`` in one aggregation."""
    return compute_ranking_metrics(
        score_counts, keys, *quality_aggregates(), *aggregates
    )


def sweep_thresholds(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix per group for each decision threshold from 0 to 100 percent.

    Cases are pre-aggregated by the number of thresholds they exceed, so at most 102 rows per group are exploded
    instead of every case.
    """
    probability = F.col("probability")
    nearest_pct = F.rint(
        F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0)) * 100
    ).cast("int")
    n_exceeded = (nearest_pct + (probability > nearest_pct / 100.0).cast("int")).alias(
        "n_exceeded"
    )
    histogram = (
        cases.filter(is_finite(probability))
        .groupBy(*keys, n_exceeded)
        .agg(*class_count_aggregates())
    )

    per_threshold = histogram.withColumn(
        "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
    )
    predicted_positive = F.col("n_exceeded") > F.col("threshold_pct")
    counts = per_threshold.groupBy(*keys, "threshold_pct").agg(
        *metrics.weighted_confusion_counts(
            predicted_positive, F.col("n_positive"), F.col("n_negative")
        )
    )
    return counts.withColumns(
        metrics.metric_columns("precision", "recall", "specificity")
    )


def find_thresholds_for_recall(
    score_counts: DataFrame, keys: Sequence[str], recall_pcts: Sequence[int]
) -> DataFrame:
    """Find the highest threshold that meets each target recall per group, with its confusion matrix and metrics.

    ``score_counts`` is the output of ``count_cases_by_score``. A case is predicted positive if its probability is at
    least ``cut_off``. Groups without a positive case are omitted.
    """
    cumulative = with_running_totals(
        score_counts, keys, ["probability"], ["n_positive", "n_negative"]
    )
    fn = F.col("n_positive_before")
    tn = F.col("n_negative_before")
    tp = F.col("n_positive_total") - fn
    fp = F.col("n_negative_total") - tn
    candidates = cumulative.filter(F.col("n_positive") > 0).withColumn(
        "recall_pct", F.explode(F.lit(list(recall_pcts)))
    )

    scaled_target = F.col("recall_pct") * F.col("n_positive_total")
    is_best_threshold = (100 * tp >= scaled_target) & (
        100 * (tp - F.col("n_positive")) < scaled_target
    )
    cells = [
        cell.alias(name)
        for name, cell in zip(metrics.CONFUSION_CELLS, [tp, fp, fn, tn])
    ]
    thresholds = candidates.filter(is_best_threshold).select(
        *keys, "recall_pct", F.col("probability").alias("cut_off"), *cells
    )
    return thresholds.withColumns(
        metrics.metric_columns("precision", "recall", "specificity")
    )


def compute_calibration_bins(
    cases: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean probability and observed rate per group and equal-width probability bin over [0, 1]."""
    probability = F.col("probability")
    bin_no = (
        F.least(F.floor(probability * n_bins), F.lit(n_bins - 1))
        .cast("int")
        .alias("bin_no")
    )
    return (
        cases.filter(probability.between(0, 1))
        .groupBy(*keys, bin_no)
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if(F.col(LABEL) == 1).alias("n_positive"),
            F.avg(probability).alias("mean_probability"),
            F.avg(LABEL).alias("observed_rate"),
            F.avg((probability - F.col(LABEL)) ** 2).alias("squared_error"),
        )
    )


def compute_bootstrap_intervals(
    cases: DataFrame, n_resamples: int = 500, seed: int = SEED
) -> DataFrame:
    """Compute the headline metrics with 95% bootstrap confidence intervals.

    The metrics depend only on the confusion matrix, and sampling cases with replacement is equivalent to a
    multinomial draw from the observed matrix. Counting the cases once and resampling the matrix therefore gives the
    same distribution as resampling rows, without a scan per resample.
    """
    cells = metrics.CONFUSION_CELLS

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in (row for batch in batches for row in batch.to_pylist()):
            observed = np.array([matrix[cell] for cell in cells])
            proportions = observed / max(observed.sum(), 1)
            samples = np.random.default_rng(seed).multinomial(
                observed.sum(), proportions, size=n_resamples
            )
            columns = [
                np.arange(n_resamples + 1) > 0,
                *np.vstack([observed, samples]).T,
            ]
            yield pa.record_batch(columns, names=["resampled", *cells])

    schema = ", ".join(["resampled boolean", *[f"{cell} bigint" for cell in cells]])
    scores = compute_classification_metrics(
        compute_confusion_matrix(cases).mapInArrow(resample, schema)
    )
    resampled_score = F.when(F.col("resampled"), F.col("score"))
    return scores.groupBy("metric").agg(
        F.max(F.when(~F.col("resampled"), F.col("score"))).alias("score"),
        F.percentile(resampled_score, 0.025).alias("ci_low"),
        F.percentile(resampled_score, 0.975).alias("ci_high"),
    )


def get_follow_up_cases(
    predictions: DataFrame, reports: DataFrame, max_per_clinic: int = 10
) -> DataFrame:
    """Return each clinic's highest-probability at-risk predictions that have no reported outcome."""
    at_risk = (
        F.col("clinic_id").isNotNull()
        & (F.col("prediction") == 1)
        & is_finite(F.col("probability"))
    )
    joined = get_latest_predictions(predictions).join(
        resolve_outcome_labels(reports), "message_id", "left"
    )
    order_by = [F.desc("probability"), F.desc("scored_at"), F.desc("message_id")]
    return top_n_per_group(
        joined.filter(at_risk & F.col(LABEL).isNull()).drop(LABEL),
        "clinic_id",
        order_by,
        max_per_clinic,
    )
