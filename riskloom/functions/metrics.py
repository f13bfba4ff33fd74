"""Classification metrics derived from one confusion matrix, so that all are computed in a single pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import ratio_or_zero, total

DECISION_THRESHOLD = 0.5
CONFUSION_CELLS = ("tp", "fp", "fn", "tn")
HEADLINE_METRICS = ("accuracy", "precision", "recall", "specificity", "f1")


def predicted_class(probability: Column) -> Column:
    """Return 1.0 if the probability exceeds the decision threshold, 0.0 if not, or null if it is null."""
    return (probability > DECISION_THRESHOLD).cast("double")


def confusion_cell(predicted: Column, actual: Column) -> Column:
    """Return 'tp', 'fp', 'fn' or 'tn' for boolean predicted and actual labels."""
    return (
        F.when(predicted & actual, "tp")
        .when(predicted, "fp")
        .when(actual, "fn")
        .otherwise("tn")
    )


def weighted_confusion_counts(
    predicted: Column, n_positive: Column, n_negative: Column
) -> list[Column]:
    """Return tp, fp, fn and tn aggregates over rows of pre-aggregated positive and negative case counts."""
    return [
        total(F.when(predicted, n_positive)).alias("tp"),
        total(F.when(predicted, n_negative)).alias("fp"),
        total(F.when(~predicted, n_positive)).alias("fn"),
        total(F.when(~predicted, n_negative)).alias("tn"),
    ]


def confusion_counts(predicted: Column, actual: Column) -> list[Column]:
    """Return tp, fp, fn and tn aggregates for boolean predicted and actual labels."""
    return weighted_confusion_counts(
        predicted, actual.cast("bigint"), (~actual).cast("bigint")
    )


def scores() -> dict[str, Column]:
    """Return all metrics by name, computed from columns tp, fp, fn and tn. A ratio with denominator 0 is 0.

    ``f1`` is the support-weighted mean of both classes' F1 scores; ``f1_positive`` is the F1 score of class 1 only.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    n_cases = tp + fp + fn + tn
    f1_positive = ratio_or_zero(2 * tp, 2 * tp + fp + fn)
    f1_negative = ratio_or_zero(2 * tn, 2 * tn + fp + fn)
    return {
        "accuracy": ratio_or_zero(tp + tn, n_cases),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "specificity": ratio_or_zero(tn, tn + fp),
        "f1_positive": f1_positive,
        "f1": ratio_or_zero(f1_positive * (tp + fn) + f1_negative * (tn + fp), n_cases),
    }


def metric_columns(*names: str) -> dict[str, Column]:
    """Return the requested metrics by column name. PRECISION is reserved in SQL, so it becomes ``precision_score``."""
    metrics_by_name = scores()
    return {
        "precision_score" if name == "precision" else name: metrics_by_name[name]
        for name in names
    }
