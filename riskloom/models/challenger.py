"""Train a challenger model on live messages and evaluate it against the deployed release."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import metrics
from riskloom.models.forest import Forest
from riskloom.models.preprocessing import Preprocessing
from riskloom.models.release import Release
from riskloom.models.training import ForestSettings, grow_forest
from riskloom.operators.cohort import with_class_weights
from riskloom.operators.evaluation import compute_model_quality, count_cases_by_score
from riskloom.operators.reshape import unpivot_values
from riskloom.schemas import LABEL

# Live categories include every misspelling ever received. Those below this frequency get no one-hot feature.
MIN_CATEGORY_SHARE = 0.001


@dataclass(frozen=True)
class Challenger:
    """A newly trained model (preprocessing and forest) that has not been promoted to a release."""

    preprocessing: Preprocessing
    forest: Forest

    @classmethod
    def fit(cls, messages: DataFrame, settings: ForestSettings) -> Self:
        """Fit the vocabularies, scaler, class weights and forest on clean, labelled messages."""
        weighted = with_class_weights(messages)
        preprocessing = Preprocessing.fit(weighted, MIN_CATEGORY_SHARE)
        return cls(
            preprocessing,
            grow_forest(preprocessing.transform(weighted), "message_id", settings),
        )

    def score_against(self, deployed: Release, messages: DataFrame) -> DataFrame:
        """Score labelled messages with the deployed release (``old_probability``) and this model (``new_probability``)."""
        new_probability = self.forest.probability(self.preprocessing.features()).alias(
            "new_probability"
        )
        return messages.select(
            "message_id",
            LABEL,
            deployed.probability().alias("old_probability"),
            new_probability,
        )


def compare_model_metrics(scores: DataFrame) -> DataFrame:
    """Compute test metrics for both models from ``Challenger.score_against`` output; ``model`` is 'old' or 'new'."""
    unpivoted_scores = unpivot_values(
        {name: F.col(f"{name}_probability") for name in ("old", "new")},
        "model",
        "probability",
    )
    quality = compute_model_quality(
        count_cases_by_score(scores.select(LABEL, unpivoted_scores), ["model"]),
        ["model"],
    )
    return quality.withColumns(metrics.metric_columns(*metrics.HEADLINE_METRICS))
