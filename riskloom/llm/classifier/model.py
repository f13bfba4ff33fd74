"""Training and inference for the quality classifier."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import random_sort_key
from riskloom.llm.classifier.network import Network, fit_network
from riskloom.llm.classifier.word_vectors import WordVectors, fit_word_vectors
from riskloom.llm.texts import make_text_udf
from riskloom.sources.workspace import materialize

MAX_EXAMPLES = 20_000

_CALIBRATION_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class QualityClassifier:
    """Word vectors and a calibrated network, serialised with each task (a few megabytes regardless of corpus size)."""

    vectors: WordVectors
    network: Network

    def with_score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of label 1, using only the full ``text`` as input.

        Null text is scored as an empty string. Identical texts get identical scores, and empty input produces an
        empty result. An existing ``score`` column is overwritten; other columns are preserved.
        """

        def quality_score(text: bytes) -> float:
            return self.network.probabilities(self.vectors.pooled(text)[None]).item()

        return docs.withColumn("score", make_text_udf(quality_score, "double")("text"))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> QualityClassifier:
    """Fit word vectors on all ``docs`` and train the network on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and the column named by ``label_col``. Examples are sampled by a hash of the id, and a
    fifth are held out for temperature calibration. Labels other than 0 and 1, and those with null or unknown ids, are
    ignored. Examples are deduplicated by id, averaging the labels and keeping one of the texts. With no examples,
    every score is 0.5.
    """
    vectors = fit_word_vectors(docs)
    sampled_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", random_sort_key(F.col("doc_id"), "quality examples"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    features_udf = make_text_udf(
        lambda text: vectors.pooled(text).astype(np.float32), "array<float>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(materialize(sampled_labels, "examples")), "doc_id")
        .withColumn("features", features_udf("text"))
        .groupBy("draw", "doc_id", "target")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vectors.n_features)
        .astype(float)
    )
    targets = examples["target"].to_numpy()
    is_holdout = examples["draw"].to_numpy() % _CALIBRATION_HOLDOUT_MODULUS == 0
    network = fit_network(features[~is_holdout], targets[~is_holdout])
    return QualityClassifier(
        vectors, network.calibrated(features[is_holdout], targets[is_holdout])
    )
