"""PII candidate classifier: training and inference."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.odds import sigmoid
from riskloom.llm.pii.boosting import BoostedTrees, fit_calibration, fit_trees
from riskloom.llm.pii.candidates import KINDS, Candidate, find_candidates
from riskloom.llm.pii.examples import labelled_sentence
from riskloom.llm.pii.features import extract_features
from riskloom.llm.texts import make_text_udf
from riskloom.sources.workspace import create_small_dataframe

SPAN_FIELDS = "kind: string, start: bigint, end: bigint"
MAX_EXAMPLES = 50_000

# Assumed cost of a false negative relative to a false positive.
_FALSE_NEGATIVE_COST = 2
_THRESHOLDS = np.linspace(0.2, 0.8, 13)
_SCORING_BATCH_SIZE = 4096


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    certain: bool
    probability: float


@dataclass(frozen=True)
class Detector:
    """A boosted-tree PII classifier with logistic calibration and a redaction threshold for each PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in ``text``, sorted by kind and start offset.

        Candidates flagged ``certain`` are always included. Others must meet the threshold for their kind and must
        not be nested in another span.
        """
        accepted_spans = [
            Span(
                candidate.kind,
                candidate.start,
                candidate.end,
                candidate.certain,
                probability,
            )
            for candidate, probability in self._scored(text, find_candidates(text))
            if candidate.certain or probability >= self.thresholds[candidate.kind]
        ]
        result, max_end = [], 0
        for span in sorted(
            accepted_spans,
            key=lambda span: (
                span.start,
                -span.end,
                not span.certain,
                -span.probability,
            ),
        ):
            if span.certain or span.end > max_end:
                result.append(span)
                max_end = max(max_end, span.end)
        return sorted(
            result, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
        )

    def _scored(
        self, text: str, candidates: list[Candidate]
    ) -> Iterator[tuple[Candidate, float]]:
        for offset in range(0, len(candidates), _SCORING_BATCH_SIZE):
            batch = candidates[offset : offset + _SCORING_BATCH_SIZE]
            margins = self.trees.margins(
                np.array(
                    [extract_features(text, candidate) for candidate in batch], float
                )
            )
            yield from zip(
                batch, sigmoid(self.slope * margins + self.intercept).tolist()
            )


def default_detector(spark: SparkSession, n_sentences: int = 6000) -> Detector:
    """Train a corpus-independent detector on synthetic sentences."""
    schema = {"text": "string", "spans": f"array<struct<{SPAN_FIELDS}>>"}
    return fit_detector(
        create_small_dataframe(
            spark, list(map(labelled_sentence, range(n_sentences))), schema
        )
    )


def fit_detector(annotated_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> Detector:
    """Train a detector on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is labelled positive if it exactly matches a ground-truth span; a null ``spans`` is treated as empty.
    At most ``max_examples`` candidates are sampled by hash. Candidates from a quarter of the texts are held out from
    tree training and used for calibration and threshold selection.
    """
    featurise_udf = make_text_udf(
        _described, f"array<struct<{SPAN_FIELDS}, features: array<double>>>"
    )
    fields = ("kind", "start", "end")
    candidate = F.struct(*fields)
    is_match = F.exists(
        "spans",
        lambda span: F.struct(*[span[name].alias(name) for name in fields])
        == candidate,
    )
    examples = (
        annotated_df.select(
            "spans", F.xxhash64("text").alias("draw"), F.inline(featurise_udf("text"))
        )
        .select(
            "draw",
            *fields,
            "features",
            F.coalesce(is_match, F.lit(False)).alias("label"),
        )
        .orderBy("draw", *fields, "label")
        .limit(max_examples)
        .toArrow()
    )
    labels = examples["label"].to_numpy()
    kinds = examples["kind"].to_numpy()
    held_out = examples["draw"].to_numpy() % 4 == 0
    if held_out.all() or not held_out.any():
        raise ValueError(
            "too few annotated texts with candidates to train and calibrate a detector"
        )

    features = np.stack(examples["features"].to_numpy())
    trees = fit_trees(features[~held_out], labels[~held_out])
    margins = trees.margins(features)
    slope, intercept = fit_calibration(margins[held_out], labels[held_out])
    probabilities = sigmoid(slope * margins + intercept)
    kind_masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _select_min_cost_threshold(probabilities[mask], labels[mask])
        for kind, mask in kind_masks.items()
    }
    return Detector(trees, slope, intercept, thresholds)


def _described(data: bytes) -> list[tuple]:
    text = data.decode(errors="replace")
    return [
        (*candidate[:3], list(map(float, extract_features(text, candidate))))
        for candidate in find_candidates(text)
    ]


def _select_min_cost_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the lowest misclassification cost, taking the middle one on ties."""
    predictions = probabilities >= _THRESHOLDS[:, None]
    costs = _FALSE_NEGATIVE_COST * (labels & ~predictions).sum(axis=1) + (
        ~labels & predictions
    ).sum(axis=1)
    best_thresholds = _THRESHOLDS[costs == costs.min()]
    return float(best_thresholds[len(best_thresholds) // 2])
