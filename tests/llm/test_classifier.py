from dataclasses import replace

import numpy as np
import pytest

from riskloom.llm.classifier import fit_classifier
from riskloom.llm.classifier.network import fit_network
from riskloom.llm.classifier.word_vectors import (
    sum_context_vectors,
    generate_index_entries,
    hash_tokens,
)
from riskloom.llm.odds import log_loss, sigmoid
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import column, collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    generate_low_quality_texts,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)


def make_labels_df(spark, *pairs: tuple):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return create_small_dataframe(spark, rows, {"doc_id": "bigint", "quality": "int"})


@pytest.fixture(scope="module")
def training(spark):
    """Return high- and low-quality documents and their labels, plus edge-case rows that must not disrupt training."""
    low_quality = [
        text
        for seed in range(30)
        for text in generate_low_quality_texts(seed, 60 + 9 * seed)
    ]
    high_quality = [prose(seed, 60 + 3 * seed) for seed in range(120)]
    docs_df = make_documents_df(
        spark,
        *low_quality,
        *high_quality,
        make_document(0, "the same id again"),
        make_document(None, "no id"),
        *EDGE_CASE_TEXTS,
    )
    labels = [(n, int(n >= len(low_quality))) for n in range(240)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
    ]
    return with_conflicting_columns(docs_df, "quality", "target"), make_labels_df(
        spark, *labels
    )


@pytest.fixture(scope="module")
def classifier(training):
    return fit_classifier(*training)


def test_context_vectors_sum_adjacent_tokens_across_documents(spark):
    texts = [*EDGE_CASE_TEXTS, "a b, a", prose(1, 3000), *generate_low_quality_texts(2)]
    entries = generate_index_entries(64, 8)
    expected = np.zeros((64, 8), int)
    for buckets in (hash_tokens((text or "").encode(), 64) for text in texts):
        for token_bucket, context_bucket in [
            *zip(buckets, buckets[1:]),
            *zip(buckets[1:], buckets),
        ]:
            expected[token_bucket, entries[:, context_bucket]] += [1, -1, 1, -1]
    assert (
        sum_context_vectors(make_documents_df(spark, *texts).repartition(3), 64, 8)
        == expected
    ).all()


def test_classifier_separates_unseen_high_and_low_quality_texts(spark, classifier):
    low_quality = [
        text for seed in range(500, 510) for text in generate_low_quality_texts(seed)
    ]
    high_quality = list(map(prose, range(600, 640)))
    scores = np.array(
        [
            row["score"]
            for row in collect_rows(
                classifier.with_score(
                    make_documents_df(spark, *low_quality, *high_quality)
                ),
                "doc_id",
            )
        ]
    )
    assert ((scores > 0.5) == (np.arange(80) >= 40)).mean() >= 0.95


def test_model_is_independent_of_partitioning(training, classifier):
    retrained = fit_classifier(*(df.repartition(3) for df in training))
    assert (retrained.vectors.table == classifier.vectors.table).all()
    assert (retrained.network.hidden_weights == classifier.network.hidden_weights).all()


def test_every_document_is_scored_on_its_full_text_alone(spark, classifier):
    long_text = prose(1, 50_000)
    rows = [
        *EDGE_CASE_TEXTS,
        long_text,
        make_document(51, long_text, lang=None, source="x"),
        make_document(52, long_text + " $$$" * 900),
    ]
    scored_rows = collect_rows(
        classifier.with_score(
            with_conflicting_columns(make_documents_df(spark, *rows), "score")
        ),
        "doc_id",
    )
    scores = [row["score"] for row in scored_rows]
    assert all(
        0 <= row["score"] <= 1 and keeps_clashing_columns(row) for row in scored_rows
    )
    assert scores[0] == scores[1] and scores[-3] == scores[-2] != scores[-1]


def test_empty_training_data_gives_scores_of_one_half(spark):
    untrained = fit_classifier(make_documents_df(spark), make_labels_df(spark))
    assert column(
        untrained.with_score(make_documents_df(spark, "text", None)), "score"
    ) == [0.5, 0.5]
    assert untrained.with_score(make_documents_df(spark)).collect() == []


def test_gradients_match_finite_differences_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    network = fit_network(features[:500], labels[:500], n_steps=800)
    assert ((network.probabilities(features) > 0.5) == labels).mean() > 0.9

    for name, gradient in network.gradients(features, labels).items():
        step = rng.normal(size=gradient.shape) * 1e-7
        perturbed = replace(network, **{name: getattr(network, name) + step})
        loss_delta = log_loss(perturbed.logits(features), labels) - log_loss(
            network.logits(features), labels
        )
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)

    noisy_labels = rng.random(len(features)) < sigmoid(network.logits(features) / 3)
    assert network.calibrated(features, noisy_labels).temperature == pytest.approx(
        3, rel=0.15
    )
