"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
import time

import numpy as np
import pytest

from riskloom.llm.odds import sigmoid
from riskloom.llm.pii import default_detector, fit_detector, redact, with_personal_data
from riskloom.llm.pii.boosting import fit_calibration, fit_trees
from riskloom.llm.pii.detector import SPAN_FIELDS
from riskloom.llm.pii.examples import labelled_sentence
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_low_quality_texts,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)

CARD_NUMBER = "4111111111111111"
HEX_DIGEST = "3f786850e387550fdab836ed7e6dc881de23001b"


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def find_expected_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_strict_spans_match_reference_regexes_on_random_text(detector):
    rng = random.Random(1)
    parts = [
        *"  ..--+@_(a😀",
        "12",
        "255",
        "0007",
        "256",
        "1.2.3.4",
        "b.c",
        "x@y.z",
        CARD_NUMBER,
        "+49 30 1234",
    ]
    seen_kinds = set()
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=14))
        expected = find_expected_pii_spans(text)
        assert [span[:3] for span in detector.spans(text) if span.certain] == expected
        seen_kinds |= {kind for kind, *_ in expected}
    assert len(seen_kinds) == 4


@pytest.mark.parametrize(
    ("before", "value", "kind"),
    [
        ("Write to ", "jo.doe [at] example [dot] org", "email"),
        ("It came from ", "2001:db8::8a2e:370:7334", "ip"),
        ("Paid with ", "3782 822463 10005", "card"),
        ("Seen in 2019 ", CARD_NUMBER, "card"),
        ("My card ", "4111 1111 1111 1112", "card"),
        ("Reach us on ", "(212) 555-0142", "phone"),
        ("Tel ", "030 1234567", "phone"),
        ("Filed under ", "219-45-6789", "ssn"),
        ("Send it to ", "GB82 WEST 1234 5698 7654 32", "iban"),
        ('token = "', HEX_DIGEST, "secret"),
        ("password: ", "correct4horse", "secret"),
    ],
)
def test_model_detects_pii_missed_by_strict_patterns(detector, before, value, kind):
    [span] = detector.spans(f"{before}{value}, thanks.")
    assert span[:4] == (kind, len(before), len(before + value), False)


@pytest.mark.parametrize(
    "text",
    [
        "Parcel 4111111111111112 left on 2024-05-17 12:30:45.",
        f"Fixed in commit {HEX_DIGEST}, version 10.300.4.1.",
        "It cost 1,234,567.89 in 1999 and ISBN 978-0-306-40615-7 says so.",
        "password: required",
        "+12 345 and 3.14159265358979",
        prose(1, 2000),
        *generate_low_quality_texts(1),
    ],
    ids=lambda text: text[:12],
)
def test_no_false_positives_on_text_without_pii(detector, text):
    assert detector.spans(text) == []


def test_precision_and_recall_on_unseen_sentences(detector):
    sentences = {seed: labelled_sentence(seed) for seed in range(10**6, 10**6 + 1000)}
    expected = {
        (seed, *span.values())
        for seed, sentence in sentences.items()
        for span in sentence["spans"]
    }
    predicted = {
        (seed, *span[:3])
        for seed, sentence in sentences.items()
        for span in detector.spans(sentence["text"])
    }
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "+1(", "a@", "a at ", "f:", "key=", "1 "]
)
def test_detection_avoids_quadratic_time_on_repetitive_text(detector, unit):
    start_time = time.process_time()
    detector.spans(unit * (100_000 // len(unit)) + " @ 1 = dot ")
    assert time.process_time() - start_time < 5


def test_trees_learn_feature_interaction_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.3)
    assert (
        (fit_trees(features[:2000], labels[:2000]).margins(features[2000:]) > 0)
        == labels[2000:]
    ).mean() > 0.95
    margins = rng.normal(0, 6, 20_000)
    outcomes = rng.random(20_000) < sigmoid(margins / 3 + 1)
    assert fit_calibration(margins, outcomes) == pytest.approx((1 / 3, 1), rel=0.1)


def test_fit_detector_learns_from_annotations_and_rejects_empty_input(spark):
    schema = {"text": "string", "spans": f"array<struct<{SPAN_FIELDS}>>"}
    phone_span = {"kind": "phone", "start": 5, "end": 11}
    positives = [
        {"text": f"page {n}", "spans": [phone_span]} for n in range(10**5, 10**5 + 99)
    ]
    negatives = [{"text": f"call {n}", "spans": None} for n in range(10**5, 10**5 + 99)]
    custom_detector = fit_detector(
        create_small_dataframe(spark, [*positives, *negatives, {"text": None}], schema)
    )
    assert [
        len(custom_detector.spans(text)) for text in ("page 765432", "call 765432")
    ] == [1, 0]
    with pytest.raises(ValueError, match="too few"):
        fit_detector(create_small_dataframe(spark, [], schema))


def test_redact_replaces_only_pii_spans_including_at_end_of_long_text(spark, detector):
    long_text = prose(1, 60_000)
    redactions = {
        f"😀 é jo@example.com, {CARD_NUMBER}.": "😀 é [EMAIL], [CARD].",
        "x@10.0.0.1!": "[EMAIL]!",
        f"{long_text} 10.0.0.1": f"{long_text} [IP]",
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, *redactions, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS),
        "spans",
    )
    rows = collect_rows(redact(docs_df, detector), "doc_id")
    assert [(row["text"], row["n_chars"]) for row in rows[:3]] == [
        (text, len(text)) for text in redactions.values()
    ]
    assert rows[3:] == collect_rows(docs_df, "doc_id")[3:]

    annotated_rows = collect_rows(with_personal_data(docs_df, detector), "doc_id")
    assert [(span["start"], span["end"]) for span in annotated_rows[0]["spans"]] == [
        (4, 18),
        (20, 36),
    ]
    assert all(
        row["spans"] == [] and keeps_clashing_columns(row) for row in annotated_rows[3:]
    )
    assert redact(make_documents_df(spark), detector).collect() == []
