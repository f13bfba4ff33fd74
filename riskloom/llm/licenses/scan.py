"""Match license signature rules against documents in a single scan with no shuffle."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.licenses.rules import RULES, Rule
from riskloom.llm.rows import input_col, restore_input_columns, prefix_input_columns
from riskloom.llm.texts import make_text_udf

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map every other byte to a space.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_DETECTION_FIELDS = "start: bigint, end: bigint, label: string, priority: int, confidence: double, pinned: boolean"


class Detection(NamedTuple):
    """A rule match, with 0-based word offsets and an exclusive end."""

    start: int
    end: int
    label: str
    priority: int
    confidence: float
    pinned: bool


class LicenseScanner:
    """A rule matcher that uses a keyword index to select candidate rules."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated: dict[bytes, list[int]] = {}
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated.setdefault(keyword.encode(), []).append(rule_id)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the text's word count and the detections that remain after overlap resolution."""
        words = text.translate(_NORMALISATION_TABLE).split()
        rule_ids = sorted(
            {
                rule_id
                for keyword in self._gated.keys() & words
                for rule_id in self._gated[keyword]
            }
        )
        return len(words), (
            resolve_overlaps(list(self._matches(words, rule_ids))) if rule_ids else []
        )

    def _matches(self, words: list[bytes], rule_ids: list[int]) -> Iterator[Detection]:
        padded_text = b" ".join([b"", *words, b""])
        space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
        for rule_id in rule_ids:
            rule = self._rules[rule_id]
            for match in self._patterns[rule_id].finditer(padded_text):
                start, end = space_offsets.searchsorted(match.span()).tolist()
                yield Detection(
                    start, end, rule.label, rule.priority, rule.confidence, rule.pinned
                )


def resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Drop suppressed detections and return the rest in text order. The input must be in rule order.

    Detections are processed by descending priority, then descending length, then rule order. An unpinned detection
    is dropped if it is contained in an accepted one or overlaps an accepted one of higher priority. Pinned detections
    are always kept and can still suppress others.
    """
    accepted: list[Detection] = []
    accepted_by_position: dict[int, list[Detection]] = {}
    for candidate in sorted(detections, key=lambda d: (-d.priority, d.start - d.end)):
        overlapping = {
            other
            for pos in range(candidate.start, candidate.end)
            for other in accepted_by_position.get(pos, ())
        }
        if candidate.pinned or not any(
            other.priority > candidate.priority
            or other.start <= candidate.start
            and candidate.end <= other.end
            for other in overlapping
        ):
            accepted.append(candidate)
            for pos in range(candidate.start, candidate.end):
                accepted_by_position.setdefault(pos, []).append(candidate)
    return sorted(accepted)


def with_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan ``text`` and add ``n_words``, ``detections``, their sorted ``labels`` and the highest confidence as ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters. Null or empty text has no words, no detections
    and a score of 0; long texts are scanned in full. Rows are processed independently, so duplicates get identical
    results and empty input produces an empty result. Input columns are preserved unless an output column has the
    same name.
    """
    scan_udf = make_text_udf(
        LicenseScanner(rules).scan,
        f"n_words bigint, detections array<struct<{_DETECTION_FIELDS}>>",
    )
    scanned = (
        prefix_input_columns(docs)
        .withColumn("found", scan_udf(input_col("text")))
        .select("*", "found.*")
    )
    summary_cols = {
        "labels": F.array_sort(F.array_distinct("detections.label")),
        "score": F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)),
    }
    return restore_input_columns(
        scanned.withColumns(summary_cols), "n_words", "detections", *summary_cols
    )
