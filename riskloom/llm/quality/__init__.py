"""Heuristic quality filters that check whether text resembles prose, using only built-in Spark functions."""

from riskloom.llm.quality.references import PROSE, LanguageReference, fit_references
from riskloom.llm.quality.rules import (
    QualityRules,
    drop_low_quality,
    with_quality_verdict,
)

__all__ = [
    "PROSE",
    "LanguageReference",
    "QualityRules",
    "drop_low_quality",
    "fit_references",
    "with_quality_verdict",
]
