"""PII detection and redaction: regexes generate candidate spans, and gradient-boosted trees classify them."""

from riskloom.llm.pii.detector import Detector, default_detector, fit_detector
from riskloom.llm.pii.redaction import redact, with_personal_data

__all__ = [
    "Detector",
    "default_detector",
    "fit_detector",
    "redact",
    "with_personal_data",
]
