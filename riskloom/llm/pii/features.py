"""Format and context features for PII candidates."""

import math
import re
from collections import Counter

from riskloom.llm.pii.candidates import KINDS, Candidate

# Cue words that typically precede each PII kind, and those that precede non-PII numbers or codes.
CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "address", "client", "server", "login"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "payment",
        "carte",
        "kreditkarte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "cell",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "key",
        "apikey",
        "token",
        "secret",
        "password",
        "passwd",
        "pwd",
        "bearer",
        "credential",
    ),
}
NON_PII_CUES = tuple(
    "order invoice isbn serial tracking version build commit sha checksum hash uuid part ref ticket total price date "
    "timestamp page".split()
)

_CONTEXT_CHARS = 40
_CUE_WINDOW = 3
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d([./-])[01]?\d\1[0-3]?\d|[0-3]?\d([./-])[0-3]?\d\2(?:19|20)\d\d"
)


def extract_features(text: str, candidate: Candidate) -> list[float]:
    """Return the feature vector for a candidate in ``text``."""
    left_context = text[max(candidate.start - _CONTEXT_CHARS, 0) : candidate.start]
    return [
        *(candidate.kind == kind for kind in KINDS),
        candidate.well_formed,
        *_extract_format_features(text[candidate.start : candidate.end]),
        *_extract_context_features(
            candidate.kind,
            left_context,
            text[candidate.end : candidate.end + _CONTEXT_CHARS],
        ),
    ]


def _extract_format_features(value: str) -> list[float]:
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    digit_run_lengths = [len(run) for run in re.findall("[0-9]+", value)]
    return [
        len(value),
        sum(digit_run_lengths),
        len(digit_run_lengths),
        max(digit_run_lengths, default=0),
        sum(map(str.isalpha, value)) / len(value),
        -sum(p * math.log2(p) for p in char_frequencies),
        value.count(" "),
        value.count("-"),
        value.count("."),
        value[0] in "+(",
        bool(_DATE_PATTERN.match(value)),
    ]


def _extract_context_features(
    kind: str, left_context: str, right_context: str
) -> list[float]:
    preceding_words = _LETTERS_PATTERN.findall(left_context.lower())[::-1][:_CUE_WINDOW]

    def score_cue_proximity(cues: tuple[str, ...]) -> int:
        return next(
            (
                _CUE_WINDOW - distance
                for distance, word in enumerate(preceding_words)
                if word in cues
            ),
            0,
        )

    return [
        score_cue_proximity(CUES[kind]),
        score_cue_proximity(NON_PII_CUES),
        left_context.rstrip("\"' ").endswith(("=", ":")),
        bool(re.search(r"\w[./+-]?\Z", left_context[-2:])),
        bool(re.match(r"[./+-]?\w", right_context)),
    ]
