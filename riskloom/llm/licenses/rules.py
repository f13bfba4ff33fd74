"""Ordered license signature rules, loaded from ``signatures.txt``, which also documents their syntax."""

import re
from importlib import resources
from typing import NamedTuple

_HEADING_PATTERN = re.compile(
    r"\[(?P<priority>\d+) (?P<confidence>[\d.]+)(?P<pinned> pinned)?\]"
)
_PATTERN_MACROS = {
    "~": "(?: version | v | v| )",
    r" \.\.\. ": "(?: [^ ]++){0,12}? ",
    r"\blicense": "licen[sc]e",
}


class Rule(NamedTuple):
    """A word-level pattern, run only on texts containing one of its keywords. ``pinned`` matches are never suppressed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float
    pinned: bool = False


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse rule definitions, preserving their order."""
    rules, heading = [], None
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("["):
            heading = _HEADING_PATTERN.match(line)
        elif line and not line.startswith("#"):
            if not heading:
                raise ValueError(
                    f"no heading with a priority and a confidence stands above: {line}"
                )
            label, keywords, pattern = line.split(maxsplit=2)
            for macro, expansion in (
                () if heading["pinned"] else _PATTERN_MACROS.items()
            ):
                pattern = re.sub(macro, expansion, pattern)
            heading_fields = (
                int(heading["priority"]),
                float(heading["confidence"]),
                bool(heading["pinned"]),
            )
            rules.append(
                Rule(label, tuple(keywords.split(",")), pattern, *heading_fields)
            )
    return rules


RULES = tuple(
    parse_rules(
        resources.files(__package__)
        .joinpath("signatures.txt")
        .read_text(encoding="utf-8")
    )
)
