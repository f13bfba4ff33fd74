import re
from re import _parser

import pytest

from riskloom.llm.licenses import RULES, parse_rules, with_licenses
from riskloom.llm.licenses.scan import LicenseScanner
from tests.builders import collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)

SCANNER = LicenseScanner(RULES)


def labels(text: str, scanner: LicenseScanner = SCANNER) -> list[str]:
    return sorted(detection.label for detection in scanner.scan(text.encode())[1])


def spellings(parsed_pattern) -> list[str]:
    """Generate one matching string for each combination of a parsed regex's alternatives and optional parts."""
    expansions = [""]
    for opcode, argument in parsed_pattern:
        match opcode.name:
            case "LITERAL":
                suffixes = [chr(argument)]
            case "NOT_LITERAL":
                suffixes = ["x"]
            case "RANGE":
                suffixes = [chr(argument[0])]
            case "IN":
                suffixes = [
                    suffix for member in argument for suffix in spellings([member])
                ]
            case "BRANCH":
                suffixes = [
                    suffix for branch in argument[1] for suffix in spellings(branch)
                ]
            case "SUBPATTERN":
                suffixes = spellings(argument[-1])
            case _:
                suffixes = spellings(argument[-1]) + [""] * (argument[0] == 0)
        expansions = [prefix + suffix for prefix in expansions for suffix in suffixes]
    return expansions


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 300
    for rule in RULES:
        single_rule_scanner = LicenseScanner([rule])
        for text in spellings(_parser.parse(rule.pattern)):
            assert re.fullmatch(rule.pattern, text)
            assert labels(text, single_rule_scanner) == [rule.label], (rule, text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under the MIT-License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0", ["apache", "apache-2.0"]),
        ("the GNU Lesser General Public License v2.1", ["gpl", "lgpl-2.1"]),
        ("the GNU Lesser General Public Licence", ["lgpl"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0"]),
        ("SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("CC BY-NC-SA 4.0, not CC BY 4.0", ["cc-by", "cc-by-nc-sa"]),
        ("https://creativecommons.org/licenses/by-nc-nd/3.0/", ["cc-by-nc-nd"]),
        ("Creative Commons Attribution-ShareAlike", ["cc-by-sa"]),
        ("© 2020. Tous droits réservés.", ["all-rights-reserved"]),
        (
            "They admit licenses; the summit license; an apache, licensed to fly, took artistic license.",
            [],
        ),
    ],
)
def test_notices_get_their_most_specific_labels(text, expected):
    assert labels(text) == expected


def test_overlaps_are_resolved_by_priority_containment_and_order():
    rules_text = """
        [9 0.9]
        strong  c  c d
        [5 0.5]
        outer   a  a b( c)?
        twin    a  a b( c)?
        inner   b  b
        beside  b  b x
        [1 0.1 pinned]
        pinned  d  d
    """
    scanner = LicenseScanner(parse_rules(rules_text))
    assert labels("a b x", scanner) == ["beside", "outer"]
    assert labels("a b c d", scanner) == ["inner", "pinned", "strong"]


def test_scans_full_text_and_detects_nothing_in_edge_cases(spark):
    texts = [
        prose(1, 50_000) + " mit\nLICENSE",
        "mit license " * 5000,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_rows(
        with_licenses(
            with_conflicting_columns(make_documents_df(spark, *texts), "score")
        ),
        "doc_id",
    )
    assert [
        (detection["start"], detection["end"]) for detection in rows[0]["detections"]
    ] == [(50_000, 50_002)]
    assert (len(rows[1]["detections"]), rows[1]["labels"], rows[1]["score"]) == (
        5000,
        ["mit"],
        0.8,
    )
    assert [row["n_words"] for row in rows[2:8]] == [0, 0, 0, 1, 2, 2]
    assert all(
        (row["labels"], row["score"]) == ([], 0) and keeps_clashing_columns(row)
        for row in rows[2:]
    )
    assert with_licenses(make_documents_df(spark)).collect() == []
