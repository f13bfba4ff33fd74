"""Candidate span generators for PII. They favour recall, so spans can overlap and many are false positives.

Every pattern runs in linear time, because none restarts inside a character run that it has already failed to match.
"""

import ipaddress
import re
from collections.abc import Callable
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")


class Candidate(NamedTuple):
    """A span in code points, end exclusive. A ``certain`` span is treated as PII regardless of the model's score."""

    kind: str
    start: int
    end: int
    well_formed: bool
    certain: bool


class CandidateGenerator(NamedTuple):
    """A regex and a format validator for its matches, applied only to texts that match the ``gate`` prefilter.

    Well-formed matches from a ``strict`` generator are marked ``certain``.
    """

    kind: str
    gate: re.Pattern
    pattern: "re.Pattern | regex.Pattern"
    is_well_formed: Callable[[str], bool] = bool
    strict: bool = False


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_long_card(value: str) -> bool:
    return 16 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return (
        _is_long_card(value)
        or bool(re.fullmatch("3[47].{13}|3[068].{12}", digits))
        and passes_luhn(digits)
    )


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


def _is_national_phone(value: str) -> bool:
    return _is_phone(value) and value.lstrip("(").startswith("0")


def _is_ssn(value: str) -> bool:
    return bool(
        re.fullmatch("(?!000|666|9)...(?!00)..(?!0000)....", extract_digits(value))
    )


def _has_letters_and_digits(value: str) -> bool:
    return bool(re.search("[0-9]", value) and re.search("[A-Za-z]", value))


def _never_valid(_: str) -> bool:
    return False


_DIGIT = re.compile("[0-9]")
_AT_SIGN = re.compile("@")
_ASSIGNMENT = re.compile("[:=]")
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT) )"
_OBFUSCATED_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) )"

GENERATORS = (
    CandidateGenerator(
        "email",
        _AT_SIGN,
        regex.compile(
            rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        strict=True,
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
        strict=True,
    ),
    CandidateGenerator(
        "card", _DIGIT, re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_long_card, strict=True
    ),
    CandidateGenerator(
        "phone", _DIGIT, re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone, strict=True
    ),
    CandidateGenerator(
        "email",
        re.compile(r"[\[( ](?:(?:at|AT)[\])]|(?:dot|DOT)[\]) ])"),
        re.compile(
            rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_OBFUSCATED_AT}[A-Za-z0-9-]++(?:(?:{_OBFUSCATED_DOT}|\.)[A-Za-z0-9-]++){{1,4}}"
        ),
    ),
    CandidateGenerator(
        "ip",
        _ASSIGNMENT,
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        _is_ipv6,
    ),
    # The strict patterns greedily consume adjacent numbers. The following patterns stop at the end of their format.
    CandidateGenerator(
        "card", _DIGIT, re.compile(r"(?<![0-9])[0-9]{13,19}(?![0-9])"), _is_card
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        re.compile(
            r"(?<![0-9])(?=(?P<span>[0-9]{4}([ .-])(?:[0-9]{4}\2[0-9]{4}|[0-9]{6})\2[0-9]{4,5})(?![0-9]))"
        ),
        _is_card,
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        re.compile(
            r"(?<![\w+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
        ),
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        re.compile(
            r"(?<![\w+.,/-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,8}+){1,4}+(?!\w)"
        ),
        _is_national_phone,
    ),
    CandidateGenerator(
        "ssn",
        _DIGIT,
        re.compile(r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
        _is_ssn,
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        re.compile(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
        ),
        lambda value: iban_remainder(value) == 1,
    ),
    CandidateGenerator(
        "secret",
        _ASSIGNMENT,
        re.compile(
            r"""(?i:key|token|secret|password|passwd|pwd)["']? ?[:=] ?["']?(?P<span>[\w+/=~@#$%^&*!-]{6,}+)"""
        ),
        _has_letters_and_digits,
    ),
    CandidateGenerator(
        "secret",
        _DIGIT,
        re.compile(
            r"(?<![\w-])(?:(?:AKIA|ASIA|AIza|gh[opsu]_|xox[bp]-|sk-|sk_live_)[\w-]{16,}+|eyJ[\w-]++(?:\.[\w-]++){2})"
        ),
    ),
    CandidateGenerator(
        "secret",
        _DIGIT,
        re.compile(r"(?<![\w+/-])[A-Za-z0-9+/_-]{20,}+={0,2}(?!\w)"),
        _never_valid,
    ),
    CandidateGenerator(
        "secret",
        re.compile("PRIVATE KEY"),
        re.compile(
            r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----[\w\s+/=]++-----END [A-Z ]{0,12}PRIVATE KEY-----"
        ),
    ),
)

# Minimum candidate length. The shortest span that can be marked certain is an email address like a@b.c.
_MIN_LENGTH = 5


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidates in ``text``, deduplicated by kind and span and sorted by kind, then start offset."""
    matched_prefilters = {
        prefilter
        for prefilter in {generator.gate for generator in GENERATORS}
        if prefilter.search(text)
    }
    candidates: dict[tuple[int, int, int], Candidate] = {}
    for generator in GENERATORS:
        if generator.gate not in matched_prefilters:
            continue
        for match in generator.pattern.finditer(text):
            start, end = match.span(generator.pattern.groupindex.get("span", 0))
            if end - start >= _MIN_LENGTH:
                well_formed = generator.is_well_formed(text[start:end])
                candidate = Candidate(
                    generator.kind,
                    start,
                    end,
                    well_formed,
                    well_formed and generator.strict,
                )
                key = (KINDS.index(generator.kind), start, end)
                candidates[key] = max(candidate, candidates.get(key, candidate))
    return [candidates[key] for key in sorted(candidates)]
