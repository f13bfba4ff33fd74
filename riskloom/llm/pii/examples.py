"""Synthetic labelled sentences for training without an annotated corpus. All values are randomly generated.

Sentences mix PII and hard negatives with filler words. Each value may be preceded by a cue word.
"""

import string
from collections.abc import Callable
from random import Random
from typing import NamedTuple

from riskloom.llm.pii.candidates import extract_digits, iban_remainder, passes_luhn
from riskloom.llm.pii.features import CUES, NON_PII_CUES

# Each placeholder in a format template is replaced with a random character from its alphabet.
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "2345678",
    "&": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_FILLER_WORDS = "the of and to a in is it for was on with as by from or we you see our new please der die und de la".split()


def _with_check_digit(value: str) -> str:
    return next(
        value[:-1] + digit
        for digit in string.digits
        if passes_luhn(extract_digits(value[:-1]) + digit)
    )


def _with_wrong_check_digit(value: str) -> str:
    return value[:-1] + str((int(_with_check_digit(value)[-1]) + 3) % 10)


def _with_iban_check(value: str) -> str:
    return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"


class _FormatFamily(NamedTuple):
    """Pipe-delimited templates for a PII kind (``None`` for non-PII) and the probability of a preceding cue word."""

    kind: str | None
    formats: str
    cue_rate: float = 0.4
    finish: Callable[[str], str] = str


_FORMAT_FAMILIES = (
    _FormatFamily(
        "email",
        "?????@example.com|????.??????##@mail#.example.org|??+???@?????.example",
    ),
    _FormatFamily(
        "email",
        "????? [at] example [dot] com|????(at)example.org|?????? at example dot net|???.?? AT ??? DOT ??",
    ),
    _FormatFamily(
        "ip",
        "1##.##.1##.#|%#.#.##.1##|2001:db8:&&&&:&&&:&&&&:&&:&&&&:&&&&|2001:db8::&&&&|fe80::&&&:&&&&:&&&&",
    ),
    _FormatFamily(
        "card",
        "4###############|%###############|5### #### #### ####|4###-####-####-####|4###.####.####.####|"
        "37#############|34## ###### #####|36############",
        finish=_with_check_digit,
    ),
    _FormatFamily(
        "card", "4###############|5### #### #### ####", 1.0, _with_wrong_check_digit
    ),
    _FormatFamily(
        "phone",
        "+1 (%##) 555-####|(%##) 555-####|%##-555-####|%##.555.####|1-8##-555-####|+1 %## 555 ####",
    ),
    _FormatFamily(
        "phone", "+44 20 7946 0###|+49 30 #######|+33 % ## ## ## ##|+34%########"
    ),
    _FormatFamily(
        "phone",
        "0%# #######|0% ## ## ## ##|0%## ### ####|(0%#) ######|%##555####|555-####",
        1.0,
    ),
    _FormatFamily("ssn", "%##-%#-%###"),
    _FormatFamily("ssn", "%##%#%###|%## %# %###", 1.0),
    _FormatFamily(
        "iban",
        "DE00##################|DE00 #### #### #### #### ##|GB00 TEST #### #### #### ##|ES00####################",
        finish=_with_iban_check,
    ),
    _FormatFamily(
        "secret",
        f"{'&' * 40}|{'&' * 32}|{'&' * 64}|#{'*' * 23}|#{'*' * 39}|#{'*' * 42}=",
        1.0,
    ),
    _FormatFamily(
        "secret",
        f"AKIA#{'^' * 15}|ghp_#{'*' * 35}|sk-#{'*' * 39}|xoxb-{'#' * 11}-{'*' * 24}|"
        f"eyJ#{'*' * 20}.{'*' * 40}.{'*' * 43}|"
        f"-----BEGIN PRIVATE KEY-----\n{'*' * 64}\n{'*' * 30}==\n-----END PRIVATE KEY-----",
    ),
    _FormatFamily(
        None,
        "20##-0%-1#|0%.0%.19##|1#/0%/20##|20##-0%-2# 1#:3#:4#|1#:2#:3#|19##-20##|19## 19## 20## 20##",
    ),
    _FormatFamily(
        None,
        "%####|%######|%#######|%########|%#########|17########|16###########|%##-####|%####-####",
    ),
    _FormatFamily(
        None,
        "%,###,###.##|%## ### ###|%#.######|%.##############|%## %# %### %#|%##.###.###|%###.##",
    ),
    _FormatFamily(
        None,
        "978-#-####-####-#|978##########|%.##.####|%.#.%###.%#|9##.###.9##.##|%#.7##.#.#|&&:&&:&&:&&:&&:&&",
    ),
    _FormatFamily(
        None,
        "%###############|4###############|%### #### #### ####|4###-####-####-####|%##############|%#################",
        finish=_with_wrong_check_digit,
    ),
    _FormatFamily(
        None,
        f"{'&' * 40}|{'&' * 32}|{'&' * 64}|&&&&&&&&-&&&&-4&&&-a&&&-&&&&&&&&&&&&|{'#' * 24}|+% ###|+%#.##",
    ),
    _FormatFamily(
        None,
        f"{'?' * 20}|{'?' * 26}|A{'?' * 33}|?????/???????/????_??????|??????-????-???????-20##|{'*' * 28}",
    ),
)
_PASSWORD_FAMILY = _FormatFamily(
    "secret", "???????##|?#******|????#!?###|?#************|?#" + "&" * 38
)
_NON_PASSWORD_FAMILY = _FormatFamily(None, "????????|??????|???????_????")


def labelled_sentence(seed: int) -> dict:
    """Generate a synthetic ``text`` and its PII ``spans``, each with ``kind``, ``start`` and ``end``."""
    rng = Random(seed)
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        text += "".join(
            f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randint(0, 6))
        )
        if rng.random() < 0.08:
            family = rng.choice([_PASSWORD_FAMILY, _NON_PASSWORD_FAMILY])
            text += rng.choice(["password", "api_key", "token", "pwd"]) + rng.choice(
                [": ", "=", ' = "']
            )
        else:
            family = rng.choice(_FORMAT_FAMILIES)
            if rng.random() < family.cue_rate:
                text += rng.choice(CUES.get(family.kind, NON_PII_CUES)) + rng.choice(
                    [" ", ": ", " is ", ' = "']
                )
        template = rng.choice(family.formats.split("|"))
        value = family.finish(
            "".join(
                rng.choice(_PLACEHOLDERS.get(character, character))
                for character in template
            )
        )
        if family.kind:
            spans.append(
                {"kind": family.kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += (
            value + '"' * text.endswith('"') + rng.choice([" ", " ", ", ", ". ", "\n"])
        )
    return {"text": text, "spans": spans}
