"""Character-class and word histograms, and the Jensen-Shannon distance for comparing distributions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import with_columns_computed_once
from riskloom.llm.texts import WHITESPACE_PATTERN

_LOWERCASE_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_CHARACTER_CLASS_PATTERNS = {
    "capital": r"[\p{Lu}\p{Lt}]+",
    "digit": r"\p{N}+",
    "punctuation": r"""[.,;:?¿'"()\p{Pd}\p{Pi}\p{Pf}]+""",
    "exclamation": r"[!¡]+",
}

# Letters from caseless scripts count as lowercase. Any character that matches no other class is a symbol.
CHARACTER_CLASSES = ("letter", "space", *_CHARACTER_CLASS_PATTERNS, "symbol")

_WORD_TRIM_CHARS = '.,;:?"()'


def count_matching_chars(text: Column | str, pattern: str) -> Column:
    """Count the code points in ``text`` matched by a regex."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast(
        "bigint"
    )


def with_class_counts(df: DataFrame, text: Column) -> DataFrame:
    """Add ``class_counts`` (one per character class) and ``marks`` (the text without lowercase letters or whitespace).

    Each step scans only the characters left by the previous step, which in prose is a small fraction of the text.
    """
    df = with_columns_computed_once(
        df,
        n_code_points=F.length(text),
        unlettered=F.regexp_replace(text, _LOWERCASE_PATTERN, ""),
    )
    df = with_columns_computed_once(
        df, marks=F.regexp_replace("unlettered", WHITESPACE_PATTERN, "")
    )
    counts = F.array(
        F.col("n_code_points") - F.length("unlettered"),
        F.length("unlettered") - F.length("marks"),
        *[
            count_matching_chars("marks", pattern)
            for pattern in _CHARACTER_CLASS_PATTERNS.values()
        ],
        F.length(
            F.regexp_replace("marks", "|".join(_CHARACTER_CLASS_PATTERNS.values()), "")
        ),
    )
    return with_columns_computed_once(df, class_counts=counts).drop("unlettered")


def plain_form(word: Column) -> Column:
    """Normalise a word for reference lookups by trimming surrounding punctuation and lowercasing it."""
    return F.lower(F.btrim(word, F.lit(_WORD_TRIM_CHARS)))


def word_counts(normalised_words: Column, vocabulary: Column) -> Column:
    """Count the occurrences of each vocabulary word."""
    return F.transform(
        vocabulary,
        lambda word: F.size(normalised_words)
        - F.size(F.array_remove(normalised_words, word)),
    )


def total(numbers: Column) -> Column:
    """Sum the elements of an array column."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def jensen_shannon_distance(counts: Column, n: Column, shares: Column) -> Column:
    """Return the Jensen-Shannon distance between ``counts``, which sum to ``n``, and the distribution ``shares``.

    The result ranges from 0 (identical) to 1 (disjoint), and is null if ``n`` is 0.
    """

    def compute_kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.ln(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        counts,
        shares,
        lambda count, q: compute_kl_term(count / n, q) + compute_kl_term(q, count / n),
    )
    return F.when(
        n > 0, F.sqrt(F.greatest(total(terms), F.lit(0.0)) / (2 * math.log(2)))
    )
