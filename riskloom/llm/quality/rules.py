"""Filter out text that is too short, repetitive, or far from its language reference. Single scan, no shuffle."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.quality import histograms
from riskloom.llm.quality.references import PROSE, LanguageReference
from riskloom.llm.rows import (
    with_columns_computed_once,
    input_col,
    restore_input_columns,
    prefix_input_columns,
)
from riskloom.llm.texts import WORD, as_text, null_to_empty, words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "reference_lang",
    "class_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Short texts deviate from their language reference because of sampling noise. Each histogram check therefore
    requires a minimum length, and its threshold is relaxed by ``chance_margin`` times the divergence expected from
    sampling noise at that text's length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.18
    min_chars_for_classes: int = 200
    max_word_distance: float = 0.28
    min_words_for_common_words: int = 100
    chance_margin: float = 1.5


def with_quality_verdict(
    docs: DataFrame,
    references: Sequence[LanguageReference] = PROSE,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add a ``kept`` flag for whether ``text`` passes the quality rules, along with the underlying metrics.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and ``SYMBOL_PATTERN`` matches.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by repeated trigrams.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``reference_lang``: the language with the most common-word matches, counting distinct words. ``lang``, if
      present, breaks ties.
    - ``class_distance``, ``word_distance``: Jensen-Shannon distances from that language's character-class and
      common-word distributions; null if the text has no characters or no words, respectively.

    Null text is treated as empty and fails the length check. Only the base rules apply to documents whose ``lang``
    has no reference. Rows are evaluated independently, so duplicate rows get identical results and empty input gives
    empty output. Text is never truncated. Input columns are preserved unless a result column has the same name.
    """
    return restore_input_columns(
        _evaluate_rules(docs, references, rules), *RESULT_COLUMNS
    )


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] = PROSE,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the documents that pass ``with_quality_verdict``, with only their input columns."""
    return restore_input_columns(
        _evaluate_rules(docs, references, rules).filter("kept")
    )


def _evaluate_rules(
    docs: DataFrame, references: Sequence[LanguageReference], rules: QualityRules
) -> DataFrame:
    if not references:
        raise ValueError("at least one language reference is needed")
    text = null_to_empty(input_col("text"))
    lang = as_text(input_col("lang") if "lang" in docs.columns else F.lit(None))
    metrics_df = _with_distances(
        _with_counts(prefix_input_columns(docs), text), lang, references
    )

    def exceeds_threshold(
        distance_col: str,
        shares_col: str,
        length_col: str,
        min_length: int,
        threshold: float,
    ) -> Column:
        expected_divergence = (F.size(shares_col) - 1) / (
            8 * math.log(2) * F.col(length_col)
        )
        adjusted_threshold = F.sqrt(
            threshold**2 + rules.chance_margin * expected_divergence
        )
        return F.when(
            F.col(length_col) >= max(min_length, 1),
            F.col(distance_col) > adjusted_threshold,
        ).otherwise(False)

    is_char_outlier = exceeds_threshold(
        "class_distance",
        "class_shares",
        "n_code_points",
        rules.min_chars_for_classes,
        rules.max_class_distance,
    )
    is_word_outlier = exceeds_threshold(
        "word_distance",
        "word_shares",
        "n_words",
        rules.min_words_for_common_words,
        rules.max_word_distance,
    )
    has_reference = lang.isNull() | lang.isin(
        [reference.lang for reference in references]
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & ~(has_reference & (is_char_outlier | is_word_outlier))
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def _with_counts(df: DataFrame, text: Column) -> DataFrame:
    df = with_columns_computed_once(
        histograms.with_class_counts(df, text), words=words(text)
    )
    df = with_columns_computed_once(df, windows=_sorted_ngrams(F.col("words")))
    df = with_columns_computed_once(
        df,
        repeat_starts=_repeated_ngram_starts(F.col("windows")),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
    )
    repeat_positions = F.flatten(
        F.transform(
            "repeat_starts",
            lambda start: F.sequence(start, start + REPEAT_NGRAM_SIZE - 1),
        )
    )
    return with_columns_computed_once(
        df,
        n_words=F.size("words").cast("bigint"),
        word_chars=F.col("n_code_points")
        - F.col("class_counts")[histograms.CHARACTER_CLASSES.index("space")],
        n_symbols=histograms.count_matching_chars("marks", SYMBOL_PATTERN),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast(
            "bigint"
        ),
        n_repeat_words=F.size(F.array_distinct(repeat_positions)).cast("bigint"),
    )


def _sorted_ngrams(text_words: Column) -> Column:
    """Return all word n-grams with their ``start`` positions, sorted so that duplicates are adjacent."""
    n_ngrams = F.greatest(F.size(text_words) - (REPEAT_NGRAM_SIZE - 1), F.lit(0))
    shifted_words = [
        F.slice(text_words, shift + 1, n_ngrams).alias(f"word{shift}")
        for shift in range(REPEAT_NGRAM_SIZE)
    ]
    starts = F.slice(F.sequence(F.lit(0), n_ngrams), 1, n_ngrams)
    return F.sort_array(F.arrays_zip(*shifted_words, starts.alias("start")))


def _repeated_ngram_starts(ngrams: Column) -> Column:
    """Return the start positions of repeated n-grams in a sorted array. A position may appear twice."""

    def equals_previous(index: Column) -> Column:
        is_equal = index > 0
        for shift in reversed(range(REPEAT_NGRAM_SIZE)):
            is_equal &= (
                F.get(ngrams, index)[f"word{shift}"]
                == F.get(ngrams, index - 1)[f"word{shift}"]
            )
        return is_equal

    duplicate_indices = F.filter(F.sequence(F.lit(0), F.size(ngrams)), equals_previous)
    return F.flatten(
        F.transform(
            duplicate_indices,
            lambda i: F.array(ngrams[i - 1]["start"], ngrams[i]["start"]),
        )
    )


def _with_distances(
    df: DataFrame, lang: Column, references: Sequence[LanguageReference]
) -> DataFrame:
    vocabulary = sorted(
        {word for reference in references for word in reference.word_shares}
    )
    df = with_columns_computed_once(
        df,
        common=F.filter(
            F.transform("words", histograms.plain_form), lambda w: w.isin(vocabulary)
        ),
    )
    df = with_columns_computed_once(df, present=F.array_distinct("common"))
    candidates = F.array(
        *[_reference_candidate(reference, lang) for reference in references]
    )
    df = df.select("*", F.inline(F.array(F.array_max(candidates))))
    df = with_columns_computed_once(
        df, word_counts=histograms.word_counts(F.col("common"), F.col("listed"))
    )
    counts_with_oov = F.concat(
        "word_counts",
        F.array(F.col("n_words") - histograms.total(F.col("word_counts"))),
    )
    distance = histograms.jensen_shannon_distance
    return with_columns_computed_once(
        df,
        class_distance=distance(
            F.col("class_counts"), F.col("n_code_points"), F.col("class_shares")
        ),
        word_distance=distance(counts_with_oov, F.col("n_words"), F.col("word_shares")),
    )


def _reference_candidate(reference: LanguageReference, lang: Column) -> Column:
    """Build a reference struct with its ranking fields first. ``word_shares`` ends with an out-of-vocabulary bucket."""
    vocabulary = F.lit(list(reference.word_shares))
    frequencies = list(reference.word_shares.values())
    return F.struct(
        F.size(F.array_intersect("present", vocabulary)).alias("n_present"),
        lang.eqNullSafe(reference.lang).alias("declared"),
        F.lit(reference.lang).alias("reference_lang"),
        F.lit(list(reference.class_shares)).alias("class_shares"),
        vocabulary.alias("listed"),
        F.lit([*frequencies, max(1 - sum(frequencies), 0.0)]).alias("word_shares"),
    )
