import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm.quality import (
    PROSE,
    QualityRules,
    drop_low_quality,
    fit_references,
    with_quality_verdict,
)
from riskloom.llm.quality.histograms import jensen_shannon_distance
from riskloom.llm.texts import WORD
from tests.builders import column, collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    generate_low_quality_texts,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)


def compute_expected_counts(text: str) -> dict:
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def collect_quality_verdicts(docs_df, *quality_args) -> list[bool]:
    return [
        row["kept"]
        for row in collect_rows(with_quality_verdict(docs_df, *quality_args), "doc_id")
    ]


def test_counts_match_brute_force_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\n \n \nx\r\n<b>",
        "a b c a b c " * 20_000,
        prose(0, 60_000),
    ]
    texts += [
        "".join(rng.choices(["a", "b ", "c\n", "# ", " "], k=length))
        for length in range(0, 400, 7)
    ]
    for row in collect_rows(with_quality_verdict(make_documents_df(spark, *texts))):
        assert compute_expected_counts(row["text"] or "").items() <= row.items()


@pytest.mark.parametrize(
    ("counts", "shares", "distance"),
    [
        ([2, 6], [0.25, 0.75], 0),
        ([0, 5], [1.0, 0.0], 1),
        ([4, 0], [0.5, 0.5], math.sqrt(1.5 - 0.75 * math.log2(3))),
        ([0, 0], [0.5, 0.5], None),
    ],
)
def test_jensen_shannon_distance_matches_known_values(spark, counts, shares, distance):
    result_df = spark.range(1).select(
        jensen_shannon_distance(F.lit(counts), F.lit(sum(counts)), F.lit(shares))
    )
    assert result_df.first()[0] == pytest.approx(distance)


def test_keeps_prose_in_all_reference_languages_regardless_of_label(spark):
    languages = [reference.lang for reference in PROSE] * 15
    rows = [
        make_document(n, prose(n, 50 + 9 * n, lang), lang=[lang, None, "en"][n % 3])
        for n, lang in enumerate(languages)
    ]
    results = collect_rows(
        with_quality_verdict(make_documents_df(spark, *rows)), "doc_id"
    )
    assert [(row["kept"], row["reference_lang"]) for row in results] == [
        (True, lang) for lang in languages
    ]


def test_rejects_low_quality_texts(spark):
    assert (
        collect_quality_verdicts(
            make_documents_df(
                spark,
                *generate_low_quality_texts(1),
                *generate_low_quality_texts(2, 900),
                " ".join(map(str, range(200))),
            )
        )
        == [False] * 9
    )


def test_common_word_rule_skips_short_texts(spark):
    rare_words = [word for word in prose(3, 900).split() if len(word) > 5]
    docs_df = make_documents_df(spark, " ".join(rare_words[:60]), " ".join(rare_words))
    assert collect_quality_verdicts(docs_df) == [True, False]
    assert collect_quality_verdicts(
        docs_df, PROSE, QualityRules(min_words_for_common_words=10_000)
    ) == [True, True]


def test_unknown_language_is_exempt_until_reference_is_fitted(spark):
    unknown_lang_docs = [
        make_document(n, prose(n, 400)[::-1], lang="xx") for n in range(9)
    ]
    docs_df = make_documents_df(
        spark,
        unknown_lang_docs[0],
        make_document(1, generate_low_quality_texts(1)[0], lang="xx"),
    )
    [reference] = fit_references(
        make_documents_df(spark, *unknown_lang_docs, make_document(9, None, lang="yy")),
        ["xx", "yy"],
    )

    assert next(iter(reference.word_shares)) == "eht"
    assert sum(reference.class_shares) == pytest.approx(1)
    assert (
        collect_quality_verdicts(docs_df),
        collect_quality_verdicts(docs_df, [*PROSE, reference]),
    ) == ([True, True], [True, False])


def test_preserves_nulls_duplicates_and_conflicting_columns(spark):
    null_doc = dict.fromkeys(make_document(0, ""))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, *[null_doc | {"text": prose(1)}] * 2, null_doc), "kept"
    )
    results = collect_rows(with_quality_verdict(docs_df))
    assert [row["kept"] for row in results] == [True, True, False]
    assert all(map(keeps_clashing_columns, results))
    assert collect_rows(drop_low_quality(docs_df)) == collect_rows(docs_df)[:2]
    assert column(drop_low_quality(make_documents_df(spark)), "doc_id") == []


def test_filter_tokenizes_once_without_python_udf_or_shuffle(
    spark, small_dir, capsys, configure
):
    configure("spark.sql.debug.maxToStringFields", "1000")
    drop_low_quality(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(part) for part in ("regexp_extract_all(", "Python", "Exchange")
    ] == [1, 0, 0]
