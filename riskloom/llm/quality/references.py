"""Per-language reference distributions of character classes and common words in prose."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.quality.histograms import (
    CHARACTER_CLASSES,
    plain_form,
    with_class_counts,
)
from riskloom.llm.texts import null_to_empty, word_count, words
from riskloom.operators.keyed import top_n_per_group


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of a language's character classes (in ``CHARACTER_CLASSES`` order) and most common words."""

    lang: str
    class_shares: Sequence[float]
    word_shares: Mapping[str, float]


def _parse_per_mille_frequencies(entries: str) -> dict[str, float]:
    return {
        word: int(count) / 1000 for word, count in map(str.split, entries.split(","))
    }


# Approximate values for edited prose: character-class proportions, and counts per 1,000 words for the top 20 words.
PROSE = (
    LanguageReference(
        "en",
        (0.770, 0.165, 0.028, 0.006, 0.029, 0.001, 0.001),
        _parse_per_mille_frequencies(
            "the 60, of 30, and 27, to 25, a 21, in 19, is 10, that 10, for 9, it 9, was 8, on 7, with 7, as 6, "
            "be 6, by 5, at 5, this 5, are 4, from 4"
        ),
    ),
    LanguageReference(
        "de",
        (0.775, 0.140, 0.050, 0.006, 0.027, 0.001, 0.001),
        _parse_per_mille_frequencies(
            "der 32, die 32, und 25, in 17, den 11, von 10, zu 10, das 10, mit 9, sich 8, des 7, auf 7, für 7, "
            "ist 7, im 7, dem 6, nicht 6, ein 6, eine 5, als 5"
        ),
    ),
    LanguageReference(
        "fr",
        (0.770, 0.160, 0.022, 0.006, 0.040, 0.001, 0.001),
        _parse_per_mille_frequencies(
            "de 50, la 27, le 22, et 20, les 18, à 17, des 16, en 13, un 11, du 11, une 9, que 9, est 8, pour 8, "
            "qui 7, dans 7, par 6, au 6, pas 5, sur 5"
        ),
    ),
    LanguageReference(
        "es",
        (0.777, 0.165, 0.025, 0.006, 0.025, 0.001, 0.001),
        _parse_per_mille_frequencies(
            "de 65, la 38, que 30, el 28, en 26, y 24, a 19, los 16, se 12, del 12, las 10, un 10, por 9, con 9, "
            "no 8, una 8, su 6, para 6, es 6, al 5"
        ),
    ),
)


def fit_references(
    trusted_docs: DataFrame, languages: Sequence[str], n_words: int = 20
) -> list[LanguageReference]:
    """Fit a reference for each of ``languages`` from the ``text`` of all trusted documents with that ``lang``.

    Languages with no words are omitted. Ties in word frequency are broken alphabetically.
    """
    docs = trusted_docs.filter(F.col("lang").isin(*languages)).select(
        "lang", null_to_empty("text").alias("text")
    )
    class_totals = F.array(
        *[F.sum(F.col("class_counts")[i]) for i in range(len(CHARACTER_CLASSES))]
    )
    totals_df = (
        with_class_counts(docs, F.col("text"))
        .groupBy("lang")
        .agg(class_totals.alias("classes"), F.sum(word_count("text")).alias("n_words"))
    )
    word_counts_df = (
        docs.select("lang", F.explode(words("text")).alias("word"))
        .groupBy("lang", plain_form(F.col("word")).alias("word"))
        .agg(F.count("*").alias("n"))
    )
    top_words_df = (
        top_n_per_group(word_counts_df, "lang", [F.desc("n"), F.asc("word")], n_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("words")
        )
    )
    return [
        LanguageReference(
            row.lang,
            tuple(count / sum(row.classes) for count in row.classes),
            {entry.word: entry.n / row.n_words for entry in row.words},
        )
        for row in sorted(totals_df.join(top_words_df, "lang").collect())
    ]
