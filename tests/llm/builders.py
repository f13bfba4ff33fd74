"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.quality import PROSE
from riskloom.sources.workspace import create_small_dataframe

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a b c\x1cd\x85e",
    "😀 É́ İ ß 漢字 \x00",
    "\\ \" '",
]

# Names that operators use for their internal columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "words",
    "key",
    "salt",
    "draw",
    "identity",
    "edited",
    "found",
    "place",
    "epoch",
    "a.b",
    "odd `name`",
]


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "web",
        "n_chars": text and len(text) or 0,
    } | overrides


def make_documents_df(spark, *rows: dict | str | None) -> DataFrame:
    """Build a documents DataFrame from row dicts or plain texts, which use their zero-based position as ID."""
    documents = [
        row if isinstance(row, dict) else make_document(i, row)
        for i, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, documents, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ],
    )


def keeps_clashing_columns(row: dict) -> bool:
    return all(row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES)


def prose(seed: int, n_words: int = 150, lang: str = "en") -> str:
    """Generate sentences that mix a language's common words with random pseudowords."""
    rng = random.Random(seed)
    [word_frequencies] = [
        reference.word_shares for reference in PROSE if reference.lang == lang
    ]

    def sample_word() -> str:
        if rng.random() < sum(word_frequencies.values()):
            return rng.choices(list(word_frequencies), list(word_frequencies.values()))[
                0
            ]
        return "".join(
            rng.choice("bdgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    words = [sample_word() for _ in range(n_words)]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def generate_low_quality_texts(seed: int, n_words: int = 150) -> list[str]:
    """Generate four low-quality variants of a text: all caps, symbol-heavy, menu-like and repetitive."""
    words = prose(seed, n_words).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:4] for _ in range(n_words // 4)),
    ]
