import random
from collections import Counter

import pytest

from riskloom.llm.mixing import mix_corpus, assign_cyclic_weights, with_mix_shares
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import collect_rows
from tests.llm.builders import (
    make_document,
    make_documents_df,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)

SOURCE_WEIGHTS = {
    "big": 1.0,
    "mid": 2.0,
    "tiny": 5.0,
    "blank": 1.0,
    None: 0.5,
    "unwanted": 0.0,
}


def make_weights_df(spark, weights: dict):
    rows = [{"source": source, "weight": weight} for source, weight in weights.items()]
    return create_small_dataframe(spark, rows, {"source": "string", "weight": "double"})


def compute_expected_targets(sizes: Counter, volume: float, max_epochs: float) -> dict:
    fixed_targets = {source: 0 for source in sizes if not SOURCE_WEIGHTS.get(source)}
    while True:
        remaining_budget, uncapped_sources = (
            volume * sizes.total() - sum(fixed_targets.values()),
            sizes.keys() - fixed_targets.keys(),
        )
        targets = {
            source: remaining_budget
            * SOURCE_WEIGHTS[source]
            / sum(map(SOURCE_WEIGHTS.get, uncapped_sources))
            for source in uncapped_sources
        }
        capped_targets = {
            source: max_epochs * sizes[source]
            for source in uncapped_sources
            if targets[source] > max_epochs * sizes[source]
        }
        if not capped_targets:
            return fixed_targets | targets
        fixed_targets |= capped_targets


def count_words_by(key: str, rows: list[dict]) -> Counter:
    counts = Counter()
    for row in rows:
        counts[row[key]] += len((row["text"] or "").split())
    return counts


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(4)
    sources = (
        ["big"] * 300
        + ["mid"] * 90
        + ["tiny"] * 3
        + [None] * 60
        + ["unwanted", "unlisted"]
    )
    documents = [
        make_document(n, prose(n, rng.randint(0, 40)), source=source)
        for n, source in enumerate(sources)
    ]
    return [
        *documents,
        make_document(900, None, source="blank"),
        make_document(901, prose(0, 9000), source="big"),
    ]


@pytest.mark.parametrize(("volume", "max_epochs"), [(1.5, 2), (0.3, 3.5), (9, 2)])
def test_each_source_contributes_its_target_word_count(
    spark, rows, many_slices, volume, max_epochs
):
    shares = collect_rows(
        with_mix_shares(
            make_documents_df(spark, *rows),
            make_weights_df(spark, SOURCE_WEIGHTS),
            volume,
            max_epochs,
        )
    )
    sizes = count_words_by("source", rows)
    assert len(shares) == len(rows)
    for source, target in compute_expected_targets(sizes, volume, max_epochs).items():
        source_rows = [row for row in shares if row["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
        epochs = [row["taken"] / row["size"] for row in source_rows if row["size"]]
        assert max(epochs, default=0) - min(epochs, default=0) <= 1
        assert sum(not n_epochs.is_integer() for n_epochs in epochs) <= 1


def test_mix_matches_allocated_word_counts_regardless_of_row_order(spark, rows):
    weights_df = make_weights_df(spark, SOURCE_WEIGHTS)
    shares = collect_rows(
        with_mix_shares(make_documents_df(spark, *rows), weights_df, 1.2, 2)
    )
    shuffled_df = with_conflicting_columns(
        make_documents_df(spark, *reversed(rows)).repartition(3), "size"
    )
    mixed_rows = collect_rows(mix_corpus(shuffled_df, weights_df, 1.2, 2))

    assert count_words_by("doc_id", mixed_rows) == Counter(
        {row["doc_id"]: row["taken"] for row in shares}
    )
    texts_by_id = {row["doc_id"]: row["text"] for row in rows}
    assert all(
        texts_by_id[row["doc_id"]].startswith(row["text"])
        and row["n_chars"] == len(row["text"])
        for row in mixed_rows
    )
    assert list(mixed_rows[0]) == shuffled_df.columns and all(
        map(keeps_clashing_columns, mixed_rows)
    )


def test_duplicate_rows_split_remaining_budget_evenly(spark):
    docs_df = make_documents_df(spark, *[make_document(None, prose(1, 10))] * 3)
    shares_df = with_mix_shares(docs_df, make_weights_df(spark, {"web": 1.0}), 1.5, 2)
    assert [row["taken"] for row in collect_rows(shares_df)] == [15] * 3


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "null", "ｆ", "\U0001d41f", None]
    docs_df = make_documents_df(
        spark, *[make_document(0, "", source=source) for source in sources * 2]
    )
    assert dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect()) == dict(
        zip(sources, (5, 2, 1) * 3)
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_corpus(
        make_documents_df(spark),
        assign_cyclic_weights(make_documents_df(spark), [1]),
        1.5,
        2,
    ).isEmpty()
