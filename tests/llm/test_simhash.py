import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from riskloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from riskloom.llm.simhash.components import connected_components
from riskloom.llm.simhash.pivots import find_near_duplicate_edges, find_close_pairs
from riskloom.llm.texts import WORD
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)


def simhash_by_hand(text: str | None, width: int = 3) -> int:
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def find_pairs_within_hamming_distance(
    fingerprints: dict, max_distance: int = 3
) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def prints() -> list[int]:
    """Return signed fingerprints: random values, a chain with 1-5 bit flips per step, and a dense cluster."""
    rng = random.Random(2)

    def flip_random_bits(value: int, n_bits: int, n_high_bits: int = 64) -> int:
        return value ^ sum(
            1 << (63 - bit) for bit in rng.sample(range(n_high_bits), n_bits)
        )

    values = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(200):
        values.append(flip_random_bits(values[-1], rng.randint(1, 5)))
    values += [
        flip_random_bits(values[0], rng.randint(1, 7), n_high_bits=24)
        for _ in range(400)
    ]
    return np.unique(np.array(values, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_brute_force(spark, width):
    docs_df = make_documents_df(
        spark,
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b C a B c " * 50,
        prose(1),
        prose(2, 40_000),
    )
    for row in collect_rows(docs_df.withColumn("found", fingerprint("text", width))):
        assert row["found"] % 2**64 == simhash_by_hand(row["text"], width)


@pytest.mark.parametrize("n_pivots", [1, 32])
def test_pivot_pruning_keeps_all_close_pairs(prints, n_pivots):
    pivots = np.random.default_rng(0).integers(0, 2**64, n_pivots, np.uint64)
    pair_indices = find_close_pairs(
        np.zeros(len(prints), int), np.array(prints).view(np.uint64), pivots, 3
    )
    assert sorted(
        tuple(sorted(pair)) for pair in zip(*pair_indices)
    ) == find_pairs_within_hamming_distance(dict(enumerate(prints)))


@pytest.mark.parametrize(
    ("max_distance", "max_cell_rows"), [(3, 2048), (3, 40), (1, 40)]
)
def test_edges_preserve_connected_components_even_when_cells_are_split(
    spark, prints, configure, max_distance, max_cell_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    fingerprints_df = create_small_dataframe(
        spark, [{"fingerprint": value} for value in prints], {"fingerprint": "bigint"}
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, max_cell_rows=max_cell_rows
    ).collect()
    assert find_connected_components(prints, edges) == find_connected_components(
        prints, find_pairs_within_hamming_distance({p: p for p in prints}, max_distance)
    )


def test_connected_components_on_long_chain_star_and_isolated_edges(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 99)]
        + [(500, 501), (501, 500), (600, 601)]
    )
    edges_df = create_small_dataframe(
        spark,
        [{"left": a, "right": b} for a, b in edges],
        {"left": "bigint", "right": "bigint"},
    )
    labels = connected_components(edges_df).collect()
    nodes = {node for edge in edges for node in edge}
    assert (len(labels), len({label for _, label in labels})) == (len(nodes), 4)
    assert find_connected_components(nodes, labels) == find_connected_components(
        nodes, edges
    )


def test_groups_match_brute_force_for_exact_and_near_duplicates(spark):
    words = prose(5, 600).split()
    near_duplicates = [
        " ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 600, 20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[prose(6)] * 40,
        prose(6).upper(),
        *map(prose, range(10, 40)),
    ]
    fingerprints = dict(enumerate(map(simhash_by_hand, texts)))
    expected = {
        doc_id: min(group)
        for group in find_connected_components(
            fingerprints, find_pairs_within_hamming_distance(fingerprints)
        )
        for doc_id in group
    }

    actual = (
        near_duplicate_groups(make_documents_df(spark, *texts))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(actual) == sorted(expected.items())
    assert len(set(expected.values())) < len(set(fingerprints.values()))


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    ids_by_seed = {1: [7, 7, 9], 2: [None, 7], 3: [None, None]}
    rows = [
        make_document(doc_id, prose(seed), lang=None)
        for seed, ids in ids_by_seed.items()
        for doc_id in ids
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, *rows), "fingerprint")
    deduplicated_rows = collect_rows(drop_near_duplicates(docs_df))
    assert {row["text"]: row["doc_id"] for row in deduplicated_rows} == {
        prose(1): 7,
        prose(2): 7,
        prose(3): None,
    }
    assert [
        list(row) == docs_df.columns and keeps_clashing_columns(row)
        for row in deduplicated_rows
    ] == [True] * 3
    assert near_duplicate_groups(docs_df).count() == len(rows)


def test_deduplication_shuffles_texts_once(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(make_documents_df(spark, "one", "two")).explain()
    text_side_plan = capsys.readouterr().out.partition("LocalTableScan")[0]
    assert text_side_plan.count("Exchange") == 1


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark)).isEmpty()
