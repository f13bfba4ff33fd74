"""Tests for reply trees and the chat template. All turns are synthetic."""

import math
import random
from hashlib import sha256
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from riskloom.llm.chat import (
    ChatTemplate,
    best_paths,
    chain_turns,
    format_conversations,
)
from riskloom.llm.plans.conversations import compute_conversation_digests
from riskloom.sources.workspace import create_small_dataframe
from tests.builders import collect_rows
from tests.llm.builders import EDGE_CASE_TEXTS, prose, with_conflicting_columns

CONTENT_FIELDS = {"role": "string", "text": "string"}
TURNS_SCHEMA = {"conv_id": "bigint", "turn": "int", **CONTENT_FIELDS}
MESSAGES_SCHEMA = {
    "tree_id": "bigint",
    "message_id": "int",
    "parent_id": "int",
    "score": "double",
    **CONTENT_FIELDS,
}


def table(spark, schema: dict, *rows: tuple):
    return with_conflicting_columns(
        create_small_dataframe(spark, [dict(zip(schema, row)) for row in rows], schema),
        "position",
    )


def group_texts_by_path(paths_df) -> dict[tuple, list[str]]:
    texts_by_path = {}
    for row in collect_rows(paths_df, "position"):
        texts_by_path.setdefault((row["tree_id"], row["path_rank"]), []).append(
            row["text"]
        )
    return texts_by_path


def test_best_paths_match_brute_force_on_random_deep_and_wide_trees(spark):
    rng = random.Random(3)
    parent_selectors = [
        lambda n: rng.randrange(n),
        lambda n: max(n - rng.choice([1, 1, 1, 2]), 0),
        lambda n: 0,
    ]
    rows, expected = [], {}
    for tree_id, select_parent in enumerate(parent_selectors):
        parents = {0: None} | {n: select_parent(n) for n in range(1, 40)}
        scores = {n: float(rng.randrange(3)) for n in parents}
        paths = {}
        for n, parent in parents.items():
            paths[n] = [*paths.get(parent, []), n]
            rows.append((tree_id, n, parent, scores[n], "user", str(n)))
        leaves = parents.keys() - parents.values()
        ranked = sorted(
            leaves,
            key=lambda leaf: (
                -fmean(map(scores.get, paths[leaf])),
                -len(paths[leaf]),
                leaf,
            ),
        )
        expected |= {
            (tree_id, rank): list(map(str, paths[leaf]))
            for rank, leaf in enumerate(ranked[:4], start=1)
        }
    assert (
        group_texts_by_path(
            best_paths(table(spark, MESSAGES_SCHEMA, *rows), paths_per_tree=4)
        )
        == expected
    )


def test_best_paths_treats_orphans_as_roots_drops_cycles_and_deduplicates_ids(spark):
    rows = [
        (None, 1, 99, None, "user", "orphan"),
        (None, 2, 1, math.nan, "assistant", "worse copy"),
        *[(None, 2, 1, 1.0, "assistant", "better copy")] * 2,
        (None, None, 2, 9.0, "user", "no id"),
        *[
            (5, message_id, parent_id, 0.0, "user", "circle")
            for message_id, parent_id in [(1, 2), (2, 3), (3, 1), (4, 3), (6, 6)]
        ],
    ]
    assert group_texts_by_path(best_paths(table(spark, MESSAGES_SCHEMA, *rows), 9)) == {
        (None, 1): ["orphan", "better copy"]
    }


def test_every_row_becomes_a_turn_and_loss_spans_cover_only_assistant_text(spark):
    rows = [
        (1, None, None, "last"),
        (1, 7, "assistant", "é😀</s>"),
        (1, 8, "assistant", None),
    ]
    rows += [(1, 0, "user", "a")] * 2
    [row] = collect_rows(
        format_conversations(chain_turns(table(spark, TURNS_SCHEMA, *rows)))
    )
    assert row["formatted"] == (
        "<s>[ROLE]user[/ROLE]a</s>" * 2
        + "<s>[ROLE]assistant[/ROLE]é😀<\\/s></s><s>[ROLE]assistant[/ROLE]</s><s>[ROLE][/ROLE]last</s>"
    )
    assert [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
    ] == ["é😀<\\/s>", ""]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|says|>", "<|end|>", ("<<<",))],
)
def test_adversarial_turns_round_trip_and_cannot_inject_markers(spark, template):
    rng = random.Random(5)
    fragments = [*template.control_strings, *"\\\\<[\n$", "/s>", "😀", "$1"]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 40_000),
        *("".join(rng.choices(fragments, k=6)) for _ in range(91)),
    ]
    rows = [
        (n // 4, n, "assistant" if n % 2 else texts[-n], text)
        for n, text in enumerate(texts)
    ]
    turns_df = table(spark, TURNS_SCHEMA, *rows)
    parsed_df = format_conversations(chain_turns(turns_df), template).withColumns(
        {
            "turns": template.parse("formatted"),
            "trained": template.text_under_mask("formatted", "loss_spans"),
        }
    )
    actual = collect_rows(parsed_df, "tree_id")
    assert [tuple(turn.values()) for row in actual for turn in row["turns"]] == [
        (r or "", t or "") for *_, r, t in rows
    ]
    assert "".join(row["trained"] for row in actual) == "".join(texts[1::2])
    for [escaped] in turns_df.select(template.escape(F.col("text"))).collect():
        assert not any(marker in escaped for marker in template.control_strings)


@pytest.fixture
def lopsided():
    """Return ordered, skewed turns: one conversation has most of them, and another exactly fills an eight-turn part."""
    lengths = {None: 9, 1: 1, 2: 61, 3: 8}
    roles = ["user", "assistant"]
    return [
        (conv_id, n, roles[n % 2], f"é{n}</s>")
        for conv_id, length in lengths.items()
        for n in range(length)
    ]


def test_long_conversation_is_split_into_parts_losslessly(spark, lopsided, many_slices):
    formatted_df = format_conversations(
        chain_turns(table(spark, TURNS_SCHEMA, *reversed(lopsided))), turns_per_part=8
    )
    parts = collect_rows(formatted_df.filter("tree_id = 2"), "part")
    assert [(row["part"], row["n_parts"]) for row in parts] == [
        (n, 8) for n in range(1, 9)
    ]
    assert [row["formatted"].count("</s>") for row in parts] == [8] * 7 + [5]
    expected = "".join(
        f"<s>[ROLE]{role}[/ROLE]é{n}<\\/s></s>"
        for conv_id, n, role, _ in lopsided
        if conv_id == 2
    )
    assert "".join(row["formatted"] for row in parts) == expected


def test_digests_accumulate_across_parts_and_batches(
    spark, lopsided, many_slices, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    digests = collect_rows(
        compute_conversation_digests(
            table(spark, TURNS_SCHEMA, *reversed(lopsided)), turns_per_part=8
        )
    )
    assert len(digests) == 4
    for row in digests:
        turns = [
            (role, text)
            for conv_id, _, role, text in lopsided
            if conv_id == row["conv_id"]
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(chain_turns(table(spark, TURNS_SCHEMA))).collect() == []
    assert compute_conversation_digests(table(spark, TURNS_SCHEMA)).collect() == []


def test_rejects_zero_turns_per_part(spark):
    with pytest.raises(ValueError, match="at least one turn"):
        format_conversations(table(spark, MESSAGES_SCHEMA), turns_per_part=0)


def test_rejects_marker_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(role_end="\n")
