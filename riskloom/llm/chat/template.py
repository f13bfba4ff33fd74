"""Render conversations with a chat template, escaping content so it cannot be mistaken for a control string."""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.chat.reply_trees import best_paths
from riskloom.llm.texts import null_to_empty

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    The loss mask covers the text of ``trained_role`` turns. Roles and texts are escaped by doubling backslashes and
    inserting a backslash after the first character of every delimiter and ``reserved`` string, so that a tokenizer
    no longer matches it.
    """

    turn_start: str = "<s>[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[ROLE]", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(string) < 2 or "\\" in string for string in self.control_strings):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The delimiters and reserved strings, which never appear in escaped text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column | str) -> Column:
        """Escape control strings and backslashes. Null becomes an empty string."""
        pattern = "|".join(
            re.escape(string) for string in (*self.control_strings, "\\")
        )
        return F.regexp_replace(null_to_empty(text), f"(?s)(?={pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(
                F.substr(turn, F.lit(len(self.turn_start) + 1)),
                re.escape(self.role_end),
                2,
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def text_under_mask(
        self, formatted: Column | str, loss_spans: Column | str
    ) -> Column:
        """Return the concatenated, unescaped text covered by ``loss_spans``."""

        @F.arrow_udf("string")
        def extract_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), masks.to_pylist())
            return pa.array(
                [
                    "".join(text[s["start"] : s["end"]] for s in mask)
                    for text, mask in pairs
                ],
                pa.string(),
            )

        return self.unescape(extract_spans(formatted, loss_spans))


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    paths_per_tree: int = 1,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render one conversation per path selected by ``best_paths``; see there for how malformed messages are handled.

    Returns ``tree_id``, ``path_rank``, ``path_score``, the ``formatted`` text and its ``loss_spans`` (``start`` and
    exclusive ``end`` offsets, in code points). Null roles and texts are rendered as empty strings, and text is never
    truncated.

    Conversations longer than ``turns_per_part`` turns are split across rows, which bounds the turns collected per
    group. Each row is ``part`` (1-based) of ``n_parts``, with spans relative to its own text. Concatenating the parts
    in order gives the full conversation.
    """
    if turns_per_part < 1:
        raise ValueError("a part holds at least one turn")

    def get_part_number(position_col: str) -> Column:
        return F.ceil(F.col(position_col) / turns_per_part)

    # Including the score in the keys would shuffle the texts twice: once for the window and again for the groupBy.
    part_keys = ["tree_id", "path_rank", "part"]
    turns = best_paths(messages, paths_per_tree)
    turns = turns.withColumns(
        {"part": get_part_number("position"), "body": template.escape("text")}
    )
    rendered_turn = F.concat(
        F.lit(template.turn_start),
        template.escape("role"),
        F.lit(template.role_end),
        "body",
        F.lit(template.turn_end),
    )
    trained_chars = F.when(F.col("role") == template.trained_role, F.length("body"))
    turns = turns.withColumns(
        {"written": rendered_turn, "trained_chars": trained_chars}
    )

    running_window = (
        Window.partitionBy(*part_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumn(
        "end", F.sum(F.length("written")).over(running_window) - len(template.turn_end)
    )
    span = F.struct((F.col("end") - F.col("trained_chars")).alias("start"), "end")
    return turns.groupBy(*part_keys).agg(
        F.max(get_part_number("path_length")).alias("n_parts"),
        F.max("path_score").alias("path_score"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "written")))["written"], ""
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("trained_chars").isNotNull(), span))
        ).alias("loss_spans"),
    )
