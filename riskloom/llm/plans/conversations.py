"""Checksums for auditing formatted conversations."""

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.chat import ChatTemplate, chain_turns, format_conversations
from riskloom.llm.chat.template import TURNS_PER_PART
from riskloom.llm.texts import limit_arrow_batch_size
from riskloom.sources.workspace import materialize

_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def compute_conversation_digests(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversation turns, parse the output back, and hash the turns and the text selected by the loss mask.

    Partial SHA-256 digests cannot be merged, so multi-part conversations are hashed incrementally in part order, with
    only a few parts in memory at a time. Single-part conversations are hashed without a shuffle.
    """
    limit_arrow_batch_size(conversations.sparkSession)
    formatted_df = format_conversations(
        chain_turns(conversations), template, turns_per_part=turns_per_part
    )
    parts_df = _parse_formatted_parts(
        materialize(formatted_df, "conversations"), template
    )
    single_part_df = parts_df.where(F.col("n_parts") == 1)
    multi_part_df = (
        parts_df.where(F.col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = from_arrow_schema(_DIGESTS_SCHEMA)
    return single_part_df.mapInArrow(_hash_conversations, schema).union(
        multi_part_df.mapInArrow(_hash_conversations, schema)
    )


def _parse_formatted_parts(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Return each part's turns (``said``) and loss-mask text (``trained``) as bytes, along with its ``counts``."""
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.parse("formatted"),
            "trained": template.text_under_mask("formatted", "loss_spans"),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        F.col("tree_id").alias("conv_id"),
        "part",
        "n_parts",
        F.array_join(lines, "").cast("binary").alias("said"),
        F.col("trained").cast("binary").alias("trained"),
        F.struct(
            F.size("turns").alias("n_turns"),
            F.length("trained").alias("loss_chars"),
            F.length("formatted").alias("formatted_chars"),
        ).alias("counts"),
    )


def _hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row of digests and counts per conversation. Each conversation's parts must be contiguous and sorted."""
    turns_hash = sha256()
    loss_hash = sha256()
    counts = Counter()
    for batch in batches:
        output_rows = []
        for row in batch.to_pylist():
            turns_hash.update(row["said"])
            loss_hash.update(row["trained"])
            counts.update(row["counts"])
            if row["part"] == row["n_parts"]:
                digests = {
                    "turns_sha256": turns_hash.hexdigest(),
                    "loss_sha256": loss_hash.hexdigest(),
                }
                output_rows.append({"conv_id": row["conv_id"], **digests, **counts})
                turns_hash = sha256()
                loss_hash = sha256()
                counts = Counter()
        yield pa.RecordBatch.from_pylist(output_rows, _DIGESTS_SCHEMA)
