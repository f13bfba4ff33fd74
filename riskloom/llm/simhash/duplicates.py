"""Near-duplicate detection: group documents into connected components of similar SimHash fingerprints."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import (
    input_col,
    restore_input_columns,
    salt,
    prefix_input_columns,
)
from riskloom.llm.simhash.components import connected_components
from riskloom.llm.simhash.fingerprints import SHINGLE_WORDS, fingerprint
from riskloom.llm.simhash.pivots import find_near_duplicate_edges
from riskloom.operators.keyed import top_n_per_group
from riskloom.sources.workspace import materialize

MAX_HAMMING_DISTANCE = 3


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) for each row of ``docs``.

    All fingerprints within a Hamming distance of ``max_distance`` are connected, with no false negatives. Null, empty
    and blank texts have fingerprint zero and are matched like any other; long texts are not truncated. Duplicate rows
    are preserved, ``component_id`` is null only if every id in the group is null, and extra columns are ignored.
    Empty input returns an empty result.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "identity.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, preserving all columns.

    Exactly one row per group is kept, deterministically, even if ids are null or duplicated.
    """
    representatives = _assign_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter(F.col("identity") == F.col("first"))
    # A JSON key lets the window and join share one shuffle of the texts. Struct keys would be cast, forcing a second.
    keyed_docs = prefix_input_columns(docs).withColumn(
        "key", F.to_json(_document_key(input_col("doc_id"), input_col("text")))
    )
    tiebreaker = F.to_json(
        F.struct(*[input_col(name) for name in docs.columns if name != "text"])
    )
    deduplicated = top_n_per_group(keyed_docs, "key", [tiebreaker], 1)
    return restore_input_columns(
        deduplicated.join(
            representatives.select(F.to_json("identity").alias("key")).distinct(), "key"
        )
    )


def _document_key(doc_id: Column, text: Column) -> Column:
    """Build a key that distinguishes documents with the same id. Using a struct makes equality null-safe."""
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key (``identity``), its ``fingerprint`` and the smallest key in its group (``first``).

    Texts are read once and never shuffled. To avoid skew, duplicates are pre-aggregated by salt before any shuffle,
    so no task processes more than one salt's share of a fingerprint or group.
    """
    doc_key = _document_key(F.col("doc_id"), F.col("text")).alias("identity")
    fingerprints = materialize(
        docs.select(doc_key, fingerprint("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    fingerprints = fingerprints.withColumn("salt", salt(docs.sparkSession, "identity"))

    edges = find_near_duplicate_edges(
        materialize(fingerprints.select("fingerprint").distinct(), "distinct-prints"),
        max_distance,
    )
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    partial_min_keys = materialize(
        fingerprints.groupBy("fingerprint", "salt")
        .agg(F.min("identity").alias("first"))
        .join(labels, "fingerprint", "left")
        .withColumn("label", F.coalesce("label", "fingerprint")),
        "group-shares",
    )
    group_min_keys = (
        partial_min_keys.groupBy("label", "salt")
        .agg(F.min("first").alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("label")))
    )
    return fingerprints.join(
        partial_min_keys.drop("first").join(group_min_keys, ["label", "salt"]),
        ["fingerprint", "salt"],
    )
