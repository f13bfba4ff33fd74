"""Extract root-to-leaf paths from reply trees.

A message has a ``tree_id``, a ``message_id`` within its tree, a ``parent_id``, a ``score``, a ``role`` and a ``text``.
Paths are found by pointer jumping: each self-join doubles the distance covered, so a thread of a thousand replies
takes ten iterations. The joins are keyed by message rather than by tree and exclude the text, so no task ever holds
a whole tree.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.texts import as_text
from riskloom.operators.keyed import top_n_per_group
from riskloom.operators.ordered import with_row_numbers
from riskloom.sources.workspace import materialize

_MESSAGE_KEY = ["tree_id", "message_id"]
_PATH_COLUMNS = ["tree_id", "path_rank", "path_score", "path_length"]


def chain_turns(conversations: DataFrame) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) rows to linear trees, each row a reply to the previous one.

    Every row becomes a message. Null turns sort last, and ties on turn are broken by role and then text.
    Row numbers are assigned globally using range partitions, so a long conversation is sorted across many tasks.
    The parent of a conversation's first message therefore lies outside its tree, which makes that message the root.
    """
    turns = conversations.select(
        "conv_id", "turn", as_text("role").alias("role"), as_text("text").alias("text")
    )
    *sort_keys, tie_breaker = map(F.asc_nulls_last, turns.columns)
    return with_row_numbers(turns, sort_keys, ties=[tie_breaker]).select(
        F.col("conv_id").alias("tree_id"),
        F.col("row_no").alias("message_id"),
        (F.col("row_no") - 1).alias("parent_id"),
        F.lit(0.0).alias("score"),
        "role",
        "text",
    )


def best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Return the messages on the top ``paths_per_tree`` root-to-leaf paths of each tree.

    The output has ``tree_id``, ``path_rank`` (1-based), ``path_score``, ``path_length``, ``position`` (1-based),
    ``role`` and ``text``. A path's score is the mean of its message scores, treating null and NaN as 0. Ties are
    broken by the longer path and then by the smaller leaf id.

    A message whose parent is null or missing is a root. Messages in a cycle, their descendants and messages with a
    null id are excluded. A null ``tree_id`` is treated as a regular tree. Duplicate ids are resolved by keeping the
    row with the highest score. Extra columns are ignored, and empty input produces an empty result.
    """
    messages = messages.filter(F.col("message_id").isNotNull()).select(
        F.struct("tree_id").alias("tree_id"),
        "message_id",
        F.struct(
            F.coalesce(F.nanvl("score", F.lit(0.0)), F.lit(0.0)).alias("score"),
            "parent_id",
        ).alias("link"),
        "role",
        "text",
    )
    edges = materialize(
        messages.groupBy(*_MESSAGE_KEY).agg(F.max("link").alias("link")), "reply-links"
    )
    depths, jump_tables = _compute_depths_and_jumps(edges)

    parents = edges.select(
        "tree_id", F.col("link.parent_id").alias("message_id")
    ).distinct()
    # An anti join on `depths` would be pushed down into each branch of its union, rescanning all parents each time.
    leaf_keys = edges.select(*_MESSAGE_KEY).join(parents, _MESSAGE_KEY, "left_anti")
    leaves = depths.join(leaf_keys, _MESSAGE_KEY).withColumn(
        "path_score", F.col("total") / F.col("position")
    )
    sort_keys = [F.desc("path_score"), F.desc("position"), F.asc("message_id")]
    ranked = top_n_per_group(leaves, "tree_id", sort_keys, paths_per_tree)

    top_leaves = ranked.withColumns(
        {"path_rank": F.col("place"), "path_length": F.col("position")}
    )
    path_nodes = _with_ancestors(
        top_leaves.select(*_PATH_COLUMNS, "message_id", "position"), jump_tables
    )
    # Partial aggregation merges duplicates before the only shuffle of the texts, which the join then reuses.
    deduped = messages.groupBy(*_MESSAGE_KEY).agg(
        F.max(F.struct("link", "role", "text")).alias("said")
    )
    return path_nodes.join(deduped, _MESSAGE_KEY).select(
        "tree_id.tree_id", *_PATH_COLUMNS[1:], "position", "said.role", "said.text"
    )


def _compute_depths_and_jumps(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's depth (``position``) and cumulative score from the root (``total``), plus the jump tables.

    Jump table k maps each message to its ancestor 2 ** k levels up (``above``), if it has one.
    """
    pointers = edges.select(
        *_MESSAGE_KEY,
        F.col("link.parent_id").alias("above"),
        F.lit(1).cast("bigint").alias("position"),
        F.col("link.score").alias("total"),
    )
    existing_ids = edges.select(
        "tree_id",
        F.col("message_id").alias("above"),
        F.col("message_id").alias("found"),
    )
    pointers = (
        pointers.join(existing_ids, ["tree_id", "above"], "left")
        .withColumn("above", F.col("found"))
        .drop("found")
    )

    resolved_dfs = []
    jump_tables = []
    resolved_targets = pointers.limit(0)
    n_pending = None
    while True:
        pointers = materialize(pointers, "reply-jumps")
        pending = pointers.filter(F.col("above").isNotNull())
        resolved_dfs.append(pointers.filter(F.col("above").isNull()))
        # If no message reaches a root in an iteration, all remaining ones are in a cycle or descend from one.
        prev_n_pending = n_pending
        n_pending = pending.count()
        if n_pending in (0, prev_n_pending):
            return reduce(DataFrame.unionByName, resolved_dfs), jump_tables
        jump_tables.append(pending.select(*_MESSAGE_KEY, "above"))
        # Later jump targets are a subset of these, so other resolved messages do not need to be read again.
        targets = pending.select(
            "tree_id", F.col("above").alias("message_id")
        ).distinct()
        resolved_targets = materialize(
            resolved_targets.unionByName(resolved_dfs[-1]).join(
                targets, _MESSAGE_KEY, "left_semi"
            ),
            "landings",
        )
        ancestors = pending.unionByName(resolved_targets).select(
            "tree_id",
            F.col("message_id").alias("above"),
            F.struct("above", "position", "total").alias("upper"),
        )
        pointers = pending.join(ancestors, ["tree_id", "above"]).select(
            *_MESSAGE_KEY,
            "upper.above",
            *[
                (F.col(name) + F.col("upper")[name]).alias(name)
                for name in ("position", "total")
            ],
        )


def _with_ancestors(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return the leaves and all their ancestors. Taking or skipping each jump visits every node exactly once."""
    path_nodes = leaves
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = F.struct("message_id", "position")
        ancestor = F.struct(
            F.col("above").alias("message_id"),
            (F.col("position") - 2**level).alias("position"),
        )
        next_nodes = F.when(F.col("above").isNull(), F.array(current)).otherwise(
            F.array(current, ancestor)
        )
        path_nodes = path_nodes.join(jump_table, _MESSAGE_KEY, "left").select(
            *_PATH_COLUMNS, F.inline(next_nodes)
        )
    return path_nodes
