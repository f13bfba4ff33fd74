"""Mix corpus sources to target weights with word-level precision.

Each source has a word budget. It is repeated for as many full epochs as fit, then sampled in hash order until the
budget is exhausted. The cutoff is found with a distributed prefix sum over a narrow projection. Applying it needs only
one row per source, so texts are not sorted and a large source is never collected into a single task.
"""

import re
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED
from riskloom.llm.rows import (
    with_columns_computed_once,
    input_col,
    restore_input_columns,
    prefix_input_columns,
)
from riskloom.llm.texts import WORD, iter_utf8, with_edited_text, word_count
from riskloom.operators.ordered import with_running_totals
from riskloom.sources.workspace import materialize


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, with sources in code point order, null last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"key": _source_key(F.col("source")), "n": F.lit(1)})
    )
    ranked = with_running_totals(sources, [], ["key"], ["n"])
    weights = F.lit([float(weight) for weight in pattern])
    return ranked.select(
        "source",
        weights[(F.col("n_before") % len(pattern)).cast("int")].alias("weight"),
    )


def with_mix_shares(
    docs: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    seed: int = SEED,
) -> DataFrame:
    """Add each document's word count (``size``), its source's ``source_size`` and ``target``, and the words ``taken``.

    The total budget is ``volume`` times the corpus word count, split across sources by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources. A source's ``taken`` values, including repeats, sum to its rounded target. The result is independent
    of row order and partitioning.

    Null is treated as a separate source, and sources without a positive weight get no budget. Null and empty texts
    have size 0, and long texts are counted in full. Duplicates on ``doc_id``, ``source`` and ``text`` are treated
    identically: if the cutoff falls among them, they split the remaining budget equally, rounded down. Empty input
    produces an empty result. Input columns are preserved unless an output column has the same name.
    """
    return restore_input_columns(
        _with_shares(docs, weights, volume, max_epochs, seed),
        "size",
        "source_size",
        "target",
        "taken",
    )


def mix_corpus(
    docs: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    seed: int = SEED,
) -> DataFrame:
    """Build the mix defined by ``with_mix_shares``, emitting each input row once per epoch that includes it.

    The document at a source's cutoff is truncated after the last word that fits. Documents with no words are dropped.
    """
    size, taken = F.col("size"), F.col("taken")
    epochs = F.sequence(F.lit(0), _integer_divide(taken - 1, size).cast("int"))
    exploded = (
        _with_shares(docs, weights, volume, max_epochs, seed)
        .filter(taken > 0)
        .withColumn("epoch", F.explode(epochs))
        .withColumn("words_left", taken - F.col("epoch") * size)
    )
    text_to_truncate = F.when(F.col("words_left") < size, input_col("text"))
    return restore_input_columns(
        with_edited_text(
            exploded,
            F.arrow_udf(_truncate_to_words, "string")(text_to_truncate, "words_left"),
        )
    )


def _with_shares(
    docs: DataFrame, weights: DataFrame, volume: float, max_epochs: float, seed: int
) -> DataFrame:
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs must not be negative")
    keyed_docs = with_columns_computed_once(
        prefix_input_columns(docs),
        key=_source_key(input_col("source")),
        draw=F.xxhash64(F.lit(seed), input_col("doc_id"), input_col("text")),
        size=word_count(input_col("text")),
    )
    doc_stats = keyed_docs.groupBy("key", "draw", "size").agg(
        F.count("*").alias("copies"), F.sum("size").alias("words")
    )
    doc_stats = materialize(doc_stats, "mix-entries")
    budgets = materialize(
        _compute_source_budgets(doc_stats, weights, volume, max_epochs), "mix-budgets"
    )
    # Materialize so Spark has size statistics: it broadcasts the table if small, and otherwise splits skewed partitions.
    mix_plan = materialize(
        budgets.join(_compute_epoch_cutoffs(doc_stats, budgets), "key", "left"),
        "mix-plan",
    )

    sort_key = F.struct("draw", "size")
    last_epoch_words = F.when(sort_key < F.col("cut"), F.col("size")).when(
        sort_key == F.col("cut"), F.col("words_at_cut")
    )
    return keyed_docs.join(mix_plan, "key").withColumn(
        "taken", F.col("epochs") * F.col("size") + last_epoch_words.otherwise(0)
    )


def _compute_source_budgets(
    doc_stats: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` word count and split it into full ``epochs`` and a remainder (``rest``)."""
    positive_weights = weights.filter(F.col("weight") > 0).groupBy(
        _source_key(F.col("source")).alias("key")
    )
    sources = materialize(
        doc_stats.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .join(
            positive_weights.agg(F.max("weight").cast("double").alias("weight")),
            "key",
            "left",
        )
        .fillna(0.0, "weight"),
        "mix-sources",
    )
    # Water-filling: sources hit their cap in order of size / weight. Assuming that only the preceding sources are
    # capped gives a lower bound on the words per unit of weight, which is exact for the first uncapped source.
    size = F.col("source_size")
    weight = F.col("weight")
    size_per_weight = F.coalesce(F.try_divide(size, weight), F.lit(float("inf")))
    ranked = with_running_totals(
        sources.withColumn("fills_at", size_per_weight),
        [],
        ["fills_at", "key"],
        ["source_size", "weight"],
    )
    remaining_words = volume * F.col("source_size_total") - max_epochs * F.col(
        "source_size_before"
    )
    lower_bound = F.when(
        weight > 0,
        F.try_divide(remaining_words, F.col("weight_total") - F.col("weight_before")),
    )
    words_per_weight = ranked.agg(F.max(lower_bound)).first()[0] or 0.0

    target = F.least(weight * words_per_weight, size * float(max_epochs))
    budget = F.round(target).cast("bigint")
    divisor = F.greatest(size, F.lit(1))
    return sources.select(
        "key",
        size,
        target.alias("target"),
        _integer_divide(budget, divisor).alias("epochs"),
        (budget % divisor).alias("rest"),
    )


def _compute_epoch_cutoffs(doc_stats: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the sort key at which each source's last epoch ends, and the words to take from each row with that key."""
    running_totals = with_running_totals(
        doc_stats, ["key"], ["draw", "size"], ["words"]
    )
    remaining_words = F.col("rest") - F.col("words_before")
    cutoffs = running_totals.join(budgets, "key").filter(
        (remaining_words >= 0) & (remaining_words < F.col("words"))
    )
    words_per_copy = _integer_divide(remaining_words, F.col("copies"))
    return cutoffs.select(
        "key",
        F.struct("draw", "size").alias("cut"),
        words_per_copy.alias("words_at_cut"),
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the source sort order, with null last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("null"))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _truncate_to_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    word_pattern = re.compile(WORD.encode())

    def truncate(text: bytes, count: int) -> bytes | None:
        last_match = next(islice(word_pattern.finditer(text), count - 1, None), None)
        return text[: last_match.end()] if last_match else None

    return pa.array(
        map(truncate, iter_utf8(texts), counts.to_pylist()), pa.binary()
    ).view(pa.string())
