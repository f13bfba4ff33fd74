"""Topic health checks for lost records, replayed data and delivery delays. Payloads are not parsed."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.times import micros_between, utc_day

# Right shifts that group offsets into blocks at each level. No window partition exceeds 2**18 rows.
_OFFSET_BLOCK_SHIFTS = (12, 28, 46, None)

# 2**15 registers per sketch give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find every range of missing offsets in each shard, with the arrival times of the records on either side.

    A single window would sort a whole shard in one task. Instead, adjacent offsets are compared within small blocks.
    Each block is then reduced to its minimum and maximum offset, and the comparison repeats within larger blocks.
    """
    offset_ranges = messages.select(
        "shard_no",
        F.col("shard_offset").alias("low"),
        F.col("shard_offset").alias("high"),
        F.col("arrived_at").alias("low_at"),
        F.col("arrived_at").alias("high_at"),
    )
    gaps = []
    for shift_bits in _OFFSET_BLOCK_SHIFTS:
        block_id = F.shiftright("low", shift_bits) if shift_bits else F.col("shard_no")
        # The window and the aggregation share one explicit shuffle, so the topic is scanned once.
        blocks = offset_ranges.withColumn("block", block_id).repartition(
            "shard_no", "block"
        )
        gaps.append(_find_gaps_within_blocks(blocks))
        offset_ranges = blocks.groupBy("shard_no", "block").agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.min_by("low_at", "low").alias("low_at"),
            F.max_by("high_at", "high").alias("high_at"),
        )
    return reduce(DataFrame.unionByName, gaps)


def _find_gaps_within_blocks(offset_ranges: DataFrame) -> DataFrame:
    block_window = Window.partitionBy("shard_no", "block").orderBy("low")
    with_next = offset_ranges.withColumns(
        {
            "next": F.lead("low").over(block_window),
            "after_at": F.lead("low_at").over(block_window),
        }
    )
    return with_next.filter(F.col("next") - 1 > F.col("high")).select(
        "shard_no",
        (F.col("high") + 1).alias("first_missing"),
        (F.col("next") - 1).alias("last_missing"),
        (F.col("next") - 1 - F.col("high")).alias("n_missing"),
        F.col("high_at").alias("before_at"),
        "after_at",
    )


def estimate_daily_distinct_counts(messages: DataFrame) -> DataFrame:
    """Estimate distinct senders and payloads per day, and cumulative distinct payloads.

    A day whose payloads add little to the cumulative count indicates a replay of old data. The cumulative count comes
    from a union of the daily HyperLogLog sketches, so it needs no second scan, and its window has one row per day.
    """
    payload = F.when(F.octet_length("payload") > 0, F.col("payload"))
    daily_sketches = messages.groupBy(
        utc_day(F.col("arrived_at")).alias("arrived_on")
    ).agg(
        F.count("*").alias("n_messages"),
        F.hll_sketch_agg("clinic_id", _HLL_LG_CONFIG_K).alias("clinics"),
        F.hll_sketch_agg(payload, _HLL_LG_CONFIG_K).alias("payloads"),
    )
    running_window = Window.orderBy("arrived_on").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_sketches.select(
        "arrived_on",
        "n_messages",
        F.hll_sketch_estimate("clinics").alias("n_clinics"),
        F.hll_sketch_estimate("payloads").alias("n_payloads"),
        F.hll_sketch_estimate(F.hll_union_agg("payloads").over(running_window)).alias(
            "n_payloads_to_date"
        ),
    )


def estimate_delay_percentiles(messages: DataFrame) -> DataFrame:
    """Estimate percentiles of send-to-arrival delay per clinic, in microseconds, with a rank error of 0.1%."""
    percentiles = (50, 95, 99)
    delay = micros_between(F.col("sent_at"), F.col("arrived_at"))
    estimates = F.percentile_approx(delay, [pct / 100 for pct in percentiles], 1000)
    return (
        messages.filter(F.col("sent_at").isNotNull())
        .groupBy("clinic_id")
        .agg(
            F.count("*").alias("n_messages"),
            *[
                estimates[index].alias(f"p{pct}_us")
                for index, pct in enumerate(percentiles)
            ],
            F.max(delay).alias("max_delay_us"),
        )
    )
