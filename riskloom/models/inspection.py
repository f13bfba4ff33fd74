"""Model inspection for saved releases, based on scoring a cohort under several variants at once.

Input records are complete screenings with a nullable numeric bmi, as returned by ``cohort.filter_complete``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import metrics
from riskloom.functions.draws import SEED, assign_random_bucket, random_sort_key
from riskloom.functions.numbers import finite_or_null, total, truncate_to_int
from riskloom.models.release import Release
from riskloom.operators.cohort import is_complete, with_numeric_bmi
from riskloom.operators.evaluation import (
    class_count_aggregates,
    compute_model_quality,
    compute_ranking_metrics,
    count_cases_by_score,
    quality_aggregates,
)
from riskloom.operators.keyed import fill_missing_keys
from riskloom.operators.messages import SENDER_DEFAULTS
from riskloom.operators.reshape import unpivot_values, unpivot_columns, with_bin
from riskloom.schemas import (
    CATEGORICAL_INPUTS,
    FLAG_INPUTS,
    LABEL,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
)

_ROWS_PER_PERMUTATION_BUCKET = 2000


def group_equivalent_records(
    records: DataFrame, release: Release, *aggregates: Column
) -> DataFrame:
    """Group records that the release's trees cannot distinguish, returning one record plus aggregates per group.

    A forest has few split thresholds, so the number of groups is bounded regardless of cohort size. Operations that
    explode rows can run on the groups instead and give identical results.
    """
    binned = release.preprocessing.with_bmi_filled(records)
    for feature_index, (name, scaled) in enumerate(
        release.preprocessing.scaled().items()
    ):
        binned = with_bin(
            binned, f"{name}_bin", scaled, release.forest.thresholds(feature_index)
        )
    groups = binned.groupBy(
        *[f"{name}_bin" for name in NUMERIC_INPUTS], *FLAG_INPUTS, *CATEGORICAL_INPUTS
    )
    representatives = groups.agg(
        *[F.min(name).alias(name) for name in NUMERIC_INPUTS], *aggregates
    )
    # The result is small but expensive per row. Repartition so that AQE does not coalesce it into a single task.
    return representatives.repartition(
        records.sparkSession.sparkContext.defaultParallelism, *NUMERIC_INPUTS
    )


def partial_dependence_on_age(
    records: DataFrame, release: Release, ages: Sequence[int]
) -> DataFrame:
    """For each given age, compute the cohort's mean risk and at-risk count with every record set to that age."""
    grouped = group_equivalent_records(
        records.withColumn("age", F.lit(0.0)), release, F.count("*").alias("n")
    )
    exploded = grouped.withColumn("set_age", F.explode(F.lit(list(ages))))
    scored = exploded.select(
        "set_age",
        "n",
        release.probability({"age": F.col("set_age")}).alias("probability"),
    )
    n, probability = F.col("n"), F.col("probability")
    per_age = scored.groupBy("set_age").agg(
        F.sum(n).alias("n_rows"),
        (F.sum(n * probability) / F.sum(n)).alias("mean_probability"),
        total(F.when(probability > metrics.DECISION_THRESHOLD, n)).alias("n_at_risk"),
    )
    return fill_missing_keys(per_age, "set_age", ages, ["n_rows", "n_at_risk"])


def with_contributions(records: DataFrame, release: Release) -> DataFrame:
    """Add ``probability`` and its additive breakdown: a ``base`` rate and a ``from_<input>`` contribution per input."""
    column_names = [
        "from_glucose" if name == "avg_glucose_level" else f"from_{name}"
        for name in MODEL_INPUTS
    ]
    explanation = release.forest.explanation(
        release.preprocessing.features(), release.preprocessing.input_of_feature
    )
    columns = {
        "probability": F.col("parts")[0],
        "base": F.lit(release.forest.base_rate),
    }
    columns |= {
        column_name: F.col("parts")[index]
        for index, column_name in enumerate(column_names, start=1)
    }
    return records.withColumn("parts", explanation).withColumns(columns).drop("parts")


def _explode_probabilities(column_name: str) -> Column:
    # With plain posexplode, Catalyst would add a filter on the array size and rescore every row to evaluate it.
    return F.posexplode_outer(column_name).alias("place", "probability")


def evaluate_by_forest_size(records: DataFrame, release: Release) -> DataFrame:
    """Evaluate the first 1, 2, ... trees on labelled records and count disagreements with the full forest."""
    grouped = group_equivalent_records(records, release, *class_count_aggregates())
    running_scores = grouped.withColumn(
        "all", release.forest.running_probability(release.preprocessing.features())
    )
    predictions = running_scores.withColumn(
        "final", metrics.predicted_class(F.element_at("all", -1))
    )
    exploded = predictions.select(
        "n_positive", "n_negative", "final", _explode_probabilities("all")
    )
    differs = metrics.predicted_class(F.col("probability")) != F.col("final")
    per_size = exploded.groupBy((F.col("place") + 1).alias("n_trees")).agg(
        *quality_aggregates(),
        total(F.when(differs, F.col("n_positive") + F.col("n_negative"))).alias(
            "n_differing"
        ),
    )
    sizes = range(1, len(release.forest.trees) + 1)
    return fill_missing_keys(
        per_size, "n_trees", sizes, [*metrics.CONFUSION_CELLS, "n_differing"]
    )


def compare_releases(records: DataFrame, releases: Sequence[Release]) -> DataFrame:
    """Evaluate each release on the same labelled records and count predictions changed since the previous release.

    ``releases`` must be in ascending order. All of them are scored in a single scan.
    """
    release_ids = [release.release_id for release in releases]
    probabilities = F.array(*[release.probability() for release in releases]).cast(
        "array<double>"
    )
    scored = records.select(LABEL, probabilities.alias("all")).select(
        "*", _explode_probabilities("all")
    )
    previous_probability = F.get("all", F.col("place") - 1)
    is_changed = metrics.predicted_class(
        F.col("probability")
    ) != metrics.predicted_class(previous_probability)

    score_counts = count_cases_by_score(
        scored, ["place"], F.count_if(is_changed).alias("n_changed")
    )
    quality = compute_model_quality(
        score_counts, ["place"], F.sum("n_changed").alias("n_changed")
    )
    quality = quality.withColumn(
        "release_id", F.get(F.lit(release_ids).cast("array<bigint>"), F.col("place"))
    )
    return fill_missing_keys(
        quality, "release_id", release_ids, [*metrics.CONFUSION_CELLS, "n_changed"]
    ).select(
        "release_id",
        *metrics.CONFUSION_CELLS,
        "squared_error",
        "roc_area",
        F.when(
            F.col("release_id") > min(release_ids, default=0), F.col("n_changed")
        ).alias("n_changed"),
    )


def with_permuted_columns(
    records: DataFrame, key: str, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a ``donor`` struct holding ``columns`` from another random row, using each row as a donor exactly once.

    Rows are randomly assigned to buckets of a few thousand and randomly ordered within each bucket. Each row takes
    the next row's values, wrapping around at the end. This picks donors uniformly without a global sort.
    """
    n_buckets = max(1, records.count() // _ROWS_PER_PERMUTATION_BUCKET)
    window = Window.partitionBy(
        assign_random_bucket(F.col(key), n_buckets, "lot", seed)
    ).orderBy(random_sort_key(F.col(key), "ring", seed), key)
    row_values = F.struct(*columns)
    first_in_bucket = F.first(row_values).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return records.withColumn(
        "donor", F.coalesce(F.lead(row_values).over(window), first_in_bucket)
    )


def compute_permutation_importance(
    records: DataFrame, release: Release, key: str, seed: int = SEED
) -> DataFrame:
    """Compute the drop in ROC AUC when each input in turn is permuted across the labelled records."""
    variants = {"none": release.probability()}
    variants |= {
        name: release.probability({name: F.col("donor")[name]}) for name in MODEL_INPUTS
    }
    permuted = with_permuted_columns(
        records.select(key, LABEL, *MODEL_INPUTS), key, MODEL_INPUTS, seed
    )
    scored = permuted.select(LABEL, unpivot_values(variants, "feature", "probability"))
    ranking_metrics = compute_ranking_metrics(
        count_cases_by_score(scored, ["feature"]), ["feature"]
    )

    pivoted_auc = ranking_metrics.agg(
        *[
            F.max(F.when(F.col("feature") == k, F.col("roc_area"))).alias(k)
            for k in variants
        ]
    )
    per_input = pivoted_auc.select(
        F.col("none").alias("base_roc_area"),
        unpivot_columns(MODEL_INPUTS, "feature", "shuffled_roc_area"),
    )
    importance = (F.col("base_roc_area") - F.col("shuffled_roc_area")).alias(
        "importance"
    )
    return per_input.select("feature", "base_roc_area", "shuffled_roc_area", importance)


def compare_batch_and_stream(screenings: DataFrame, release: Release) -> DataFrame:
    """Compare scoring raw screenings in batch with publishing and scoring them as stream messages.

    The batch path imputes bmi and drops rows with other missing inputs. The stream path does the opposite, because
    the publisher replaces nulls with defaults, and it truncates age to whole years. Rows are counted per result pair.
    """
    stream_inputs = {
        name: F.coalesce(name, F.lit(default))
        for name, default in SENDER_DEFAULTS.items()
        if name != "bmi"
    }
    stream_inputs |= {
        "age": truncate_to_int(stream_inputs["age"]),
        "avg_glucose_level": finite_or_null(stream_inputs["avg_glucose_level"]),
    }
    is_streamable = (
        stream_inputs["age"].isNotNull()
        & stream_inputs["avg_glucose_level"].isNotNull()
        & F.col("bmi").isNotNull()
    )
    scored = with_numeric_bmi(screenings).select(
        F.when(is_complete(), release.probability()).alias("batch"),
        F.when(is_streamable, release.probability(stream_inputs)).alias("stream"),
    )

    def format_result(mode: str) -> Column:
        predicted = metrics.predicted_class(F.col(mode)).cast("int").cast("string")
        return F.coalesce(predicted, F.lit("dropped")).alias(f"{mode}_result")

    abs_diff = F.abs(F.col("batch") - F.col("stream"))
    return scored.groupBy(format_result("batch"), format_result("stream")).agg(
        F.count("*").alias("n_rows"),
        F.avg(abs_diff).alias("mean_gap"),
        F.max(abs_diff).alias("max_gap"),
    )
