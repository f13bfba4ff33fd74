"""Data drift detection between live messages and the model's training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.encoding import label_index
from riskloom.functions.times import utc_day
from riskloom.operators.ordered import with_running_totals
from riskloom.operators.reshape import unpivot_values, unpivot_columns
from riskloom.schemas import NUMERIC_INPUTS

N_BINS = 10

# Lower bound on bin shares, so that an empty bin does not make the PSI infinite.
_MIN_BIN_SHARE = 0.0001


@dataclass(frozen=True)
class Deciles:
    """A feature's nine baseline cut points, and the share of baseline values in each of the ten resulting bins."""

    cuts: tuple[float, ...]
    shares: tuple[float, ...]

    def bin_of(self, value: Column) -> Column:
        """Return the value's bin index: the number of cut points strictly below it."""
        return sum((value > cut).cast("int") for cut in self.cuts)


def compute_baseline_deciles(records: DataFrame) -> dict[str, Deciles]:
    """Compute exact deciles for each non-empty numeric input, using cumulative counts over its distinct values."""
    values = records.select(
        unpivot_columns(NUMERIC_INPUTS, "feature", "value")
    ).dropna()
    counts = values.groupBy("feature", "value").agg(F.count("*").alias("n"))
    running_totals = with_running_totals(counts, ["feature"], ["value"], ["n"])

    cumulative_count = F.col("n_before") + F.col("n")
    decile_conditions = [
        cumulative_count * N_BINS >= F.col("n_total") * decile
        for decile in range(1, N_BINS)
    ]
    per_feature = running_totals.groupBy("feature").agg(
        F.array(
            *[
                F.min(F.when(condition, F.col("value")))
                for condition in decile_conditions
            ]
        ).alias("cuts"),
        F.array(
            *[
                F.min(F.when(condition, cumulative_count))
                for condition in decile_conditions
            ]
        ).alias("n_up_to_cuts"),
        F.max("n_total").alias("n_total"),
    )
    deciles = {}
    for feature, cuts, n_up_to_cuts, n_total in per_feature.take(len(NUMERIC_INPUTS)):
        edges = [0, *n_up_to_cuts, n_total]
        deciles[feature] = Deciles(
            tuple(cuts),
            tuple((high - low) / n_total for low, high in zip(edges, edges[1:])),
        )
    return deciles


def compute_daily_psi(messages: DataFrame, baseline: dict[str, Deciles]) -> DataFrame:
    """Compute the population stability index (PSI) per arrival date and feature.

    A PSI above about 0.2 usually indicates significant drift.
    """
    bins = {
        name: (
            baseline[name].bin_of(F.col(name))
            if name in baseline
            else F.lit(None).cast("int")
        )
        for name in NUMERIC_INPUTS
    }
    binned = messages.select(
        utc_day(F.col("arrived_at")).alias("arrived_on"),
        unpivot_values(bins, "feature", "bin_no"),
    )
    daily_counts = (
        binned.dropna()
        .groupBy("arrived_on", "feature")
        .agg(
            F.count("*").alias("n_values"),
            F.array(
                *[F.count_if(F.col("bin_no") == bin_no) for bin_no in range(N_BINS)]
            ).alias("n_per_bin"),
        )
    )

    def compute_psi_term(n_live: Column, baseline_share: Column) -> Column:
        actual = F.greatest(n_live / F.col("n_values"), F.lit(_MIN_BIN_SHARE))
        expected = F.greatest(baseline_share, F.lit(_MIN_BIN_SHARE))
        return (actual - expected) * F.log(actual / expected)

    baseline_shares = [
        F.when(F.col("feature") == name, F.lit(list(deciles.shares)))
        for name, deciles in baseline.items()
    ]
    psi_terms = F.zip_with(
        "n_per_bin",
        F.coalesce(*baseline_shares, F.lit(None).cast("array<double>")),
        compute_psi_term,
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, value: acc + value)
    return daily_counts.select(
        "arrived_on", "feature", "n_values", psi.alias("stability_index")
    )


def find_unknown_categories(
    messages: DataFrame, known_labels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find live categories that are not among a model's known labels and are therefore encoded as all zeros.

    Returns the message count, distinct clinic count, and first and last arrival time of each category.
    """
    unknown_categories = {
        name: F.when(label_index(F.col(name), labels) == len(labels), F.col(name))
        for name, labels in known_labels.items()
    }
    occurrences = messages.select(
        "clinic_id",
        "arrived_at",
        unpivot_values(unknown_categories, "column_name", "category"),
    )
    return (
        occurrences.filter(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct("clinic_id").alias("n_clinics"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
