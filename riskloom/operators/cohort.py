"""Filtering, cleaning, weighting and splitting of the screenings used for model training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED, uniform
from riskloom.functions.numbers import (
    parse_decimal,
    floor_to_multiple,
    is_finite,
    percent,
)
from riskloom.operators.reshape import unpivot_values
from riskloom.schemas import LABEL

CLASSES = (0, 1)


def is_complete() -> Column:
    """Check that a record has the inputs that cannot be imputed: finite age and glucose, and both flags."""
    has_measurements = is_finite(F.col("age")) & is_finite(F.col("avg_glucose_level"))
    return (
        has_measurements
        & F.col("hypertension").isNotNull()
        & F.col("heart_disease").isNotNull()
    )


def with_numeric_bmi(screenings: DataFrame) -> DataFrame:
    """Parse bmi as a number. 'N/A' and any other string that is not a finite decimal become null."""
    return screenings.withColumn("bmi", parse_decimal(F.col("bmi")))


def filter_complete(screenings: DataFrame) -> DataFrame:
    """Return the complete screenings, with bmi parsed as a nullable number."""
    return with_numeric_bmi(screenings.filter(is_complete()))


def filter_labelled(records: DataFrame) -> DataFrame:
    """Return the records whose label is 0 or 1."""
    return records.filter(F.col(LABEL).isin(*CLASSES))


def age_band() -> Column:
    """Bucket ages from 0 to 100 by decade, e.g. 47 becomes 40. Any other age gives null."""
    return F.when(
        F.col("age").between(0, 100), floor_to_multiple(F.col("age"), 10).cast("int")
    )


def impute_bmi(screenings: DataFrame) -> DataFrame:
    """Impute missing bmi with the mean. ``bmi_text`` keeps the raw string and ``imputed`` flags the affected rows."""
    parsed = with_numeric_bmi(screenings.withColumn("bmi_text", F.col("bmi")))
    mean = parsed.select(F.avg("bmi")).scalar()
    return parsed.withColumns(
        {"bmi": F.coalesce("bmi", mean), "imputed": F.col("bmi").isNull()}
    )


def compute_class_balance(records: DataFrame) -> DataFrame:
    """Compute the row count, percentage and balanced weight of each class present.

    The weight makes a class count for half of all labelled rows.
    """
    counts = filter_labelled(records).agg(
        F.count("*").alias("n_labelled"),
        *[F.count_if(F.col(LABEL) == label).alias(f"n_{label}") for label in CLASSES],
    )
    per_class = counts.select(
        "n_labelled",
        unpivot_values(
            {label: F.col(f"n_{label}") for label in CLASSES}, LABEL, "n_rows"
        ),
    )
    return per_class.filter(F.col("n_rows") > 0).select(
        LABEL,
        "n_rows",
        percent(F.col("n_rows"), F.col("n_labelled")).alias("share_pct"),
        (F.col("n_labelled") / (len(CLASSES) * F.col("n_rows"))).alias("weight"),
    )


class EmptyClassError(ValueError):
    """Raised when the training data has no rows for one of the two classes."""


def with_class_weights(
    records: DataFrame, reference_records: DataFrame | None = None
) -> DataFrame:
    """Return the labelled records with a ``weight`` that balances the classes in ``reference_records``.

    ``reference_records`` defaults to ``records``.
    """
    balance = compute_class_balance(
        records if reference_records is None else reference_records
    )
    weights = {row[LABEL]: row["weight"] for row in balance.take(len(CLASSES))}
    for label in CLASSES:
        if label not in weights:
            raise EmptyClassError(f"class {LABEL} = {label} has no rows")
    return filter_labelled(records).withColumn(
        "weight", F.when(F.col(LABEL) == 1, weights[1]).otherwise(weights[0])
    )


@dataclass(frozen=True)
class TrainTestSplit:
    """A random train/test split that is deterministic per row key, so it is consistent across jobs."""

    key: str
    test_share: float = 0.2
    seed: int = SEED

    def side(self) -> Column:
        """Assign each row to 'train' or 'test'."""
        return F.when(
            uniform(F.col(self.key), "split", self.seed) < self.test_share, "test"
        ).otherwise("train")

    def train(self, records: DataFrame) -> DataFrame:
        """Return the training set."""
        return records.filter(self.side() == "train")

    def test(self, records: DataFrame) -> DataFrame:
        """Return the held-out test set."""
        return records.filter(self.side() == "test")
