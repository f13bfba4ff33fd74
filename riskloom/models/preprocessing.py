"""Fitted preprocessing: the bmi imputation value, category vocabularies and scaler, stored as one artefact.

Training, batch scoring and streaming all build their features with this class, which prevents training-serving skew.
The transformation is a plain projection of built-in expressions.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.ml.feature import StandardScalerModel, StringIndexerModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.encoding import label_index, one_hot, standardise
from riskloom.operators.profile import count_categories, compute_scaler_statistics
from riskloom.schemas import (
    CATEGORICAL_INPUTS,
    FLAG_INPUTS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    PREPROCESSING_PARAMS_SCHEMA,
)
from riskloom.session import run_in_parallel
from riskloom.sources.parquet import read_parquet
from riskloom.sources.workspace import create_small_dataframe

# Each category adds a one-hot slot to every feature vector. Above this limit, one vector would exceed half a megabyte.
MAX_SLOTS = 65_536


@dataclass(frozen=True)
class Preprocessing:
    """Category labels in one-hot order, plus the mean and sample standard deviation of each numeric input.

    ``bmi_mean`` is also used to impute missing bmi.
    """

    smoking_labels: list[str]
    gender_labels: list[str]
    age_mean: float
    age_std: float
    glucose_mean: float
    glucose_std: float
    bmi_mean: float
    bmi_std: float

    @classmethod
    def fit(cls, records: DataFrame, least_share: float = 0.0) -> Self:
        """Fit on complete records with a nullable numeric bmi.

        Categories are indexed by descending frequency, then code point. Those rarer than ``least_share`` are excluded.
        """
        moments, labels = run_in_parallel(
            records.sparkSession,
            lambda: _fit_moments(records),
            lambda: _fit_labels(records, least_share),
        )
        age, glucose, bmi = (moments[name] for name in NUMERIC_INPUTS)
        if bmi["mean_value"] is None:
            raise ValueError(
                "no record has a numeric bmi, so there is no mean to fill in"
            )
        return cls(
            smoking_labels=labels["smoking_status"],
            gender_labels=labels["gender"],
            age_mean=age["mean_value"],
            age_std=age["std_value"] or 0.0,
            glucose_mean=glucose["mean_value"],
            glucose_std=glucose["std_value"] or 0.0,
            bmi_mean=bmi["mean_value"],
            bmi_std=bmi["std_value"] or 0.0,
        )

    @classmethod
    def from_stages(
        cls,
        smoking: StringIndexerModel,
        gender: StringIndexerModel,
        scaler: StandardScalerModel,
    ) -> Self:
        """Build from fitted Spark ML stages: indexers that keep unseen labels and a scaler for age, glucose and bmi."""
        if not (scaler.getWithMean() and scaler.getWithStd()):
            raise ValueError("the scaler must both centre and scale")
        age_mean, glucose_mean, bmi_mean = scaler.mean.tolist()
        age_std, glucose_std, bmi_std = scaler.std.tolist()
        labels = [list(indexer.labelsArray[0]) for indexer in (smoking, gender)]
        return cls(
            *labels, age_mean, age_std, glucose_mean, glucose_std, bmi_mean, bmi_std
        )

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> Self:
        """Build from a row with the columns of ``schemas.PREPROCESSING_PARAMS_SCHEMA``."""
        return cls(**{name: row[name] for name in PREPROCESSING_PARAMS_SCHEMA})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the parameters written by ``save``."""
        return cls.from_row(
            read_parquet(spark, path, PREPROCESSING_PARAMS_SCHEMA).first()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as a single-row Parquet table, overwriting any existing one."""
        create_small_dataframe(
            spark, [asdict(self)], PREPROCESSING_PARAMS_SCHEMA
        ).write.parquet(path, mode="overwrite")

    @property
    def labels(self) -> dict[str, list[str]]:
        """The known categories of each categorical column, in one-hot order."""
        return {"smoking_status": self.smoking_labels, "gender": self.gender_labels}

    @property
    def feature_names(self) -> list[str]:
        """The name of each feature. One-hot features are named ``<column>=<category>``."""
        one_hot_names = [
            f"{name}={label}"
            for name, labels in self.labels.items()
            for label in labels
        ]
        return [*NUMERIC_INPUTS, *FLAG_INPUTS, *one_hot_names]

    @property
    def input_of_feature(self) -> list[int]:
        """The index in ``MODEL_INPUTS`` of each feature's source column."""
        return [
            MODEL_INPUTS.index(feature.partition("=")[0])
            for feature in self.feature_names
        ]

    def features(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Build the feature vector: scaled age, glucose and bmi, the two flags, then one-hot smoking and gender.

        Each input is read from the column of the same name unless ``overrides`` supplies an expression for it.
        """
        inputs = _input_columns(overrides)
        numeric_features = F.array(
            *self.scaled(overrides).values(),
            *[inputs[name].cast("double") for name in FLAG_INPUTS],
        )
        return F.concat(
            numeric_features,
            *[self._encoded(name, inputs[name]) for name in CATEGORICAL_INPUTS],
        )

    def scaled(
        self, overrides: Mapping[str, Column] | None = None
    ) -> dict[str, Column]:
        """Return the standardised numeric inputs (the first three features), keyed by input name."""
        age, glucose, bmi = map(_input_columns(overrides).get, NUMERIC_INPUTS)
        return {
            "age": standardise(age, self.age_mean, self.age_std),
            "avg_glucose_level": standardise(
                glucose, self.glucose_mean, self.glucose_std
            ),
            "bmi": standardise(
                F.coalesce(bmi, F.lit(self.bmi_mean)), self.bmi_mean, self.bmi_std
            ),
        }

    def with_bmi_filled(self, records: DataFrame) -> DataFrame:
        """Impute null bmi values with the fitted mean."""
        return records.withColumn("bmi", F.coalesce("bmi", F.lit(self.bmi_mean)))

    def transform(self, records: DataFrame) -> DataFrame:
        """Impute bmi and add the ``features`` column."""
        return self.with_bmi_filled(records).withColumn("features", self.features())

    def intermediate_columns(self) -> dict[str, Column]:
        """Return the output of each intermediate preprocessing step as a separate column."""
        columns = {}
        for name, labels in self.labels.items():
            columns[f"{name}_idx"] = label_index(F.col(name), labels).cast("double")
            columns[f"{name}_enc"] = self._encoded(name, F.col(name))
        columns["num_features"] = F.array(
            *[F.col(name).cast("double") for name in NUMERIC_INPUTS]
        )
        columns["scaled_num_features"] = F.array(*self.scaled().values())
        return columns

    def _encoded(self, name: str, category: Column) -> Column:
        return one_hot(
            label_index(category, self.labels[name]), F.lit(len(self.labels[name]))
        )


def _input_columns(overrides: Mapping[str, Column] | None) -> dict[str, Column]:
    return {name: F.col(name) for name in MODEL_INPUTS} | dict(overrides or {})


def _fit_moments(records: DataFrame) -> dict[str, Row]:
    return {
        row["feature"]: row
        for row in compute_scaler_statistics(records).take(len(NUMERIC_INPUTS))
    }


def _fit_labels(records: DataFrame, least_share: float) -> dict[str, list[str]]:
    counts = count_categories(records).filter(F.col("category").isNotNull())
    if least_share:
        counts = counts.filter(F.col("n_rows") >= least_share * records.count())
    ranked = counts.orderBy(F.desc("n_rows"), "category").take(MAX_SLOTS + 1)
    if len(ranked) > MAX_SLOTS:
        raise ValueError(
            f"more than {MAX_SLOTS} categories; set least_share to leave the rare ones without a slot"
        )
    return {
        name: [row["category"] for row in ranked if row["column_name"] == name]
        for name in CATEGORICAL_INPUTS
    }
