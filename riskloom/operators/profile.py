"""Descriptive statistics of a cohort. Each report is one scan with map-side aggregation."""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.encoding import one_hot
from riskloom.functions.numbers import finite_or_null, percent, sample_std
from riskloom.operators.cohort import (
    age_band,
    is_complete,
    filter_labelled,
    with_numeric_bmi,
)
from riskloom.operators.keyed import fill_missing_keys
from riskloom.operators.ordered import with_running_totals
from riskloom.operators.reshape import unpivot_values, unpivot_columns
from riskloom.schemas import (
    CATEGORICAL_INPUTS,
    FLAG_INPUTS,
    LABEL,
    NUMERIC_INPUTS,
    PAYLOAD_FIELDS,
)

PREVIEW_ROWS = 20


def preview_records(
    records: DataFrame, key: str, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the key and the seven inputs of the first ``n_rows`` records, ordered by key."""
    return records.select(key, *PAYLOAD_FIELDS).orderBy(key).limit(n_rows)


def with_finite_numbers(screenings: DataFrame) -> DataFrame:
    """Convert age, glucose and bmi to finite numbers, replacing invalid values with null."""
    finite_columns = {
        name: finite_or_null(F.col(name)) for name in ("age", "avg_glucose_level")
    }
    return with_numeric_bmi(screenings).withColumns(finite_columns)


def summarize_records(records: DataFrame) -> DataFrame:
    """Summarize usable records in one row: row count, mean and range of each numeric input, and flag prevalence.

    Mean imputation changes neither the mean nor the range of bmi, so this can run before or after it.
    """

    def mean_and_range_aggregates(name: str, suffix: str) -> list[Column]:
        agg_funcs = {"avg": F.avg, "min": F.min, "max": F.max}
        return [
            agg_func(name).alias(f"{prefix}_{suffix}")
            for prefix, agg_func in agg_funcs.items()
        ]

    def prevalence_aggregates(flag: str) -> list[Column]:
        n_flagged = F.count_if(F.col(flag) == 1)
        return [
            n_flagged.alias(f"n_{flag}"),
            percent(n_flagged, F.count("*")).alias(f"{flag}_pct"),
        ]

    return records.agg(
        F.count("*").alias("n_rows"),
        *mean_and_range_aggregates("age", "age"),
        sample_std(F.col("age")).alias("std_age"),
        *mean_and_range_aggregates("avg_glucose_level", "glucose"),
        *mean_and_range_aggregates("bmi", "bmi"),
        *prevalence_aggregates("hypertension"),
        *prevalence_aggregates("heart_disease"),
    )


def compute_scaler_statistics(records: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation that each numeric input has after mean imputation.

    An imputed value adds a row but no squared deviation, so one pass over the unimputed data is enough.
    """

    def compute_moments(value: Column) -> Column:
        n_rows = F.count("*")
        n_values = F.count(value)
        squared_deviations = F.when(n_values == 1, 0.0).otherwise(
            sample_std(value) ** 2 * (n_values - 1)
        )
        return F.struct(
            n_rows.alias("n_rows"),
            (n_rows - n_values).alias("n_filled"),
            F.avg(value).alias("mean_value"),
            F.sqrt(F.try_divide(squared_deviations, n_rows - 1)).alias("std_value"),
        )

    return _aggregate_numeric_inputs(records, compute_moments)


def compute_numeric_statistics(records: DataFrame) -> DataFrame:
    """Compute non-null and null counts, mean, sample standard deviation and range per numeric input.

    Also supports streaming DataFrames.
    """

    def compute_statistics(value: Column) -> Column:
        return F.struct(
            F.count(value).alias("n_values"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.avg(value).alias("mean_value"),
            sample_std(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return _aggregate_numeric_inputs(records, compute_statistics)


def _aggregate_numeric_inputs(
    records: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    wide = records.agg(*[agg_func(F.col(name)).alias(name) for name in NUMERIC_INPUTS])
    return wide.select(unpivot_columns(NUMERIC_INPUTS, "feature", "statistics")).select(
        "feature", "statistics.*"
    )


def count_categories(records: DataFrame) -> DataFrame:
    """Count rows per category of smoking status and of gender, treating null as its own category."""
    unpivoted = records.select(
        unpivot_columns(CATEGORICAL_INPUTS, "column_name", "category")
    )
    return unpivoted.groupBy("column_name", "category").agg(
        F.count("*").alias("n_rows")
    )


def vocabulary(records: DataFrame) -> DataFrame:
    """Return each category's count, index and one-hot encoding, indexed by descending frequency and then code point.

    Null is indexed last and encoded as all zeros, like any unseen category at inference time.
    """
    counts = count_categories(records).withColumn(
        "n_labels", F.col("category").isNotNull().cast("int")
    )
    order_by = [F.desc("n_labels"), F.desc("n_rows"), F.asc("category")]
    ranked = with_running_totals(counts, ["column_name"], order_by, ["n_labels"])
    index = F.col("n_labels_before").cast("int")
    size = F.col("n_labels_total").cast("int")
    return ranked.select(
        "column_name",
        "category",
        "n_rows",
        index.alias("idx"),
        one_hot(index, size).alias("encoded"),
    )


def count_missing_values(screenings: DataFrame) -> DataFrame:
    """Count missing values per column in all screenings ('raw') and in complete ones after imputation ('clean')."""
    columns = [*PAYLOAD_FIELDS, LABEL]
    stage_filters = {"raw": F.lit(True), "clean": F.col("complete")}

    def count_missing(stage: str, name: str) -> Column:
        n_null = F.count_if(stage_filters[stage] & F.col(name).isNull())
        if (stage, name) == ("clean", "bmi"):
            has_mean = F.count_if(stage_filters[stage] & F.col(name).isNotNull()) > 0
            return F.when(has_mean, 0).otherwise(n_null)
        return n_null

    count_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("column_name"),
            F.count_if(stage_filters[stage]).alias("n_rows"),
            count_missing(stage, name).alias("n_missing"),
        )
        for stage in stage_filters
        for name in columns
    ]
    counts = with_finite_numbers(screenings.withColumn("complete", is_complete())).agg(
        F.array(*count_structs).alias("cells")
    )
    return counts.select(F.inline("cells")).withColumn(
        "missing_pct", percent(F.col("n_missing"), F.col("n_rows"))
    )


def compute_correlations(screenings: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric inputs, flags and label, using rows with both values."""
    binary_columns = {
        name: F.when(F.col(name).isin(0, 1), F.col(name).cast("double"))
        for name in (*FLAG_INPUTS, LABEL)
    }
    cleaned = with_finite_numbers(screenings).withColumns(binary_columns)
    pairs = list(combinations([*NUMERIC_INPUTS, *binary_columns], 2))
    pair_structs = [
        F.struct(
            F.lit(index).alias("pair_no"),
            F.col(column_a).alias("a"),
            F.col(column_b).alias("b"),
        )
        for index, (column_a, column_b) in enumerate(pairs)
    ]
    pair_values = cleaned.select(F.inline(F.array(*pair_structs))).dropna()

    # corr() fails on a constant column in ANSI mode, so the division is guarded here.
    coefficient = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    clamped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlations = pair_values.groupBy("pair_no").agg(
        F.count("*").alias("n_rows"), F.when(both_vary, clamped).alias("correlation")
    )

    names = F.lit([list(pair) for pair in pairs])[F.col("pair_no")]
    all_pairs = fill_missing_keys(
        correlations, "pair_no", range(len(pairs)), ["n_rows"]
    )
    return all_pairs.select(
        names[0].alias("column_a"), names[1].alias("column_b"), "n_rows", "correlation"
    )


def compute_quantiles_by_label(
    screenings: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each numeric input per label, using mergeable sketches with a rank error of 0.01%."""
    records = with_finite_numbers(filter_labelled(screenings))
    unpivoted = records.select(
        LABEL, unpivot_columns(NUMERIC_INPUTS, "feature", "value")
    )
    quantiles = unpivoted.groupBy(LABEL, "feature").agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", [pct / 100 for pct in percentiles], 10_000).alias(
            "estimates"
        ),
    )
    estimates = {
        pct: F.col("estimates")[index] for index, pct in enumerate(percentiles)
    }
    non_empty = quantiles.filter(F.col("n_values") > 0)
    return non_empty.select("*", unpivot_values(estimates, "pct", "estimate")).select(
        LABEL, "feature", "pct", "n_values", "estimate"
    )


def compute_label_rate_by_factor(screenings: DataFrame) -> DataFrame:
    """Compute the stroke rate per age band, category and flag value, and the relative risk versus all other records."""
    factors = {
        "age_band": age_band(),
        **{name: F.col(name) for name in (*CATEGORICAL_INPUTS, *FLAG_INPUTS)},
    }
    records = filter_labelled(screenings)
    count_aggregates = [
        F.count("*").alias("n_rows"),
        F.count_if(F.col(LABEL) == 1).alias("n_strokes"),
    ]
    unpivoted = records.select(
        LABEL,
        unpivot_values(
            {k: value.cast("string") for k, value in factors.items()}, "factor", "item"
        ),
    )

    totals = records.select(F.struct(*count_aggregates)).scalar()
    n_rows = F.col("n_rows")
    n_strokes = F.col("n_strokes")
    reference_rate = F.try_divide(
        totals["n_strokes"] - n_strokes, totals["n_rows"] - n_rows
    )
    rates = {
        "rate_pct": percent(n_strokes, n_rows),
        "relative_risk": F.try_divide(n_strokes / n_rows, reference_rate),
    }
    return unpivoted.groupBy("factor", "item").agg(*count_aggregates).withColumns(rates)
