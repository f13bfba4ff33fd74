"""Serialization, parsing and validation of JSON screening messages.

All transformations are row-level, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import parse_decimal, finite_or_null, truncate_to_int
from riskloom.operators.reshape import pushdown_barrier
from riskloom.schemas import (
    BMI_NOT_MEASURED,
    CATEGORICAL_INPUTS,
    FLAG_INPUTS,
    NUMERIC_INPUTS,
    PAYLOAD_FIELDS,
    UNKNOWN_CATEGORY,
    to_ddl,
)

# Default values that the publisher substitutes for nulls.
SENDER_DEFAULTS = {
    "age": 0,
    "hypertension": 0,
    "heart_disease": 0,
    "avg_glucose_level": 0.0,
    "bmi": BMI_NOT_MEASURED,
    "smoking_status": UNKNOWN_CATEGORY,
    "gender": UNKNOWN_CATEGORY,
}

REQUIRED_SCORING_FIELDS = NUMERIC_INPUTS + FLAG_INPUTS

# Matches a comma before the last one or two digits. A comma before three could be a thousands separator.
_DECIMAL_COMMA_PATTERN = r",(?=[0-9]{1,2} *\z)"


def encode_payload(defaults: Mapping[str, Any] = SENDER_DEFAULTS) -> Column:
    """Serialize a screening's seven inputs as UTF-8 JSON, with age in whole years.

    The patient ID and the label are never included.
    """
    values = {name: F.col(name) for name in PAYLOAD_FIELDS} | {
        "age": truncate_to_int(F.col("age"))
    }
    message = F.struct(
        *[
            F.coalesce(value, F.lit(defaults.get(name))).alias(name)
            for name, value in values.items()
        ]
    )
    return F.to_json(message, {"ignoreNullFields": "false"}).cast("binary")


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Parse each payload, adding ``is_object`` and the seven typed fields.

    An invalid field becomes null without affecting the others, and a malformed payload never fails the job.
    """
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    schema = to_ddl({**PAYLOAD_FIELDS, "_flawed": "string"})
    parsed = messages.withColumn(
        "json",
        pushdown_barrier(
            F.from_json(text, schema, {"columnNameOfCorruptRecord": "_flawed"})
        ),
    )
    # Type mismatches and malformed JSON are both marked corrupt. Only those payloads are reparsed, without a schema.
    is_object = F.col("json").isNotNull() & (
        F.col("json._flawed").isNull() | F.json_object_keys(text).isNotNull()
    )
    values = {name: F.col("json")[name] for name in PAYLOAD_FIELDS}
    values["avg_glucose_level"] = finite_or_null(values["avg_glucose_level"])
    values["bmi"] = parse_decimal(values["bmi"])
    fields = {name: F.when(F.col("is_object"), value) for name, value in values.items()}
    return parsed.withColumn("is_object", is_object).withColumns(fields).drop("json")


def smoking_status_or_unknown() -> Column:
    """Default a live record's null smoking status to 'unknown', which may be in a model's vocabulary."""
    return F.coalesce("smoking_status", F.lit(UNKNOWN_CATEGORY))


def clean_messages(
    messages: DataFrame, required_fields: Sequence[str] = REQUIRED_SCORING_FIELDS
) -> DataFrame:
    """Parse messages and drop those missing a required field. Unlike the batch path, nothing is imputed."""
    complete = parse_payloads(messages).dropna(subset=list(required_fields))
    return complete.withColumn("smoking_status", smoking_status_or_unknown()).drop(
        "payload", "is_object"
    )


def first_null_column(columns: Sequence[str]) -> Column:
    """Return the name of the first null column, or null if there is none."""
    return F.coalesce(*[F.when(F.col(name).isNull(), name) for name in columns])


def unusable_reason() -> Column:
    """Return the reason a parsed message cannot be scored, or null if it is valid."""
    return (
        F.when(F.coalesce(F.octet_length("payload"), F.lit(0)) == 0, "no_payload")
        .when(~F.col("is_object"), "not_object")
        .otherwise(first_null_column(REQUIRED_SCORING_FIELDS))
    )


def repair_messages(quarantine: DataFrame) -> DataFrame:
    """Return the quarantined messages that can be repaired unambiguously, with payloads rewritten for scoring.

    Handles numeric strings, decimal commas, fractional ages and flags such as ``true`` or ``1.0``. Integers are
    preserved, including unexpected codes such as 9, which scoring accepts. Missing values are not imputed.
    """
    string_fields = F.from_json(
        F.col("payload").cast("string"), to_ddl(dict.fromkeys(PAYLOAD_FIELDS, "string"))
    )
    candidates = quarantine.filter(
        F.col("reason").isin(*REQUIRED_SCORING_FIELDS)
    ).withColumn("sent", pushdown_barrier(string_fields))
    raw_fields = F.col("sent")

    def parse_number(name: str) -> Column:
        return parse_decimal(
            F.regexp_replace(raw_fields[name], _DECIMAL_COMMA_PATTERN, ".")
        )

    def parse_flag(name: str) -> Column:
        code = (
            F.when(raw_fields[name] == "true", 1)
            .when(raw_fields[name] == "false", 0)
            .otherwise(parse_number(name))
        )
        return F.when(code == truncate_to_int(code), truncate_to_int(code))

    values = {
        "age": truncate_to_int(parse_number("age")),
        "avg_glucose_level": parse_number("avg_glucose_level"),
        "bmi": parse_number("bmi").cast("string"),
        **{name: parse_flag(name) for name in FLAG_INPUTS},
        **{name: raw_fields[name] for name in CATEGORICAL_INPUTS},
    }
    repaired = candidates.withColumns(values).dropna(
        subset=list(REQUIRED_SCORING_FIELDS)
    )
    return repaired.withColumn("payload", encode_payload(defaults={})).select(
        *quarantine.columns
    )
