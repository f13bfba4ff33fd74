"""Helpers for building test rows and reading results. All test records are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskloom.models.forest import Forest, Node
from riskloom.models.preprocessing import Preprocessing
from riskloom.models.release import Release
from riskloom.operators.csv_lines import HEADER
from riskloom.schemas import DELIVERY_FIELDS
from riskloom.sources.workspace import create_small_dataframe

START_TIME = datetime(2025, 3, 7, tzinfo=UTC)

DEFAULT_SCREENING_FIELDS = {
    "age": 50,
    "hypertension": 0,
    "heart_disease": 0,
    "avg_glucose_level": 90.5,
    "bmi": "25.0",
    "smoking_status": "never",
    "gender": "female",
}

PREPROCESSING = Preprocessing(
    ["never", "unknown"], ["female", "male"], 50.0, 10.0, 100.0, 20.0, 25.0, 5.0
)


def make_leaf(risk: float) -> Node:
    return Node(None, None, None, None, risk)


# Predicts a stroke for every patient over 60.
RELEASE = Release(
    1,
    START_TIME,
    PREPROCESSING,
    Forest([[Node(0, 1.0, 1, 2, 0.5), make_leaf(0.25), make_leaf(0.75)]]),
)


def make_timestamp(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def payload(**changes) -> bytes:
    return json.dumps(DEFAULT_SCREENING_FIELDS | changes).encode()


def make_message(message_id: int, arrived_at: datetime = START_TIME, **changes) -> dict:
    position = {"message_id": message_id, "shard_no": 0, "shard_offset": message_id}
    return (
        position
        | {
            "clinic_id": 1,
            "sent_at": arrived_at,
            "arrived_at": arrived_at,
            "payload": payload(),
        }
        | changes
    )


def make_screening(record_id: int, **changes) -> dict:
    return {
        "record_id": record_id,
        "patient_id": record_id,
        **DEFAULT_SCREENING_FIELDS,
        "stroke": 0,
    } | changes


def prediction(message_id: int, **changes) -> dict:
    scores = {
        "prediction": 0.0,
        "probability": 0.25,
        "release_id": 1,
        "scored_at": START_TIME,
    }
    return {
        "message_id": message_id,
        "clinic_id": 1,
        **DEFAULT_SCREENING_FIELDS,
        "bmi": 25.0,
        **scores,
    } | changes


def make_outcome_report(
    message_id: int, stroke: int | None, reported_at: datetime | None = START_TIME
) -> dict:
    return {"message_id": message_id, "stroke": stroke, "reported_at": reported_at}


def make_csv_line(patient_id: int | str, **changes) -> str:
    """Build one line of a CSV delivery file."""
    fields = {
        "patient_id": patient_id,
        **DEFAULT_SCREENING_FIELDS,
        "stroke": 0,
        "remark": "",
    } | changes
    return ",".join(str(fields[name]) for name in DELIVERY_FIELDS)


def make_separable_csv_lines(n_lines: int = 200) -> list[str]:
    """Build CSV lines whose stroke label is 1 if and only if the patient is 70 or older."""
    return [
        make_csv_line(i, age=i % 100, stroke=int(i % 100 >= 70)) for i in range(n_lines)
    ]


def append_to_feed(spark, feed, *rows: dict) -> None:
    """Append the rows to a directory-backed topic or feed as a single file."""
    feed.append(create_small_dataframe(spark, rows, feed.layout).coalesce(1))


def write_delivery_csv(path, *lines: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (HEADER, *lines)))


def read_report(directory) -> dict:
    return json.loads(Path(directory, "report.json").read_text())


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def column(df: DataFrame, name: str) -> list:
    """Collect the column's values in ascending order."""
    return [row[name] for row in collect_rows(df.select(name), name)]


def to_indexed_pandas(df: DataFrame, index_col="record_id") -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(index_col).sort_index()


def compute_confusion_matrix(labeled_pdf: pd.DataFrame) -> dict[str, int]:
    """Compute the confusion matrix from rows with a prediction and a label."""
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    return {
        name: ((labeled_pdf.prediction == pred) & (labeled_pdf.stroke == label)).sum()
        for name, (pred, label) in cells.items()
    }


def compute_roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (1 + np.sign(scores[labels == 1, None] - scores[None, labels == 0])).mean() / 2
    )
