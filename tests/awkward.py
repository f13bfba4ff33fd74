"""A small synthetic dataset in which nearly every row is an edge case or deliberately malformed.

The data is skewed: one clinic, one patient and one message each account for about a third of their table.
Timestamps fall on window, session and interval boundaries, in the week of a New York daylight saving transition.
"""

import csv
import io
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.operators.csv_lines import HEADER
from riskloom.schemas import DELIVERY_FIELDS, to_ddl
from riskloom.sources.dataset import TABLE_SCHEMAS
from tests.builders import make_timestamp, make_message, payload

# Keep small shuffles spread over multiple partitions, as they would be on large data.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
FLAG_VALUES = [0, 0, 0, 0, 0, 1, 1, 1, 2, 9, -1, None]
BMI_STRINGS = [
    None,
    "",
    "N/A",
    "NaN",
    "Infinity",
    " 27.1 ",
    "2.71E+01",
    "27,4",
    "1e999",
    "5d",
    "0x1p4",
    ".5",
    "7.",
    "+3",
]
BMI_STRINGS += ["\t4", "٢٧", "-", "1 2"]
SMOKING_STATUSES = [
    "never",
    "never",
    "former",
    "Never",
    "never ",
    "",
    "unknown",
    "a, b",
    'say "no"',
    "x=y",
    None,
]
# The last two sort differently by code point and by UTF-16 code unit.
GENDERS = [
    "female",
    "male",
    " male",
    "féminin",
    "féminin",
    "null",
    "#",
    "\\",
    None,
    "ｆ",
    "\U0001d41f",
]

PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b" {} ",
    b"[]",
    b"17",
    b"null",
    b'"text"',
    b"ping",
    b"\xff\xfe",
    b'{"age": 4',
]
PAYLOADS += [
    b"[" + payload() + b"]",
    payload()[:-4],
    payload()[:-1],
    b'{"age": 5, "gender": "\xe9"}',
]
PAYLOADS += [
    b'{"age": 5, "gender": "a\\q}',
    b'{"age": "x", "bmi": 3',
    b'{"avg_glucose_level": 1e999, "bmi": 1e999}',
]
PAYLOADS += [
    payload(age=value)
    for value in (5.0, "7", True, None, 2**31, -(2**31), 10**30, {"age": 1}, [1], "")
]
PAYLOADS += [
    payload(avg_glucose_level=value)
    for value in ("NaN", "90.5", 90, None, False, [2.5], 10**25)
]
PAYLOADS += [
    payload(bmi=value) for value in (*BMI_STRINGS, 22.5, 22, True, [20], "4\n")
]
PAYLOADS += [payload(gender=value) for value in (1, True, [1, 2], {"a": 1})]
PAYLOADS += [
    payload(BMI="30", Age=3),
    payload(device={"age": 8}),
    payload(_flawed="x"),
    payload(remark="x" * 30_000),
]


def _fields(rng: random.Random) -> dict:
    def maybe_edge_case(typical_value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else typical_value

    return {
        "age": maybe_edge_case(
            float(rng.randint(0, 100)),
            [*NON_FINITE_VALUES, -1.0, -0.5, 0.08, 100.0, 100.5, 240.0],
        ),
        "hypertension": rng.choice(FLAG_VALUES),
        "heart_disease": rng.choice(FLAG_VALUES),
        "avg_glucose_level": maybe_edge_case(
            round(rng.uniform(50, 250), 1),
            [*NON_FINITE_VALUES, 0.0, -5.5, -10.0, 100.0, 100.0],
        ),
        "bmi": maybe_edge_case(str(round(rng.uniform(15, 45), 1)), BMI_STRINGS),
        "smoking_status": rng.choice(SMOKING_STATUSES),
        "gender": rng.choice(GENDERS),
    }


def _generate_screenings(rng: random.Random) -> list[dict]:
    rows = [
        {
            "record_id": i * 7 - 500,
            "patient_id": rng.choice([5, None, *rng.choices(range(90), k=1)]),
        }
        | _fields(rng)
        | {
            "stroke": rng.choice(FLAG_VALUES),
            "remark": rng.choice([None, 'a, "b"', '"', "ends in \\"]),
        }
        for i in range(400)
    ]
    rows[0] |= {"age": 3e9, "hypertension": None}
    return rows


def _generate_screening_lines(rng: random.Random) -> list[dict]:
    def to_csv_line(row: dict) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            [row[name] for name in DELIVERY_FIELDS]
        )
        return buffer.getvalue()

    lines = [
        to_csv_line(row | {"patient_id": row["patient_id"] and row["patient_id"] * 2})
        for row in _generate_screenings(rng)
    ]
    lines += [
        None,
        "",
        "   ",
        "\t",
        HEADER,
        "1",
        ",,,,,,,,,",
        ",,,,,,,,",
        ",,,,,,,,,,",
        "," * 30_000,
    ]
    lines += ["#1,m,3,0,0,4,5,s,0,"]
    lines += [
        f"{patient_id},m,3,0,0,4,5,s,0,"
        for patient_id in (" 7 ", "+8", "1.0", 2**63, -(2**63), " ", "1e2", "9L")
    ]
    lines += [
        f"1,m,{age},0,0,4,5,s,0,"
        for age in ("61y", " 1.5 ", "1e1", "2147483647.9", "-2147483648.9", "-0.9")
    ]
    lines += [f"1,m,3,{flag},0,4,5,s,0," for flag in ("yes", "1.0", 2**31, "-0", "007")]
    rng.shuffle(lines)

    file_names = ["b.csv", "b.csv", "a folder/é:*.csv", "_hidden.csv"]
    rows = [
        {"file_name": rng.choice(file_names), "line_no": 3 * i + 2, "line_text": line}
        for i, line in enumerate(lines)
    ]
    rows += [
        {"file_name": "whole.csv", "line_no": 2**30, "line_text": "3,1,40,,0,100,30,,,"}
    ]
    headers = {
        "b.csv": HEADER,
        "header only.csv": HEADER,
        "_hidden.csv": "1,m,3,0,0,4,5,s,0,",
        "whole.csv": None,
    }
    rows += [
        {"file_name": name, "line_no": 1, "line_text": line}
        for name, line in headers.items()
    ]
    return [row | {"line_id": i * 5 - 100} for i, row in enumerate(rows)]


def _generate_messages(rng: random.Random) -> list[dict]:
    def to_payload(fields: dict) -> bytes:
        finite_fields = {
            k: None if isinstance(v, float) and not math.isfinite(v) else v
            for k, v in fields.items()
        }
        return payload(
            **finite_fields
            | {"age": finite_fields["age"] and int(finite_fields["age"])}
        )

    rows = []
    for content in [*PAYLOADS, *(to_payload(_fields(rng)) for _ in range(300))]:
        seconds = (
            rng.randrange(4) * 86_400
            + rng.randrange(-20, 20) * 300
            + rng.choice([0, 0, 0, 1e-6, -1e-6])
        )
        delay = rng.choice([0, 0, 1, 1, 299, 600, 600.000001, -1e-6, -1e7, 1e6, None])
        sent_at = None if delay is None else make_timestamp(seconds=seconds - delay)
        clinic_id = rng.choice([1, 1, 2, 3, -4, None])
        rows.append(
            make_message(
                0,
                make_timestamp(seconds=seconds),
                clinic_id=clinic_id,
                sent_at=sent_at,
                payload=content,
            )
        )
    for original in rng.sample(rows, 40) + rows[:2]:
        arrived_at = original["arrived_at"]
        for _ in range(rng.randint(1, 4)):
            arrived_at += (
                make_timestamp(
                    seconds=rng.choice([0, 1, 80_000, 86_400, 86_400.000001, 200_000])
                )
                - make_timestamp()
            )
            rows.append(original | {"arrived_at": arrived_at})
    rows += [rows[-1]] * 200

    rng.shuffle(rows)
    offsets = {0: -(2**50), 1: 4090, 7: 2**28 - 40}
    for i, row in enumerate(rows):
        shard_no = rng.choice(list(offsets))
        offsets[shard_no] += rng.choice([1] * 12 + [2, 3, 5000, 2**30, 2**47])
        rows[i] = row | {
            "message_id": i - 20,
            "shard_no": shard_no,
            "shard_offset": offsets[shard_no],
        }
    return rows


def _generate_predictions(rng: random.Random) -> list[dict]:
    edge_case_scores = [
        *NON_FINITE_VALUES,
        0.0,
        -0.0,
        1.0,
        0.5,
        0.07,
        0.29,
        0.57,
        0.3,
        -0.2,
        1.5,
        1e300,
        math.nextafter(0.35, 1),
    ]
    rows_by_key = {}
    for _ in range(500):
        key = {
            "message_id": rng.randrange(-20, 330),
            "scored_at": make_timestamp(minutes=rng.randrange(-2000, 2000) * 2.5),
        }
        rows_by_key[tuple(key.values())] = (
            _fields(rng)
            | key
            | {
                "clinic_id": rng.choice([1, 1, 2, 3, None]),
                "age": rng.choice([rng.randint(0, 100)] * 12 + [None, -1, 0, 100, 101]),
                "bmi": rng.choice(
                    [round(rng.uniform(15, 45), 1)] * 8 + NON_FINITE_VALUES
                ),
                "prediction": rng.choice([0.0] * 6 + [1.0] * 6 + [2.0, 0.5, math.nan]),
                "probability": rng.choice(
                    [round(rng.random(), 2), rng.random(), rng.choice(edge_case_scores)]
                ),
                "release_id": rng.choice([1] * 20 + [2] * 20 + [9, 12]),
            }
        )
    distinct_rows = list(rows_by_key.values())
    return distinct_rows + distinct_rows[:30] + distinct_rows[:1] * 250


def _generate_outcome_reports(
    rng: random.Random, predictions: list[dict]
) -> list[dict]:
    week_seconds = 7 * 86_400
    rows = []
    for prediction in rng.sample(predictions, 450):
        delay = rng.choice(
            [
                0,
                -1e-6,
                3600,
                week_seconds - 1800,
                week_seconds,
                week_seconds + 1e-6,
                3 * week_seconds,
                None,
            ]
        )
        reported_at = (
            None
            if delay is None
            else prediction["scored_at"]
            + (make_timestamp(seconds=delay) - make_timestamp())
        )
        rows.append(
            {
                "message_id": prediction["message_id"],
                "stroke": rng.choice(FLAG_VALUES),
                "reported_at": reported_at,
            }
        )
    return (
        rows
        + rows[:20]
        + [{"message_id": 10**15, "stroke": 1, "reported_at": make_timestamp()}]
    )


def generate_random_tree(
    rng: random.Random, n_features: int, max_depth: int
) -> list[dict]:
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(
            {
                "feature": None,
                "threshold": None,
                "left_pos": None,
                "right_pos": None,
                "risk": rng.random(),
            }
        )
        if remaining_depth and rng.random() < 0.85:
            split = {
                "feature": rng.randrange(n_features),
                "threshold": rng.choice([-0.5, 0.0, 0.5, 1.0]),
            }
            nodes[node_index] |= split | {
                "right_pos": build_subtree(remaining_depth - 1),
                "left_pos": build_subtree(remaining_depth - 1),
            }
        return node_index

    build_subtree(max_depth)
    return nodes


def _generate_releases(rng: random.Random) -> list[dict]:
    def make_release(
        release_id: int,
        day: int,
        smoking_labels: list,
        gender_labels: list,
        depths: list,
        **overrides: float,
    ) -> dict:
        scaler = {
            "age_mean": 50.0,
            "age_std": 10.0,
            "glucose_mean": 100.0,
            "glucose_std": 40.0,
        }
        trees = [
            generate_random_tree(
                rng, 5 + len(smoking_labels) + len(gender_labels), depth
            )
            for depth in depths
        ]
        base_fields = {
            "release_id": release_id,
            "saved_at": make_timestamp(days=day),
            "bmi_mean": 28.0,
            "bmi_std": 6.0,
        }
        return (
            base_fields
            | scaler
            | overrides
            | {
                "smoking_labels": smoking_labels,
                "gender_labels": gender_labels,
                "trees": trees,
            }
        )

    return [
        make_release(
            9,
            1,
            ["never", "", "unknown", "x=y"],
            ["male", "féminin", "unknown"],
            [5, 5, 0, 3, 5, 5],
        ),
        make_release(3, 0, [], [], [4]),
        make_release(4, 1, ["former"], ["female"], [2, 2]),
        make_release(5, 3, ["never"], ["female", "male"], [5, 1, 4], glucose_std=0.0),
    ]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    predictions = _generate_predictions(rng)
    return {
        "screenings": _generate_screenings(rng),
        "screening_lines": _generate_screening_lines(rng),
        "topic_messages": _generate_messages(rng),
        "stored_predictions": predictions,
        "outcome_reports": _generate_outcome_reports(rng, predictions),
        "saved_models": _generate_releases(rng),
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, rows in rows_by_table.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name])))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
