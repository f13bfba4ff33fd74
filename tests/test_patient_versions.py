"""Test version history for patients with small and large record counts. All records are synthetic."""

from itertools import groupby
from random import Random

import pytest

from riskloom.jobs import patient_history
from riskloom.jobs.patient_history import SCORED_RECORDS_SCHEMA, SOURCE_TABLES, versions
from riskloom.sources.workspace import create_small_dataframe, write_table
from tests.builders import DEFAULT_SCREENING_FIELDS


def make_ordered_records() -> list[dict]:
    rng = Random(1)
    records = []
    for patient_id, n_per_table in enumerate([1, 2, 3, 40]):
        for source_table in SOURCE_TABLES:
            for index in range(n_per_table):
                age = rng.choice([50.0, 70.0])
                bmi = rng.choice([None, None, 25.0])
                source = {
                    "source_table": source_table,
                    "source_id": 10 * index + patient_id,
                }
                score = {"probability": age / 100, "prediction": float(age > 60)}
                records.append(
                    {
                        "patient_id": patient_id,
                        **source,
                        **DEFAULT_SCREENING_FIELDS,
                        "age": age,
                        "bmi": bmi,
                        **score,
                    }
                )
    return records


def compute_expected_versions() -> list[tuple]:
    expected = []
    for patient_id, patient_records in groupby(
        make_ordered_records(), lambda record: record["patient_id"]
    ):
        runs = [
            list(run)
            for _, run in groupby(
                patient_records, lambda record: (record["age"], record["bmi"])
            )
        ]
        for index, run in enumerate(runs):
            prediction_delta = run[0]["prediction"] - runs[index - 1][0]["prediction"]
            change = (
                {1: "rose", -1: "fell", 0: "same"}[prediction_delta]
                if index
                else "first"
            )
            source = (run[0]["source_table"], run[0]["source_id"])
            score = (run[0]["probability"], run[0]["prediction"])
            expected.append(
                (
                    patient_id,
                    index + 1,
                    *source,
                    len(run),
                    *score,
                    change,
                    run is runs[-1],
                )
            )
    return expected


def test_unskewed_records_are_shuffled_once_and_not_materialized(
    spark, tmp_path, capsys
):
    records_df = write_table(
        create_small_dataframe(spark, make_ordered_records(), SCORED_RECORDS_SCHEMA),
        f"{tmp_path}/records",
    )
    versions_df = versions(records_df)
    versions_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert set(versions_df.inputFiles()) == set(records_df.inputFiles())


@pytest.mark.parametrize("most_in_task", [0, 4, 100])
def test_versions_are_independent_of_skew_threshold(
    spark, many_slices, monkeypatch, most_in_task
):
    monkeypatch.setattr(patient_history, "MAX_RECORDS_IN_TASK", most_in_task)
    versions_df = versions(
        create_small_dataframe(
            spark, make_ordered_records()[::-1], SCORED_RECORDS_SCHEMA
        )
    )
    assert sorted(versions_df.collect()) == compute_expected_versions()
