"""Test the corpus pipeline end to end. The email address is synthetic."""

import pytest

import corpus_pipeline
from riskloom.llm.pieces import PieceCodec
from tests.builders import column, collect_rows
from tests.llm.builders import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    generate_low_quality_texts,
    prose,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_docs = [
        make_document(
            n, prose(n), source=["a", "b", None][n % 3], lang=[None, "en"][n % 2]
        )
        for n in range(30)
    ]
    pii_doc = make_document(
        30, f"{prose(30)} Write to jo@example.com today.", source="a"
    )
    low_quality_docs = [
        make_document(40 + n, text)
        for n, text in enumerate([*generate_low_quality_texts(1), *EDGE_CASE_TEXTS])
    ]
    duplicates = [
        clean_docs[0],
        make_document(31, prose(1).replace(" ", "\n")),
        dict.fromkeys(DOCUMENTS_SCHEMA) | {"text": prose(2)},
    ]
    stage_dfs = [
        with_conflicting_columns(
            make_documents_df(
                spark, *clean_docs, pii_doc, *low_quality_docs, *duplicates
            ),
            "kept",
            "spans",
            "size",
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        stage_dfs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    filtered_df, deduplicated_df, redacted_df, mixed_df = (
        df.select(*DOCUMENTS_SCHEMA) for df in stage_dfs[1:-1]
    )
    encoded_df = stage_dfs[-1]

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert column(filtered_df, "doc_id") == [None, 0, *range(32)]
    assert collect_rows(deduplicated_df, "doc_id") == [*clean_docs, pii_doc]
    assert collect_rows(redacted_df, "doc_id") == [
        *clean_docs,
        make_document(30, f"{prose(30)} Write to [EMAIL] today.", source="a"),
    ]
    n_words_before, n_words_after = (
        len(" ".join(column(df, "text")).split()) for df in (redacted_df, mixed_df)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=2)
    assert column(
        encoded_df.withColumn("text", PieceCodec(spark).decode("token_ids")), "text"
    ) == column(mixed_df, "text")


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    make_documents_df(spark, *EDGE_CASE_TEXTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
