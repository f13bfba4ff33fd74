"""Test the named corpus queries against SQL, brute force or held-out labels."""

import hashlib
import zlib

import pandas as pd
import pytest

from riskloom.llm.plans import documents, embeddings, pages
from tests.builders import to_indexed_pandas, column, compute_roc_auc, collect_rows
from tests.comparison import assert_matches_sql, run_sql
from tests.llm.test_neighbours import compute_recall_at_k
from tests.llm.test_pii import find_expected_pii_spans
from tests.llm.test_simhash import (
    find_pairs_within_hamming_distance,
    find_connected_components,
    simhash_by_hand,
)


def read_document_texts(data_dir: str) -> pd.Series:
    return pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id").text


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (documents.source_mix, documents.SOURCE_SIZES_SQL),
        (documents.license_report, documents.LICENSE_PHRASES_SQL),
        (documents.quality_verdicts, documents.QUALITY_COUNTS_SQL),
        (pages.archived_pages, pages.ARCHIVED_RECORDS_SQL),
    ],
    ids=["mix", "licenses", "quality", "archives"],
)
def test_query_matches_reference_sql_on_shared_columns(
    spark, small_dir, query, statement
):
    assert_matches_sql(
        query(spark, small_dir).select(run_sql(statement, small_dir).column_names),
        statement,
        small_dir,
    )


def test_untyped_columns_are_treated_as_null(spark, tmp_path):
    untyped_columns = dict.fromkeys(["text", "lang", "source", "n_chars"], [None, None])
    pd.DataFrame({"doc_id": [1, 2], **untyped_columns}).to_parquet(
        tmp_path / "documents.parquet"
    )
    for query in (documents.quality_verdicts, documents.license_report):
        assert column(query(spark, str(tmp_path)), "n_words") == [0, 0]


def test_pii_report_hashes_counts_and_lists_strict_spans(spark, medium_dir):
    report = to_indexed_pandas(
        documents.personal_data_report(spark, medium_dir), "doc_id"
    )
    for doc_id, text in read_document_texts(medium_dir).items():
        strict_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_expected_pii_spans(text)
        ]
        assert (
            report.base_sha256[doc_id]
            == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        )
        assert report.filter(like="n_").loc[doc_id].sum() == len(strict_spans)
        assert set(strict_spans) <= set(report.spans[doc_id].split(","))


def test_simhash_groups_match_brute_force(spark, small_dir):
    fingerprints = {
        doc_id: simhash_by_hand(text)
        for doc_id, text in read_document_texts(small_dir).items()
    }
    groups = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    ]
    assert sorted(documents.simhash_groups(spark, small_dir).collect()) == sorted(
        expected
    )


def test_classifier_and_rules_agree_with_held_out_labels(spark, medium_dir):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet").set_index("doc_id")
    scores = to_indexed_pandas(documents.quality_scores(spark, medium_dir), "doc_id")
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.index
    ]
    held_out = labels.join(scores).query("held_out")
    assert compute_roc_auc(held_out.quality, held_out.score) > 0.9
    assert (held_out.predicted == held_out.quality).mean() > 0.93

    verdicts = labels.join(
        to_indexed_pandas(documents.quality_verdicts(spark, medium_dir), "doc_id")
    ).query("n_words >= 50")
    assert (verdicts.kept == verdicts.quality).mean() > 0.98


def test_tokenization_round_trips_all_documents(spark, small_dir):
    assert to_indexed_pandas(
        documents.piece_tokens(spark, small_dir), "doc_id"
    ).round_trip.sum() == len(read_document_texts(small_dir))


def test_nearest_embeddings_recall_against_brute_force(spark, small_dir):
    embeddings_pdf = pd.read_parquet(f"{small_dir}/embeddings.parquet")
    vectors = {
        vec_id: vector.astype(float)
        for vec_id, vector in zip(embeddings_pdf.vec_id, embeddings_pdf.embedding)
    }
    results = collect_rows(embeddings.nearest_embeddings(spark, small_dir))
    assert (
        compute_recall_at_k(results, vectors, [n for n in vectors if n % 20 == 0], 20)
        >= 0.95
    )
