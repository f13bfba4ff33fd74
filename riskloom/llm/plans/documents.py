"""Document-level reports for a corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import classifier, licenses, mixing, pii, quality, simhash
from riskloom.llm.corpus import read_table
from riskloom.llm.pieces import PieceCodec
from riskloom.llm.quality.rules import RESULT_COLUMNS as QUALITY_RESULTS
from riskloom.llm.texts import null_to_empty

# Default data mix: weights assigned cyclically to sources, ratio of output words to corpus words, and epoch limit.
MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_MAX_EPOCHS = 2

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``certain`` PII spans, plus all spans as ``kind:start:end``."""
    pii_df = pii.with_personal_data(
        read_table(spark, data_dir, "documents"), pii.default_detector(spark)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    mix_df = mixing.with_mix_shares(
        docs,
        mixing.assign_cyclic_weights(docs, MIX_WEIGHTS),
        MIX_VOLUME,
        MIX_MAX_EPOCHS,
    )
    return mix_df.select("doc_id", "size", "source_size", "target", "taken", "source")


SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. Labels in the 20% ``held_out`` split are not trained on."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = classifier.fit_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.with_score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions the three most common licenses, plus all detected license labels."""
    licenses_df = licenses.with_licenses(read_table(spark, data_dir, "documents"))
    base_detections = F.filter("detections", lambda detection: detection["pinned"])
    return licenses_df.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        F.array_join(
            F.array_sort(F.array_distinct(base_detections["label"])), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


LICENSE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), places AS (
    SELECT row_no, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license' THEN 'gpl'
    END AS label
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts)
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row_no)
GROUP BY row_no, doc_id, n_words
"""


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to the original text."""
    codec = PieceCodec(spark)
    encoded_df = codec.with_tokens(read_table(spark, data_dir, "documents"))
    round_trip = codec.decode("token_ids") == null_to_empty("text")
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, along with the underlying metrics."""
    return quality.with_quality_verdict(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", *QUALITY_RESULTS)


QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM placed WINDOW text AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n
    FROM (
        SELECT row_no, unnest([place, place + 1, place + 2]) AS covered
        FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row_no)
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum document ID in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
