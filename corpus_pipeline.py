"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns, regardless of their names. Stages never truncate long texts, and return an empty DataFrame
for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import mixing, pii, quality, simhash
from riskloom.llm.corpus import read_table
from riskloom.llm.pieces import PieceCodec
from riskloom.llm.plans.documents import MIX_MAX_EPOCHS, MIX_VOLUME, MIX_WEIGHTS
from riskloom.session import build_session
from riskloom.sources.workspace import materialize


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the quality filters. Null and empty texts are dropped; duplicate rows are all kept or all dropped."""
    return quality.drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id, even if ids are null or duplicated."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. Documents with no PII or no text pass through unchanged."""
    return pii.redact(docs, pii.default_detector(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard source mix, treating null as a separate source and dropping documents with no words.

    A document sampled in two epochs appears twice with the same id. Duplicate rows are sampled equally often.
    """
    return mixing.mix_corpus(
        docs,
        mixing.assign_cyclic_weights(docs, MIX_WEIGHTS),
        MIX_VOLUME,
        MIX_MAX_EPOCHS,
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its SentencePiece token ids. Null or empty text yields no tokens."""
    return PieceCodec(spark).with_tokens(docs).drop("text")


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
