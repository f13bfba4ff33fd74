"""Word vectors built with random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed, sparse *index vector* with a few random entries of 1 and -1. Its *context vector* is the sum
of its neighbours' index vectors across the corpus, so words that occur in similar contexts get similar vectors. Words
are hashed into a fixed number of buckets, which bounds the model size regardless of vocabulary size.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED
from riskloom.llm.texts import iter_utf8, limit_arrow_batch_size

N_HASH_BUCKETS = 2**15
DIMENSIONS = 48

_N_NONZERO_ENTRIES = 4
_CONTEXT_OFFSETS = (1, 2, 4)
_PAIR_BATCH_SIZE = 2**20
_TOKEN_BATCH_SIZE = 2**16

# Match runs of alphanumerics or of other visible characters: symbols are as strong a quality signal as words.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


def hash_tokens(text: bytes, n_buckets: int) -> np.ndarray:
    """Tokenize the text and return the hash bucket of each token."""
    return (
        np.fromiter(map(zlib.crc32, _TOKEN_PATTERN.findall(text)), np.int64) % n_buckets
    )


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per hash bucket."""

    table: np.ndarray

    @property
    def n_features(self) -> int:
        """The length of the feature vector returned by ``pooled``."""
        return len(self.pooled(b""))

    def pooled(self, text: bytes) -> np.ndarray:
        """Pool all of the text's token vectors into a single feature vector.

        The features are the mean and standard deviation of the vectors, the L2 norms of both, the log token count,
        and the mean cosine similarity between tokens at several lags, which captures repetition lost in mean pooling.
        """
        buckets = hash_tokens(text, len(self.table))
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        vectors = self.table[unique_buckets].astype(float)
        frequencies = counts / max(len(buckets), 1)
        mean = np.einsum("i,ij->j", frequencies, vectors)
        std = np.sqrt(np.einsum("i,ij->j", frequencies, (vectors - mean) ** 2))
        scalar_features = [
            np.hypot.reduce(mean),
            np.hypot.reduce(std),
            np.log1p(len(buckets)),
        ]
        return np.concatenate(
            [mean, std, scalar_features, self._likeness_by_lag(buckets)]
        )

    def _likeness_by_lag(self, buckets: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(_CONTEXT_OFFSETS))
        for start in range(0, len(buckets), _TOKEN_BATCH_SIZE):
            vectors = self.table[
                buckets[start : start + _TOKEN_BATCH_SIZE + max(_CONTEXT_OFFSETS)]
            ]
            sums += [
                np.einsum("ij,ij->i", vectors[:-lag], vectors[lag:])[
                    :_TOKEN_BATCH_SIZE
                ].sum()
                for lag in _CONTEXT_OFFSETS
            ]
        return sums / np.maximum(len(buckets) - np.array(_CONTEXT_OFFSETS), 1)


def generate_index_entries(n_buckets: int, dimensions: int) -> np.ndarray:
    """Return the index vectors' nonzero positions, indexed by (entry, bucket). Even entries are 1 and odd ones -1."""
    return (
        np.random.default_rng(SEED)
        .random((dimensions, n_buckets))
        .argsort(axis=0)[:_N_NONZERO_ENTRIES]
        .astype(np.int16)
    )


def sum_context_vectors(
    docs: DataFrame, n_buckets: int = N_HASH_BUCKETS, dimensions: int = DIMENSIONS
) -> np.ndarray:
    """For each bucket, sum the index vectors of its tokens' immediate neighbours across every ``text``.

    Each task emits at most one row per bucket. The sums are integers, so they do not depend on aggregation order.
    """
    entries = generate_index_entries(n_buckets, dimensions)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_buckets, dimensions), np.int64)
        for left, right in _iter_context_pairs(batches, n_buckets):
            _add_index_vectors(sums, left, entries[:, right])
            _add_index_vectors(sums, right, entries[:, left])
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        vectors = pa.ListArray.from_arrays(
            np.arange(len(nonzero_buckets) + 1, dtype=np.int32) * dimensions,
            sums[nonzero_buckets].ravel(),
        )
        yield pa.record_batch({"slot": nonzero_buckets, "sums": vectors})

    limit_arrow_batch_size(docs.sparkSession)
    totals = (
        docs.select("text")
        .mapInArrow(compute_partial_sums, "slot bigint, sums array<bigint>")
        .groupBy("slot")
        .agg(
            F.array(*[F.sum(F.col("sums")[dim]) for dim in range(dimensions)]).alias(
                "sums"
            )
        )
        .toArrow()
    )
    sums = np.zeros((n_buckets, dimensions), np.int64)
    sums[totals["slot"].to_numpy()] = (
        totals["sums"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return sums


def fit_word_vectors(
    docs: DataFrame, n_buckets: int = N_HASH_BUCKETS, dimensions: int = DIMENSIONS
) -> WordVectors:
    """Fit word vectors on all documents, weighting each word's context vector and index vector equally.

    The index vector separates frequent words, whose context vectors are very similar.
    """
    index_vectors = np.zeros((n_buckets, dimensions), np.int64)
    _add_index_vectors(
        index_vectors,
        np.arange(n_buckets),
        generate_index_entries(n_buckets, dimensions),
    )
    table = _normalise_rows(
        _normalise_rows(index_vectors)
        + _normalise_rows(sum_context_vectors(docs, n_buckets, dimensions))
    )
    return WordVectors(table.astype(np.float32))


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _iter_context_pairs(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[np.ndarray]:
    pairs, n_pairs = [], 0
    for batch in batches:
        for text in iter_utf8(batch["text"]):
            buckets = hash_tokens(text, n_buckets)
            pairs.append(np.stack([buckets[:-1], buckets[1:]]))
            n_pairs += len(buckets) + 1
            if n_pairs >= _PAIR_BATCH_SIZE:
                yield np.hstack(pairs)
                pairs, n_pairs = [], 0
    if pairs:
        yield np.hstack(pairs)


def _add_index_vectors(
    sums: np.ndarray, buckets: np.ndarray, entries: np.ndarray
) -> None:
    for i, positions in enumerate(entries):
        np.add.at(sums.reshape(-1), buckets * sums.shape[1] + positions, (-1) ** i)
