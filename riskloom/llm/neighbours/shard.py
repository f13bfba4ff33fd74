"""Single-shard search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each of a code's m substrings has its own hash table. Step r probes table r mod m with r div m bits flipped. A code
missed by steps 0 to r differs in each substring by at least one bit more than was flipped there, so by at least r + 1
bits in total. Those steps therefore retrieve every code within Hamming radius r.
"""

import math
from statistics import NormalDist

import numpy as np

from riskloom.llm.neighbours.codes import compute_l2_norms


class SubstringTables:
    """Hash tables that bucket a shard's rows by each substring of their codes."""

    def __init__(self, codes: np.ndarray, substring_bits: int) -> None:
        self.n_substrings = codes.shape[1]
        self._words = _pack_uint64(codes).T.copy()
        self._first_buckets = np.arange(self.n_substrings) << substring_bits
        buckets = (codes + self._first_buckets).ravel()
        self._rows = np.argsort(buckets, kind="stable") // self.n_substrings
        self._sizes = np.bincount(
            buckets, minlength=self.n_substrings << substring_bits
        )
        self._ends = np.cumsum(self._sizes)
        masks = np.arange(2**substring_bits)
        self._flips = [
            masks[np.bitwise_count(masks) == n_flipped]
            for n_flipped in range(substring_bits + 1)
        ]

    def probe(self, code: np.ndarray, steps: range) -> np.ndarray:
        """Return the row indices retrieved by the given probe steps, possibly with duplicates."""
        query_buckets = code + self._first_buckets
        probes = (divmod(step, self.n_substrings) for step in steps)
        buckets = np.concatenate(
            [
                query_buckets[table] ^ self._flips[n_flipped]
                for n_flipped, table in probes
            ]
        )
        sizes = self._sizes.take(buckets)
        ends = np.cumsum(sizes)
        return self._rows.take(
            np.arange(ends[-1]) + np.repeat(self._ends.take(buckets) - ends, sizes)
        )

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the Hamming distance between the full query code and the code of each given row."""
        word_pairs = zip(self._words, _pack_uint64(code[None])[0])
        return sum(
            np.bitwise_count(words.take(rows) ^ query_word).astype(np.int16)
            for words, query_word in word_pairs
        )


class Shard:
    """Searchable vectors with ids and codes. ``recall`` is the target probability of finding the k-th neighbour."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        codes: np.ndarray,
        substring_bits: int,
        recall: float,
    ) -> None:
        self._ids, self._vectors = ids, vectors
        self._tables = SubstringTables(codes, substring_bits)
        self._substring_bits = substring_bits
        self._n_bits = substring_bits * codes.shape[1]
        norms = compute_l2_norms(vectors)
        self._shortest = norms.min()
        self._longest = norms.max()
        self._deviations = NormalDist().inv_cdf(recall) if recall < 1 else None

    def nearest(
        self, query: np.ndarray, code: np.ndarray, k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and inner products of the top ``k`` rows within an adaptive Hamming radius.

        The radius expands until it covers the angle at which a row could still outscore the current k-th result.
        """
        query = query.astype(float)
        unseen_sentinel = self._n_bits + 1
        query_norm = compute_l2_norms(query)
        distances = np.full(len(self._ids), unseen_sentinel, np.int16)
        is_retrieved = np.zeros(len(self._ids), bool)
        ids, scores = self._ids[:0], np.empty(0)
        searched_radius, target_radius = -1, self._n_bits
        while searched_radius < target_radius:
            radius = min(searched_radius + self._tables.n_substrings, target_radius)
            is_retrieved[
                self._tables.probe(code, range(searched_radius + 1, radius + 1))
            ] = True
            new_rows = np.flatnonzero(is_retrieved & (distances == unseen_sentinel))
            distances[new_rows] = self._tables.distances(code, new_rows)

            rows = np.flatnonzero((distances > searched_radius) & (distances <= radius))
            rows = rows if exclude_id is None else rows[self._ids[rows] != exclude_id]
            inner_products = np.einsum(
                "ij,j->i", self._vectors.take(rows, axis=0).astype(float), query
            )
            ids, scores = _select_top_k(
                np.append(ids, self._ids[rows]), np.append(scores, inner_products), k
            )
            searched_radius = radius
            target_radius = (
                self._radius_to_beat(scores[-1] / query_norm)
                if len(ids) == k
                else target_radius
            )
        return ids, scores

    def truly_nearest(
        self, query: np.ndarray, _: np.ndarray, k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return the exact top ``k`` by brute-force inner product, as ground truth for ``nearest``."""
        is_candidate = self._ids != exclude_id
        inner_products = np.einsum(
            "ij,j->i", self._vectors, query.astype(float), dtype=float
        )
        return _select_top_k(self._ids[is_candidate], inner_products[is_candidate], k)

    def _radius_to_beat(self, projection: float) -> int:
        """Return the Hamming radius needed to find rows exceeding ``projection`` at the target recall.

        Each bit differs with probability angle / pi, so the distance at a given angle is approximately binomial.
        """
        if self._deviations is None:
            return self._n_bits
        cosine = projection / (self._longest if projection > 0 else self._shortest)
        flip_prob = math.acos(min(1.0, max(-1.0, cosine))) / math.pi
        stddev = math.sqrt(self._n_bits * flip_prob * (1 - flip_prob))
        return min(
            math.ceil(self._n_bits * flip_prob + self._deviations * stddev),
            self._n_bits,
        )


def _pack_uint64(codes: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(codes), 4 * math.ceil(codes.shape[1] / 4)), np.uint16)
    padded[:, : codes.shape[1]] = codes
    return padded.view(np.uint64)


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
