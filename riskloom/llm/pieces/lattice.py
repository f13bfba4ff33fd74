"""Subword segmentation: find all piece occurrences with a suffix array, then relax the lattice edges in text order.

Each occurrence is an edge, and relaxing it decides whether it becomes the backpointer at its end position. A unigram
model selects the edge with the highest cumulative score (Viterbi). BPE scores are merge ranks, so summing them is
meaningless. Instead, the BPE encoding is the unique path on which every adjacent pair of pieces is compatible: running
BPE on their characters gives the same two pieces. An edge is selected if it is compatible with the preceding piece.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from riskloom.llm.pieces.vocabulary import Vocabulary

# Sentinel bytes that never occur in UTF-8: one terminates each word, the other sorts after any continuation of a piece.
_WORD_END = b"\xfe"
_MAX_BYTE_SENTINEL = b"\xff"

_PAIR_CACHE_SIZE = 2_097_143

# A suffix array and its edges use up to 500 bytes per input byte, so longer text is indexed one window at a time.
_WINDOW_BYTES = 300_000


class Segmenter:
    """Segments words into pieces, keeping recent pair compatibility results in a fixed-size cache."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._known_pairs = np.full(_PAIR_CACHE_SIZE, -1, np.int64)
        self._known_verdicts = np.zeros(_PAIR_CACHE_SIZE, bool)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word in a batch of UTF-8 byte strings."""
        text = np.frombuffer(_WORD_END.join([*words.to_pylist(), b""]), np.uint8)
        # Each backpointer is the id of the piece ending at that position. Default to the byte-fallback piece.
        backpointers = self.vocabulary.byte_ids[np.insert(text, 0, ord(_WORD_END))]
        best_scores = np.full(len(backpointers), -np.inf)
        is_cut_point = np.ones(len(backpointers), bool)
        for start in range(0, len(text), _WINDOW_BYTES):
            window = text[
                start : start + _WINDOW_BYTES + self.vocabulary.spellings.itemsize
            ]
            positions = slice(start, start + len(window) + 1)
            self._relax(
                window,
                backpointers[positions],
                best_scores[positions],
                is_cut_point[positions],
            )

        ids = backpointers[
            _backtrack_piece_ends(self.vocabulary.lengths[backpointers], is_cut_point)
        ]
        is_word_end = ids == self.vocabulary.byte_ids[ord(_WORD_END)]
        offsets = np.insert(np.flatnonzero(is_word_end) - np.arange(len(words)), 0, 0)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_word_end])

    def _relax(
        self,
        window: np.ndarray,
        backpointers: np.ndarray,
        best_scores: np.ndarray,
        is_cut_point: np.ndarray,
    ) -> None:
        """Relax the edges that start in ``window``, updating the arrays in place.

        The window overlaps the next one by the length of the longest piece.
        """
        starts, pieces = find_piece_occurrences(window, self.vocabulary)
        in_window = starts < _WINDOW_BYTES
        starts = starts[in_window]
        pieces = pieces[in_window]
        ends = starts + self.vocabulary.lengths[pieces]
        is_cut_point &= _find_cut_points(len(window), starts, ends)
        for edges in _group_edges_by_offset(starts, is_cut_point):
            start = starts[edges]
            end = ends[edges]
            piece = pieces[edges]
            if self.vocabulary.log_probabilities is None:
                is_selected = self._stay_apart(backpointers[start], piece)
            else:
                scores = (
                    np.where(is_cut_point[start], 0, best_scores[start])
                    + self.vocabulary.log_probabilities[piece]
                )
                is_selected = scores > best_scores[end]
                best_scores[end[is_selected]] = scores[is_selected]
            backpointers[end[is_selected]] = piece[is_selected]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self.vocabulary.pair_key(left, right)
        slots = keys % _PAIR_CACHE_SIZE
        is_compatible = self._known_verdicts[slots]
        cache_misses = np.flatnonzero(self._known_pairs[slots] != keys)
        if len(cache_misses):
            _, first_indices, inverse = np.unique(
                keys[cache_misses], return_index=True, return_inverse=True
            )
            unique_misses = cache_misses[first_indices]
            is_compatible[cache_misses] = self.vocabulary.stay_apart(
                left[unique_misses], right[unique_misses]
            )[inverse]
            self._known_pairs[slots[unique_misses]] = keys[unique_misses]
            stored = unique_misses[
                self._known_pairs[slots[unique_misses]] == keys[unique_misses]
            ]
            self._known_verdicts[slots[stored]] = is_compatible[stored]
        return is_compatible


def build_suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the character start positions and their suffixes, truncated to ``depth`` bytes and sorted by suffix."""
    padded = np.pad(text, (0, max(depth, 8)))
    prefixes = np.ndarray(len(text), ">u8", padded, strides=1)
    suffixes = np.ndarray(len(text), f"S{depth}", padded, strides=1)
    positions = np.flatnonzero(text & 0xC0 != 0x80).astype(np.int32)
    # Presort by the first eight bytes as integers so the slower suffix sort gets nearly sorted input.
    positions = positions[np.argsort(prefixes[positions].astype(np.uint64))]
    presorted = suffixes[positions]
    order = np.argsort(presorted, kind="stable")
    return positions[order], presorted[order]


def find_piece_occurrences(
    text: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and id of every piece occurrence. Each piece matches a contiguous range of the suffix array."""
    positions, suffixes = build_suffix_array(text, vocabulary.spellings.itemsize + 1)
    range_starts = np.searchsorted(suffixes, vocabulary.spellings)
    counts = (
        np.searchsorted(
            suffixes, np.strings.add(vocabulary.spellings, _MAX_BYTE_SENTINEL)
        )
        - range_starts
    )
    match_indices = np.arange(counts.sum()) + np.repeat(
        range_starts - (np.cumsum(counts) - counts), counts
    )
    return positions[match_indices], np.repeat(vocabulary.matchable, counts)


def _find_cut_points(n_bytes: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that no edge crosses. These split the lattice into independent segments."""
    coverage_deltas = np.bincount(starts + 1, minlength=n_bytes + 1) - np.bincount(
        ends, minlength=n_bytes + 1
    )
    return np.cumsum(coverage_deltas) == 0


def _group_edges_by_offset(
    starts: np.ndarray, is_cut_point: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield edge indices grouped by start offset within their segment, to vectorise relaxation across segments."""
    positions = np.arange(len(is_cut_point))
    segment_offsets = positions - np.maximum.accumulate(positions * is_cut_point)
    edge_offsets = segment_offsets.astype(np.min_scalar_type(segment_offsets.max()))[
        starts
    ]
    order = np.argsort(edge_offsets, kind="stable")
    group_start = 0
    for count in np.bincount(edge_offsets):
        yield order[group_start : group_start + count]
        group_start += count


def _backtrack_piece_ends(
    piece_lengths: np.ndarray, is_cut_point: np.ndarray
) -> np.ndarray:
    """Return the end positions of the selected pieces by backtracking from the end of each segment."""
    on_path = is_cut_point.copy()
    positions = np.flatnonzero(is_cut_point)[1:]
    while len(positions):
        positions = positions - piece_lengths[positions]
        positions = positions[~is_cut_point[positions]]
        on_path[positions] = True
    return np.flatnonzero(on_path)[1:]
