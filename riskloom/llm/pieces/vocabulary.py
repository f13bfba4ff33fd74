"""Array representation of a SentencePiece model. A plain space represents the model's word boundary marker."""

from dataclasses import dataclass

import numpy as np
from sentencepiece import sentencepiece_model_pb2 as model_format

WORD_BOUNDARY_MARKER = "▁"

# Sentinel rank used when no merge applies.
NO_MERGE_RANK = np.iinfo(np.int32).max

_Piece = model_format.ModelProto.SentencePiece


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces and the merge sequence that builds each from its characters. Lower ranks merge first.

    - ``surfaces``: the decoded bytes of each id. ``lengths``: the number of input bytes each id covers.
    - ``byte_ids``: the byte-fallback piece id for each byte value.
    - ``matchable``, ``spellings``: the ids that encoding can produce and their bytes, sorted by bytes.
    - ``log_probabilities``: the unigram score of each id. None for BPE models, which use the fields below.
    - ``pair_keys``, ``pair_ranks``: the sorted keys of mergeable id pairs and their merge ranks.
    - ``next_rank``, ``first_symbol``, ``last_symbol``: the rank of the next merge and the ids of the current first
      and last symbols, indexed by piece id and the number of merges already applied within the piece.
    """

    add_dummy_prefix: bool
    surfaces: list[bytes]
    lengths: np.ndarray
    byte_ids: np.ndarray
    matchable: np.ndarray
    spellings: np.ndarray
    log_probabilities: np.ndarray | None
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    next_rank: np.ndarray
    first_symbol: np.ndarray
    last_symbol: np.ndarray

    def pair_key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a unique integer key for each pair of ids."""
        return left.astype(np.int64) * len(self.lengths) + right

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is compatible, meaning BPE on its concatenated text gives the same two pieces.

        Replays the merges within both pieces in rank order, leftmost first on ties, and checks whether a merge
        across the boundary between them would take priority at any step.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pair_indices):
            left_rank = self.next_rank[left, left_step]
            right_rank = self.next_rank[right, right_step]
            key = self.pair_key(
                self.last_symbol[left, left_step], self.first_symbol[right, right_step]
            )
            key_index = np.searchsorted(self.pair_keys, key)
            boundary_rank = np.where(
                self.pair_keys[key_index] == key,
                self.pair_ranks[key_index],
                NO_MERGE_RANK,
            )
            is_boundary_merge = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_compatible[pair_indices[is_boundary_merge]] = False
            is_active = ~is_boundary_merge & (
                np.minimum(left_rank, right_rank) < NO_MERGE_RANK
            )
            state = (
                pair_indices,
                left,
                right,
                left_step + (left_rank <= right_rank),
                right_step + (left_rank > right_rank),
            )
            pair_indices, left, right, left_step, right_step = (
                values[is_active] for values in state
            )
        return is_compatible


def parse_model(content: bytes) -> Vocabulary:
    """Parse a serialised model into a ``Vocabulary``. Raises ``ValueError`` if exact encoding is not supported."""
    model = model_format.ModelProto.FromString(content)
    ids = {
        p.piece.replace(WORD_BOUNDARY_MARKER, " "): piece_id
        for piece_id, p in enumerate(model.pieces)
        if p.type == _Piece.NORMAL
    }
    _check_supported(model, ids)

    n_ids = len(model.pieces)
    scores = np.array([piece.score for piece in model.pieces])
    is_unigram = model.trainer_spec.model_type == model.trainer_spec.UNIGRAM
    rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
    ranks = {piece: rank_by_id[piece_id] for piece, piece_id in ids.items()}
    lengths = np.ones(n_ids, np.int32)
    next_rank = np.full((n_ids, max(map(len, ids))), NO_MERGE_RANK, np.int32)
    first_symbol = np.indices(next_rank.shape, np.int32)[0]
    last_symbol = first_symbol.copy()
    # Add a sentinel larger than any real pair key so searchsorted always returns an in-bounds index.
    pair_ranks = {n_ids**2: NO_MERGE_RANK}
    matchable = {}
    for piece, piece_id in ids.items():
        lengths[piece_id] = len(piece.encode())
        for split in range(1, len(piece)):
            if piece[:split] in ids and piece[split:] in ids:
                pair_ranks[ids[piece[:split]] * n_ids + ids[piece[split:]]] = ranks[
                    piece
                ]
        merges = _trace_merges(piece, ranks)
        if is_unigram or len(merges) == len(piece) - 1:
            matchable[piece.encode()] = piece_id
            for step, (rank, first, last) in enumerate(merges):
                next_rank[piece_id, step] = rank
                first_symbol[piece_id, step], last_symbol[piece_id, step] = (
                    ids[first],
                    ids[last],
                )

    surfaces = [_get_surface_bytes(piece, model) for piece in model.pieces]
    byte_ids = {
        surfaces[piece_id][0]: piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == _Piece.BYTE
    }
    spellings = sorted(matchable)
    pair_keys = sorted(pair_ranks)
    return Vocabulary(
        add_dummy_prefix=model.normalizer_spec.add_dummy_prefix,
        surfaces=surfaces,
        lengths=lengths,
        byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
        matchable=np.array([matchable[spelling] for spelling in spellings], np.int32),
        spellings=np.array(spellings),
        log_probabilities=scores if is_unigram else None,
        pair_keys=np.array(pair_keys, np.int64),
        pair_ranks=np.array([pair_ranks[key] for key in pair_keys], np.int32),
        next_rank=next_rank,
        first_symbol=first_symbol,
        last_symbol=last_symbol,
    )


def _check_supported(model: model_format.ModelProto, ids: dict[str, int]) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    requirements = {
        "be of type BPE or unigram": trainer.model_type
        in (trainer.BPE, trainer.UNIGRAM),
        "fall back on bytes": trainer.byte_fallback,
        "leave texts unnormalised": not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        ),
        "have no user-defined or unused pieces": all(
            piece.type not in (_Piece.USER_DEFINED, _Piece.UNUSED)
            for piece in model.pieces
        ),
        "have word marks only at the start of pieces": all(
            " " not in piece.lstrip(" ") for piece in ids
        ),
        "have a piece for the word mark and each character of a piece": set(" ").union(
            *ids
        )
        <= ids.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the SentencePiece model must {' and '.join(unmet)}")


def _trace_merges(piece: str, ranks: dict[str, int]) -> list[tuple[int, str, str]]:
    """Run BPE on a piece's characters and return each merge's rank with the first and last symbols before the merge."""
    symbols, merges = list(piece), []
    while len(symbols) > 1:
        rank, position = min(
            (ranks.get(symbols[i] + symbols[i + 1], NO_MERGE_RANK), i)
            for i in range(len(symbols) - 1)
        )
        if rank == NO_MERGE_RANK:
            break
        merges.append((rank, symbols[0], symbols[-1]))
        symbols[position : position + 2] = [symbols[position] + symbols[position + 1]]
    return merges


def _get_surface_bytes(piece: _Piece, model: model_format.ModelProto) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return (
        {_Piece.CONTROL: "", _Piece.UNKNOWN: model.trainer_spec.unk_surface}
        .get(piece.type, piece.piece)
        .encode()
    )
