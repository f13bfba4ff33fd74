"""Binary codes from iterative quantisation (ITQ; Gong and Lazebnik, 2011): a vector's signs after learned rotations.

Vectors are not centred first, so the normalised Hamming distance between two codes tracks the angle between the
original vectors.
"""

from dataclasses import dataclass

import numpy as np

from riskloom.functions.draws import SEED

_ROTATION_STEPS = 20


@dataclass(frozen=True)
class BinaryEncoder:
    """A projection matrix (``directions``) with one column per bit, and the number of bits per code substring."""

    directions: np.ndarray
    substring_bits: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a binary code, packed into one integer per substring."""
        n_substrings = self.directions.shape[1] // self.substring_bits
        bits = (vectors @ self.directions > 0).reshape(
            len(vectors), n_substrings, self.substring_bits
        )
        return (bits << np.arange(self.substring_bits, dtype=np.int32)).sum(
            axis=2, dtype=np.int32
        )


def compute_l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, avoiding overflow and underflow on extreme components."""
    return np.hypot.reduce(vectors, axis=-1, initial=0, dtype=float)


def fit_encoder(
    sample: np.ndarray, n_substrings: int, substring_bits: int
) -> BinaryEncoder:
    """Learn rotations that align the normalised sample with hypercube vertices, minimising quantisation error.

    Codes with fewer bits than the input dimension rotate only the top principal axes. Longer codes concatenate
    rotations from several random initialisations.
    """
    rng = np.random.default_rng(SEED)
    unit_vectors = sample / compute_l2_norms(sample)[:, None]
    principal_axes = np.linalg.eigh(unit_vectors.T @ unit_vectors)[1][:, ::-1]
    n_bits = n_substrings * substring_bits
    dimensions = sample.shape[1]
    directions = []
    for bit_offset in range(0, n_bits, dimensions):
        axes = principal_axes[:, : n_bits - bit_offset]
        projected = unit_vectors @ axes
        rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vt
        directions.append(axes @ rotation)
    return BinaryEncoder(np.hstack(directions), substring_bits)
