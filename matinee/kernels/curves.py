"""Locality-preserving sort keys for unit vectors."""

from __future__ import annotations

import numpy as np

_MAX_DIMENSIONS = 16
_BITS_PER_DIMENSION = 16


def compute_z_order_keys(unit_vectors: np.ndarray, seed: int) -> list[bytes]:
    """Compute each vector's Z-order (Morton) key on a grid that is randomly rotated and shifted using ``seed``."""
    rng = np.random.default_rng(seed)
    n_vectors, rank = unit_vectors.shape
    basis = np.linalg.qr(rng.normal(size=(rank, min(rank, _MAX_DIMENSIONS))))[0]
    shifted = unit_vectors @ basis + 1 + rng.uniform(0, 1.9, basis.shape[1])
    quantized = (shifted / 4 * 2**_BITS_PER_DIMENSION).astype(">u2")
    bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
        n_vectors, -1, _BITS_PER_DIMENSION
    )
    return [
        key.tobytes()
        for key in np.packbits(bits.transpose(0, 2, 1).reshape(n_vectors, -1), axis=1)
    ]
