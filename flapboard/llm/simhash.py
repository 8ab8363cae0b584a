"""SimHash fingerprints of sliding windows, and multi-index search in Hamming space."""

from itertools import combinations, pairwise

import numpy as np

from flapboard.llm.ragged import find_positions

FINGERPRINT_BITS = 64
_FLIPS_PER_BLOCK = 2
_FIXED_POINT_SCALE = 1024


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the SimHash fingerprint of each window of ``window_size`` consecutive features.

    Each feature contributes the square root of its weight, so the angle between two windows
    reflects their shared weight. Fixed-point arithmetic ensures that identical windows get
    identical fingerprints regardless of position.
    """
    bits = np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8)).reshape(
        -1, FINGERPRINT_BITS
    )
    scaled_weights = np.ceil(np.sqrt(weights) * _FIXED_POINT_SCALE).astype(np.int64)[
        :, None
    ]
    prefix_sums = np.zeros((len(hashes) + 1, FINGERPRINT_BITS), np.int64)
    np.cumsum(
        np.where(bits, scaled_weights, -scaled_weights), axis=0, out=prefix_sums[1:]
    )
    return np.packbits(prefix_sums[window_size:] > prefix_sums[:-window_size]).view(
        np.uint64
    )


class HammingIndex:
    """Multi-index hashing for exact Hamming radius search (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into enough blocks that any pair within the radius differs by at most two
    bits in at least one block. Each block is probed with every such combination of bit flips.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._blocks = []
        n_blocks = radius // (_FLIPS_PER_BLOCK + 1) + 1
        for low, high in pairwise(
            FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1)
        ):
            bits = [1 << bit for bit in range(low, high)]
            flips = [
                combo
                for n in range(_FLIPS_PER_BLOCK + 1)
                for combo in combinations(bits, n)
            ]
            mask = np.uint64(sum(bits))
            flips = np.array(list(map(sum, flips)), np.uint64)
            order = np.argsort(fingerprints & mask)
            self._blocks.append((mask, flips, order, fingerprints[order] & mask))

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, stored fingerprint index) pairs within the radius."""
        pairs = set()
        for mask, flips, order, keys in self._blocks:
            candidates = find_positions(
                keys, ((queries & mask)[:, None] ^ flips).ravel()
            )
            query_idx = candidates.owners // len(flips)
            stored_idx = order[candidates.values]
            in_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx])
                <= self._radius
            )
            pairs.update(
                zip(
                    query_idx[in_radius].tolist(),
                    stored_idx[in_radius].tolist(),
                    strict=True,
                )
            )
        return pairs
