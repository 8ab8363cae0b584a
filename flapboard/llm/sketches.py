"""SetSketch (Ertl, 2021): compact, mergeable sketches for LSH banding and similarity estimation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flapboard.llm.hashing import GOLDEN_RATIO_64, mix
from flapboard.llm.ragged import Ragged

REGISTER_DTYPE = np.dtype("<u2")

_POINT_BATCH_SIZE = 1 << 17
_SEARCH_STEPS = 30
_EPSILON = 1e-300


@dataclass(frozen=True)
class SetSketch:
    """A sketch of ``bands * rows`` registers, each the truncated log of an exponential minimum.

    The probability that two sets match in a register is roughly their Jaccard similarity. With the
    defaults, the probability of sharing no band is 3e-6 at similarity 0.8 and 1e-8 at 0.85.
    """

    bands: int = 32
    rows: int = 5
    base: float = 1.001
    rate: float = 20.0

    @property
    def size(self) -> int:
        """The number of registers."""
        return self.bands * self.rows

    def registers(self, sets: Ragged) -> np.ndarray:
        """Compute one row of registers per set of hashes; an empty set gives all zeros.

        Each element generates ascending, exponentially spaced points and assigns them to random
        registers. It stops once it exceeds the largest register minimum of its set, usually after
        one or two points.
        """
        minima = np.full((len(sets.counts), self.size), np.inf)
        elements, set_ids = sets.values, sets.owners
        last_points, n_drawn = np.zeros(len(elements)), 0
        while len(elements):
            batch_size = max(1, min(n_drawn // 2, _POINT_BATCH_SIZE // len(elements)))
            counters = np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64)[
                :, None
            ]
            draws = mix(counters * GOLDEN_RATIO_64 + elements)
            gaps = -np.log(((draws >> 24).view(np.int64) + 0.5) / 2**40) / (
                self.rate * self.size
            )
            gaps[0] += last_points
            points = np.cumsum(gaps, axis=0) if batch_size > 1 else gaps
            register_idx = set_ids * self.size + (
                (draws & 0xFFFFFF).view(np.int64) * self.size >> 24
            )
            np.minimum.at(minima.ravel(), register_idx.ravel(), points.ravel())
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
            elements = elements[active]
            set_ids = set_ids[active]
            last_points = points[-1][active]
            n_drawn += batch_size
        levels = np.floor(1 - np.log(minima) / np.log(self.base))
        return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(left, right)

    def unpack(self, packed: pa.Array) -> np.ndarray:
        """Deserialize binary sketches into rows of registers."""
        return (
            Ragged.of_bytes(packed).values.view(REGISTER_DTYPE).reshape(-1, self.size)
        )


class JointLikelihood:
    """The joint likelihood of sketch pairs as a function of their sets' Jaccard similarity.

    It depends on the counts of greater, smaller and equal registers, and on the set cardinalities.
    """

    def __init__(
        self,
        sketch: SetSketch,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        n_greater = (left > right).sum(axis=1)
        n_less = (left < right).sum(axis=1)
        self._base = sketch.base
        self._counts = np.array([n_greater, n_less, sketch.size - n_greater - n_less])
        self._shares = np.array([left_size, right_size]) / (left_size + right_size)
        self.ceiling = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return each pair's log-likelihood at a similarity no greater than its ``ceiling``."""
        diff_ratios = self._shares - self._shares[::-1] * similarity
        mismatch_probs = -np.log1p(
            -diff_ratios * (self._base - 1) / self._base
        ) / np.log(self._base)
        probs = np.maximum([*mismatch_probs, 1 - mismatch_probs.sum(axis=0)], _EPSILON)
        return (self._counts * np.log(probs)).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Estimate each pair's similarity by ternary search on the concave log-likelihood."""
        low = np.zeros_like(self.ceiling)
        high = self.ceiling
        for _ in range(_SEARCH_STEPS):
            third = (high - low) / 3
            is_increasing = self.at(low + third) < self.at(high - third)
            low = np.where(is_increasing, low + third, low)
            high = np.where(is_increasing, high, high - third)
        return (low + high) / 2
