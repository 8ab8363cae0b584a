"""p-stable hashing of unit vectors, with query-directed multiprobing (Lv et al., 2007)."""

from dataclasses import dataclass, replace
from math import inf

import numpy as np

from flapboard.llm.ragged import count_occurrences

_BUCKET_WIDTH_FACTOR = 2.5
_MIN_BUCKET_WIDTH = 0.1
_MAX_HASH_FUNCTIONS = 32
_MAX_PROBES = 128
# Cost of probing one additional bucket, measured in vector comparisons.
_PROBE_COST = 50


@dataclass(frozen=True)
class StableHashes:
    """LSH tables whose buckets are grid cells over a few Gaussian random projections.

    A bucket key is a random linear function of the cell coordinates, so computing an adjacent
    cell's key takes one addition.
    """

    directions: np.ndarray
    shifts: np.ndarray
    strides: np.ndarray
    origins: np.ndarray
    probes: int = _MAX_PROBES

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, num_functions: int, width: float
    ) -> "StableHashes":
        """Generate random hash tables, using a fixed seed for reproducibility."""
        rng = np.random.default_rng(0)
        shape = (tables, num_functions)
        coefficients = rng.integers(-(2**63), 2**63, (tables, num_functions + 1))
        directions = rng.standard_normal((dimensions, *shape)) / width
        return cls(
            directions, rng.random(shape), coefficients[:, 1:], coefficients[:, 0]
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._locate(unit_vectors)[0]

    def probe_sequences(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the buckets most likely to contain neighbours, best first, per vector and table.

        The probability decreases with the sum of squared distances to the cell boundaries crossed.
        That sum never decreases, so pruning after each hash function keeps the best probes overall.
        """
        keys, cell_offsets = self._locate(unit_vectors)
        keys, costs = keys[..., None], np.zeros((*keys.shape, 1))
        for function_idx in range(cell_offsets.shape[2]):
            offset = cell_offsets[..., function_idx, None]
            stride = self.strides[:, function_idx, None]
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=2
            )
            keys = np.concatenate([keys, keys - stride, keys + stride], axis=2)
            best = np.argsort(costs, axis=2, kind="stable")[..., : self.probes]
            costs = np.take_along_axis(costs, best, 2)
            keys = np.take_along_axis(keys, best, 2)
        return keys

    def _locate(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.tensordot(unit_vectors, self.directions, 1) + self.shifts
        cells = np.floor(positions)
        return (cells.astype(np.int64) * self.strides).sum(
            axis=2
        ) + self.origins, positions - cells


def fit_hashes(
    queries: np.ndarray, neighbours: np.ndarray, rows: int, tables: int, recall: float
) -> StableHashes:
    """Return the lowest-cost hashes that reach ``recall`` on the given ground-truth pairs.

    More hash functions give smaller buckets but need more probes. The candidate count is estimated
    by treating the other queries' neighbours as a sample of the ``rows`` indexed vectors.
    """
    distance = np.quantile(np.linalg.norm(queries - neighbours, axis=1), recall)
    width = max(_BUCKET_WIDTH_FACTOR * distance, _MIN_BUCKET_WIDTH)
    distinct_queries, query_idx = np.unique(queries, axis=0, return_inverse=True)
    best_hashes = StableHashes.draw(queries.shape[1], tables, 1, width)
    min_cost = inf
    for num_functions in range(4, _MAX_HASH_FUNCTIONS + 1):
        hashes = StableHashes.draw(queries.shape[1], tables, num_functions, width)
        probe_sequences = hashes.probe_sequences(distinct_queries)
        neighbour_buckets = hashes.buckets(neighbours)
        hits = probe_sequences[query_idx] == neighbour_buckets[..., None]
        cumulative_recall = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(
            axis=0
        )
        if cumulative_recall[-1] < recall:
            break
        num_probes = int(np.argmax(cumulative_recall >= recall)) + 1
        num_collisions = count_occurrences(
            np.sort(neighbour_buckets, axis=None), probe_sequences[..., :num_probes]
        ).sum()
        collision_rate = (num_collisions - hits[..., :num_probes].sum()) / (
            len(distinct_queries) * len(neighbours)
        )
        cost = _PROBE_COST * tables * num_probes + collision_rate * rows
        if cost < min_cost:
            best_hashes = replace(hashes, probes=num_probes)
            min_cost = cost
    return best_hashes
