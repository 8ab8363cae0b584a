"""Suffix arrays by two-stage sorting (Itoh and Tanaka, 1999), for one partition of a corpus."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flapboard.llm.ragged import counts_to_offsets, concat_ranges, run_offsets

_COMPARISON_BATCH_SIZE = 1 << 12


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted by comparison. They are
    placed at the end of their first byte's bucket. One ascending scan of the buckets then induces
    the positions of the remaining suffixes.
    """
    runs = run_offsets(data)
    run_bytes = data[runs[:-1]]
    run_lengths = np.diff(runs)
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    offset_in_run = concat_ranges(0, run_lengths)

    bounds = counts_to_offsets(np.bincount(data, minlength=256))
    heads = bounds[:-1].copy()
    order = np.empty(len(data), np.int64)

    s_suffixes = np.flatnonzero(is_s_type)
    prefixes = _prefixes(data, depth)[s_suffixes].view(f"S{depth}").ravel()
    counts = np.bincount(data[s_suffixes], minlength=256)
    order[concat_ranges(bounds[1:] - counts, counts)] = s_suffixes[
        np.argsort(prefixes, kind="stable")
    ]

    def induce(suffixes: np.ndarray) -> None:
        bucket_counts = np.bincount(data[suffixes], minlength=256)
        order[concat_ranges(heads, bucket_counts)] = suffixes[
            np.argsort(data[suffixes], kind="stable")
        ]
        heads[:] += bucket_counts

    induce(np.array([len(data) - 1]))
    for byte in np.flatnonzero(np.diff(bounds)):
        # A run of this byte induces into its own bucket, one step back at a time; batch all steps.
        run_ends = order[bounds[byte] : heads[byte]]
        steps = concat_ranges(1, offset_in_run[run_ends])
        run_suffixes = np.repeat(run_ends, offset_in_run[run_ends]) - steps
        induce(run_suffixes[np.argsort(steps, kind="stable")])
        predecessors = order[bounds[byte] : bounds[byte + 1]] - 1
        induce(predecessors[(predecessors >= 0) & (data[predecessors] > byte)])
    return order


def lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the prior entry, up to ``depth``."""
    prefixes = _prefixes(data, depth + 1)
    lengths = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), _COMPARISON_BATCH_SIZE):
        batch = suffixes[start - 1 : start + _COMPARISON_BATCH_SIZE]
        batch_prefixes = prefixes[batch]
        mismatch = batch_prefixes[1:] != batch_prefixes[:-1]
        mismatch[:, depth] = True
        max_lcp = len(data) - np.maximum(batch[1:], batch[:-1])
        lengths[start : start + len(mismatch)] = np.minimum(
            mismatch.argmax(axis=1), max_lcp
        )
    return lengths


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)
