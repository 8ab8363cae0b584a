"""Vectorised 64-bit hashing of words and n-grams, deterministic across machines."""

import numpy as np

from flapboard.llm.ragged import counts_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


_LEVEL_FACTORS = mix(np.arange(1, 65, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span ``data[start:end]``, reading eight bytes at a time."""
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    block_counts = (lengths + 7) >> 3
    offsets = counts_to_offsets(block_counts)
    byte_offsets = concat_ranges(0, block_counts) << 3
    blocks = uint64_view[np.repeat(starts, block_counts) + byte_offsets]
    blocks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[((lengths - 1) & 7) + 1]
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(
        mix(blocks + (byte_offsets.view(np.uint64) + 1) * GOLDEN_RATIO_64),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[offsets]) + lengths.view(np.uint64) * GOLDEN_RATIO_64


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` consecutive values, doubling the window size on each pass."""
    hashes = values.astype(np.uint64, copy=False)
    for factor, step in zip(_LEVEL_FACTORS, doubling_steps(width), strict=False):
        hashes = hashes[:-step] * factor + hashes[step:]
    return mix(hashes)


def doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to ``width`` by prefix doubling."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]
