"""Detect benchmark contamination in training documents.

A window the length of a benchmark item slides over each text, one word at a time. Its SimHash
fingerprint is looked up in an index of the items, and each candidate is verified using the exact
weighted Jaccard similarity of the word shingles. Shingles that occur in many items are
down-weighted, so a shared prompt contributes little. The corpus is only scanned, never shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, sort_array, struct

from flapboard.functions.frames import aggregate, join_summary
from flapboard.llm.ragged import Ragged, find_positions, count_occurrences, run_offsets
from flapboard.llm.simhash import HammingIndex, window_fingerprints
from flapboard.llm.tables import materialize
from flapboard.llm.tasks import Columns, with_computed_columns, sanitize_text
from flapboard.llm.words import casefold_texts, shingles

_LEAKS_SCHEMA = "array<struct<item_id long, similarity double, first_word int>>"
_WINDOW_BATCH_SIZE = 1 << 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    radius: int = 17,
    index_shingles: int = 1 << 21,
    text: str = "text",
) -> DataFrame:
    """Add ``leaks``, the ``benchmark`` items (``item_id``, ``text``) found in each full text.

    Each leak has the ``item_id`` and the best window's ``similarity`` and zero-based
    ``first_word``; ties go to the earliest window. Matching ignores case and punctuation. Every
    window whose 64-bit fingerprint is within Hamming distance ``radius`` is verified, which covers
    all exact copies and about 99% of windows right at a threshold of 0.8. Increase ``radius`` when
    lowering ``threshold``.

    The benchmark's shingles are counted first, then broadcast in shards of about
    ``index_shingles``.

    Null and empty texts and items never match, and an item shorter than one shingle matches only a
    text with the same words. Benchmark items are deduplicated, and ``item_id`` may be null. All
    rows of ``docs`` are preserved, including duplicates, and an existing ``leaks`` column is
    overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    shingles_df = _weighted_shingles(benchmark, shingle_words)
    num_shards = shingles_df.count() // index_shingles + 1
    sorted_shingles = "sort_array(collect_list(struct(place, shingle, weight)))"
    items_df = aggregate(shingles_df, "item_id", "digest", shingles=sorted_shingles)

    docs = docs.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    for shard_id in range(num_shards):
        shard_df = items_df.where(pmod("digest", lit(num_shards)) == shard_id)
        index = BenchmarkIndex(shard_df.toArrow(), shingle_words, threshold, radius)
        search_batch = partial(
            _add_leaks, index=docs.sparkSession.sparkContext.broadcast(index)
        )
        input_col = struct(sanitize_text(text).alias("text"), "leaks")
        docs = with_computed_columns(
            docs, input_col, search_batch, f"leaks {_LEAKS_SCHEMA}"
        )
    return docs.withColumn("leaks", sort_array("leaks"))


def _weighted_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """Explode distinct items into ``shingle`` rows with a position (``place``) and ``weight``."""

    def shingle_items(texts: pa.Array) -> Columns:
        hashes, offsets = _shingle_texts(texts, width)
        return [Ragged(hashes.view(np.int64), offsets).to_lists()]

    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    items_df = with_computed_columns(
        items_df.distinct(), col("text"), shingle_items, "shingles array<long>"
    )
    shingles_df = items_df.selectExpr(
        "item_id",
        "xxhash64(text) AS digest",
        "posexplode(shingles) AS (place, shingle)",
    )
    weights_df = aggregate(
        shingles_df, "shingle", weight="1 / (1 + ln(count(DISTINCT digest)))"
    )
    return materialize(join_summary(shingles_df, weights_df, "shingle"), "benchmark")


def _shingle_texts(texts: pa.Array, width: int) -> Ragged:
    return shingles(casefold_texts(texts).words(with_symbols=False), width)


def _add_leaks(rows: pa.StructArray, index: Broadcast) -> Columns:
    texts, existing_leaks = rows.flatten()
    leaks = existing_leaks.to_pylist()
    for row_idx, leak in index.value.search(texts):
        leaks[row_idx].append(leak)
    return [leaks]


class BenchmarkIndex:
    """Index of benchmark shingles, weights and fingerprints, with a Hamming index per item size."""

    def __init__(self, items: pa.Table, width: int, threshold: float, radius: int):
        self._width, self._threshold = width, threshold
        self._item_ids = items["item_id"].to_pylist()
        shingle_lists = items["shingles"].combine_chunks()
        _, hashes, weights = (
            field.to_numpy() for field in shingle_lists.flatten().flatten()
        )
        hashes = hashes.view(np.uint64)
        sizes = shingle_lists.value_lengths().to_numpy()
        self._items = Ragged.of_counts(hashes, sizes)

        # Store one entry per (shingle, item) pair, plus a bitmap prefilter to avoid most lookups.
        order = np.argsort(hashes, kind="stable")
        order = order[run_offsets(hashes[order], self._items.owners[order])[:-1]]
        self._known = hashes[order]
        self._known_weights = weights[order]
        self._known_sizes = np.repeat(sizes.astype(np.int32), sizes)[order]
        self._shift = np.uint64(64 - (32 * len(order) + 8).bit_length())
        self._filter = np.zeros(1 << (61 - int(self._shift)), np.uint8)
        np.bitwise_or.at(self._filter, *self._filter_bits(self._known))

        self._by_size = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_indices = np.flatnonzero(sizes == size)
            fingerprints = [
                self._fingerprints(self._items.row(i), size) for i in item_indices
            ]
            self._by_size[size] = item_indices, HammingIndex(
                np.concatenate(fingerprints), radius
            )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """Yield a (row index, leak) pair for each benchmark item found in each text."""
        if not self._by_size:
            return
        texts = _shingle_texts(texts, self._width)
        byte_indices, bit_masks = self._filter_bits(texts.values)
        hits = np.flatnonzero(self._filter[byte_indices] & bit_masks)
        hits = hits[count_occurrences(self._known, texts.values[hits]) > 0]
        hits = Ragged(hits, np.searchsorted(hits, texts.offsets))
        for row_idx in np.flatnonzero(hits.counts):
            best_matches = {}
            hashes = texts.row(row_idx)
            hit_positions = hits.row(row_idx) - texts.offsets[row_idx]
            for start, item_idx in self._candidates(hashes, hit_positions):
                best_similarity, _ = best_matches.get(item_idx, (0, None))
                if best_similarity < 1:
                    similarity = self._similarity(
                        hashes[start:], self._items.row(item_idx)
                    )
                    if similarity >= self._threshold and similarity > best_similarity:
                        best_matches[item_idx] = similarity, start
            for item_idx, (similarity, start) in best_matches.items():
                item_id = self._item_ids[item_idx]
                yield row_idx, {
                    "item_id": item_id,
                    "similarity": similarity,
                    "first_word": start,
                }

    def _candidates(
        self, hashes: np.ndarray, hit_positions: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (window start, item index) pairs whose fingerprints are within the Hamming radius.

        A window is pruned only if it cannot reach the threshold. Shingles missing from the item
        have the maximum weight of 1, so the fraction of a window's shingles found in the index is
        an upper bound on its similarity.
        """
        cumulative_hits = np.bincount(
            hit_positions + 1, minlength=len(hashes) + 1
        ).cumsum()
        entries = find_positions(self._known, np.unique(hashes[hit_positions])).values
        for size in np.unique(self._known_sizes[entries]).tolist():
            item_indices, index = self._by_size[size]
            window_size = min(size, len(hashes))
            if len(hit_positions) / window_size < self._threshold:
                return
            hit_ratios = (
                cumulative_hits[window_size:] - cumulative_hits[:-window_size]
            ) / window_size
            starts = np.flatnonzero(hit_ratios >= self._threshold)
            ranks = np.arange(len(starts))
            consecutive_runs = Ragged(
                starts, run_offsets(starts - ranks, ranks // _WINDOW_BATCH_SIZE)
            )
            for run in consecutive_runs.rows():
                fingerprints = self._fingerprints(
                    hashes[run[0] : run[-1] + window_size], window_size
                )
                for window_idx, match_idx in sorted(index.search(fingerprints)):
                    yield int(run[window_idx]), int(item_indices[match_idx])

    def _similarity(self, text_hashes: np.ndarray, item_hashes: np.ndarray) -> float:
        """Compute the weighted multiset Jaccard similarity of an item and a text's first window."""
        window_counts = Counter(text_hashes[: len(item_hashes)].tolist())
        item_counts = Counter(item_hashes.tolist())
        intersection = window_counts & item_counts
        union = window_counts | item_counts
        is_in_item = [shingle in item_counts for shingle in union]
        weights = np.where(is_in_item, self._weights(np.fromiter(union, np.uint64)), 1)
        counts = np.array(
            [(intersection[shingle], count) for shingle, count in union.items()]
        )
        intersection_weight, union_weight = (weights[:, None] * counts).sum(axis=0)
        return float(intersection_weight / union_weight)

    def _weights(self, hashes: np.ndarray) -> np.ndarray:
        entries = np.searchsorted(self._known[:-1], hashes)
        return np.where(self._known[entries] == hashes, self._known_weights[entries], 1)

    def _fingerprints(self, hashes: np.ndarray, size: int) -> np.ndarray:
        return window_fingerprints(hashes, self._weights(hashes), size)

    def _filter_bits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_positions = (hashes >> self._shift).view(np.int64)
        return bit_positions >> 3, np.uint8(1) << (bit_positions & 7).astype(np.uint8)
