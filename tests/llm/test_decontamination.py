"""Tests for benchmark contamination detection against a brute-force sliding-window reference."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from flapboard.llm.decontamination import find_contamination
from flapboard.llm.queries import benchmark_contamination
from flapboard.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.plain import EDGE_CASE_TEXTS, SENTENCE, mutate_text, random_text

ITEMS_SCHEMA = "item_id long, text string"


def grams(text):
    words = re.findall(r"[^\W_]+", text.casefold())
    return [tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]


def best_window_similarities(text, items):
    """Return each item's best weighted Jaccard similarity to a text window, if at least 0.8."""
    doc_freq = Counter(gram for item in items.values() for gram in set(grams(item)))
    text_grams, best_scores = grams(text), {}

    def sum_weights(counts, item_counts):
        return sum(
            counts[gram] / (1 + math.log(doc_freq[gram] if item_counts[gram] else 1))
            for gram in counts
        )

    for item_id, item in items.items():
        item_counts, size = Counter(grams(item)), len(grams(item))
        windows = (
            Counter(text_grams[start : start + size])
            for start in range(max(len(text_grams) - size + 1, 1))
        )
        best_scores[item_id] = max(
            sum_weights(window & item_counts, item_counts)
            / sum_weights(window | item_counts, item_counts)
            for window in windows
        )
    return {
        item_id: similarity
        for item_id, similarity in best_scores.items()
        if similarity >= 0.8
    }


@pytest.mark.parametrize("radius", [0, 5, 17, 30])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    bit_flips = (rng.sample(range(64), radius + i % 2) for i in range(200))
    queries = [
        fp ^ sum(1 << bit for bit in bits)
        for fp, bits in zip(fingerprints, bit_flips, strict=True)
    ]
    fingerprints, queries = np.array(fingerprints, np.uint64), np.array(
        queries, np.uint64
    )
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert HammingIndex(fingerprints, radius).search(queries) == set(
        map(tuple, expected.tolist())
    )


def test_sliding_fingerprints_match_per_window_fingerprints():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 50, np.uint64)
    weights = rng.random(50)
    expected = [
        window_fingerprints(hashes[i : i + 8], weights[i : i + 8], 8) for i in range(43)
    ]
    assert (window_fingerprints(hashes, weights, 8) == np.concatenate(expected)).all()


def test_matches_brute_force_on_copied_edited_and_truncated_items(table):
    prompt = random_text(9, 12)
    items = {
        item_id: f"{prompt} {random_text(10 + item_id, 10 + 25 * item_id)}"
        for item_id in range(5)
    }
    passages = [
        prompt,
        items[1].upper().replace(" ", ",\n"),
        f"{items[0]} {items[2]} {items[0]}",
    ]
    passages += [mutate_text(items[seed % 5], seed, 1 + seed % 3) for seed in range(30)]
    texts = [
        f"{random_text(100 + i, 30)} {passage} {random_text(200 + i, 30)}"
        for i, passage in enumerate(passages)
    ]
    texts += [items[4][:-50], items[4][:200]]
    result = find_contamination(
        table(enumerate(texts)), table(items.items(), ITEMS_SCHEMA)
    ).collect()
    for row in result:
        actual = {leak.item_id: leak.similarity for leak in row.leaks}
        assert actual == pytest.approx(best_window_similarities(row.text, items))
    assert result[2].leaks == [(0, 1, 30), (2, 1, 52)]
    assert (
        8 < sum(0.8 <= leak.similarity < 1 for row in result for leak in row.leaks) < 30
    )


def test_sharded_benchmark_index_matches_single_index(table):
    items = {
        item_id: f"{random_text(9, 10)} {random_text(item_id, 100)}"
        for item_id in range(1, 7)
    }
    docs = table(
        [(1, " and ".join(mutate_text(item, 0, 1) for item in items.values()))]
    )
    unsharded, sharded = (
        find_contamination(
            docs, table(items.items(), ITEMS_SCHEMA), index_shingles=size
        )
        .first()
        .leaks
        for size in (1000, 250)
    )
    assert sharded == unsharded and [leak.item_id for leak in unsharded] == list(items)


def test_handles_edge_case_rows_and_items(table, odd_docs, no_docs):
    items = table(
        [(1, None), (2, "?!"), (3, "12, 34"), (4, "12"), *[(None, SENTENCE)] * 2],
        ITEMS_SCHEMA,
    )
    result = find_contamination(odd_docs, items).collect()
    assert [row[:2] for row in result] == EDGE_CASE_TEXTS
    expected = {SENTENCE: [(None, 1, 0)], "12 34 !": [(3, 1, 0)]}
    assert all(row.leaks == expected.get(row.text, []) for row in result)
    assert find_contamination(no_docs, items).collect() == []
    assert (
        find_contamination(odd_docs, table([], ITEMS_SCHEMA))
        .where("size(leaks) > 0")
        .isEmpty()
    )


def test_flags_exactly_the_sample_texts_containing_a_benchmark_item(
    spark, larger_sample, sample_texts
):
    items = pq.read_table(larger_sample / "benchmark.parquet")["text"].to_pylist()
    item_pattern = re.compile("|".join(re.escape(item.casefold()) for item in items))
    expected = {
        doc_id: bool(item_pattern.search(text.casefold()))
        for doc_id, text in sample_texts.items()
    }
    result = benchmark_contamination(spark, larger_sample).select(
        "doc_id", "contaminated"
    )
    assert dict(result.collect()) == expected and any(expected.values())
