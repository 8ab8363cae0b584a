"""Tests for suffix arrays and substring deduplication against brute-force references."""

from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from flapboard.llm.queries import repeated_passages
from flapboard.llm.repeats import remove_repeats
from flapboard.llm.suffixes import lcp_array, suffix_array
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    SENTENCE,
    reference_remove_repeats,
    mutate_text,
    random_text,
)

SMALL_ALPHABET_BYTES = strategies.lists(
    strategies.sampled_from([0, 1, 97, 255]), min_size=1
).map(bytes)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(SMALL_ALPHABET_BYTES | strategies.binary(min_size=1), strategies.integers(1, 40))
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(content, depth):
    data = np.frombuffer(content, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [content[start : start + depth] for start in order]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(order) == list(range(len(content))) and padded == sorted(padded)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert lcp_array(data, order, depth).tolist() == [0, *expected_lcp]


def assert_matches_brute_force(table, texts, min_bytes, **options):
    result = remove_repeats(table(texts.items()), min_bytes, **options).collect()
    actual = {row.doc_id: (row.kept, len(row.spans)) for row in result}
    assert actual == reference_remove_repeats(texts, min_bytes)
    assert all(
        row.n_removed == sum(end - start for start, end in row.spans) for row in result
    )


def test_handles_min_length_overlaps_and_document_boundaries(table):
    passage = random_text(2, 40)[:100]
    texts = {
        3: f"<{passage}>",
        -4: passage,
        5: f"[{passage[:99]}]",
        6: passage[:50],
        7: passage[50:],
        8: passage * 2,
        9: "a" * 100,
        10: "b" * 101,
        11: "é" * 51 + "ê" + "é" * 50,
        12: "xyz" * 30_000 + passage,
    }
    assert_matches_brute_force(table, texts, 100)


def test_skewed_partitions_are_split_and_resolved_in_later_passes(table):
    rng, original = Random(0), random_text(3, 30)
    texts = {doc_id: mutate_text(original, doc_id, doc_id % 3) for doc_id in range(150)}
    texts |= {doc_id: "".join(rng.choices("ab", k=60)) for doc_id in range(150, 200)}
    texts |= {doc_id: f"{doc_id} a common line {-doc_id}" for doc_id in range(200, 400)}
    assert_matches_brute_force(table, texts, 16, part_bytes=2048)


def test_handles_edge_case_documents(odd_docs, no_docs):
    expected = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_TEXTS]
    deduplicated = {6: b"", None: b"", 8: b"x"}
    expected = [
        (doc_id, deduplicated.get(doc_id, content)) for doc_id, content in expected
    ]
    actual = [(row.doc_id, row.kept) for row in remove_repeats(odd_docs).collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert actual.count((5, SENTENCE.encode())) == 2
    assert remove_repeats(no_docs).collect() == []


def test_rejects_zero_min_bytes(no_docs):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(no_docs, 0)


def test_repeated_passages_matches_brute_force_on_sample(
    spark, larger_sample, sample_texts
):
    expected = []
    for doc_id, (deduplicated, span_count) in reference_remove_repeats(
        sample_texts, 100
    ).items():
        size = len(sample_texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(deduplicated),
                span_count,
                sha256(deduplicated).hexdigest(),
            )
        )
    assert sorted(repeated_passages(spark, larger_sample).collect()) == expected
