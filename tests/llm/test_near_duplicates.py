"""Tests for sketches, connected components and near-duplicate groups against exact Jaccard."""

from itertools import pairwise
from random import Random

import duckdb
import numpy as np
import pytest

from flapboard.llm import near_duplicates
from flapboard.llm.components import connected_components
from flapboard.llm.near_duplicates import near_duplicate_groups
from flapboard.llm.queries import NEAR_DUPLICATE_DOCUMENTS_SQL, near_duplicate_documents
from flapboard.llm.ragged import Ragged
from flapboard.llm.sketches import JointLikelihood, SetSketch
from tests.llm.plain import mutate_text, random_text, reference_similarity_groups

SKETCH = SetSketch()


def build_sketches(sets):
    return SKETCH.registers(
        Ragged.of_counts(np.concatenate(sets), list(map(len, sets)))
    )


def random_elements(*shape):
    return np.random.default_rng(0).integers(0, 2**64, shape, np.uint64)


def assert_matches_all_pairs(result, texts, width):
    rows = result.collect()
    assert {row[0]: row[1:3] for row in rows} == reference_similarity_groups(
        texts, width
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


@pytest.mark.parametrize("cut", [0, 1, 40, 2500])
def test_merged_sketches_equal_sketch_of_union(cut):
    elements = random_elements(5000)
    assert (
        SKETCH.merge(*build_sketches([elements[:cut], elements[cut:]]))
        == build_sketches([elements])
    ).all()


@pytest.mark.parametrize(("size", "shared"), [(9, 8), (900, 800), (300, 100), (50, 50)])
def test_joint_estimate_is_unbiased_and_within_minhash_standard_error(size, shared):
    unions = random_elements(300, 2 * size - shared)
    sizes = np.full(300, size)
    left = build_sketches(unions[:, :size])
    right = build_sketches(unions[:, -size:])
    estimates = JointLikelihood(SKETCH, left, right, sizes, sizes).estimate()
    jaccard = shared / (2 * size - shared)
    assert [estimates.mean(), (left == right).mean()] == pytest.approx(
        [jaccard] * 2, abs=0.01
    )
    assert (
        estimates.std() <= 1.15 * np.sqrt(jaccard * (1 - jaccard) / SKETCH.size) + 1e-9
    )


def test_connected_components_of_shuffled_chain_and_star(table):
    chain = Random(0).sample(range(-20, 44), 64)
    edges = [*pairwise(chain), *((900, leaf) for leaf in range(100, 900)), (7, 7)]
    expected = [
        *((node, -20) for node in range(-19, 44)),
        *((node, 100) for node in range(101, 901)),
    ]
    assert (
        sorted(connected_components(table(edges * 2, "a long, b long")).collect())
        == expected
    )


def test_handles_thresholds_transitive_matches_case_and_whitespace(table):
    words = random_text(1, 200).split()
    texts = {
        1: " ".join(words[:13]),
        2: " ".join(words[:11]),
        3: " ".join(words[20:122]),
        4: " ".join(words[20:102]),
        5: "Two\tWORDS\x0b",
        6: "two words",
        7: "two\xa0words",
        8: "É",
        9: "é",
        **{
            100 - step: " ".join(random_text(2, 150).split()[5 * step :][:60])
            for step in range(15)
        },
    }
    assert_matches_all_pairs(near_duplicate_groups(table(texts.items()), 4), texts, 4)


def test_groups_large_clusters_without_materializing_all_pairs(table, monkeypatch):
    dense_base = random_text(3, 200)
    sparse_base = random_text(5, 100)
    shared_prefix = random_text(4, 60)
    texts = {doc_id: mutate_text(dense_base, doc_id, 1) for doc_id in range(200)}
    texts |= {
        doc_id: f"{shared_prefix} {random_text(doc_id // 2, 25)} {doc_id}"
        for doc_id in range(200, 500)
    }
    texts |= {doc_id: mutate_text(sparse_base, doc_id, 2) for doc_id in range(500, 800)}
    edge_counts = []

    def connected_components_spy(links):
        edge_counts.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(
        near_duplicates, "connected_components", connected_components_spy
    )
    assert_matches_all_pairs(near_duplicate_groups(table(texts.items())), texts, 5)
    assert sum(edge_counts) < 10 * len(texts)


def test_tiled_comparison_finds_edges_missed_by_bucket_centres(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", 5000)
    texts = {
        doc_id: mutate_text(random_text(doc_id // 3, 100), doc_id, doc_id % 3)
        for doc_id in range(60)
    }
    single_bucket_sketch = SetSketch(bands=1, rows=1, base=1e9)
    result = near_duplicate_groups(table(texts.items()), sketch=single_bucket_sketch)
    assert_matches_all_pairs(result, texts, 5)


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert sorted(
        near_duplicate_groups(odd_docs).collect(), key=lambda row: row.doc_id or 0
    ) == [
        (None, 56, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 56, 5, True),
        (5, 56, 5, True),
        (6, 56, 5, False),
        (7, 149_996, 7, True),
        (8, 1, 8, True),
        (9, 1, 9, True),
    ]
    assert near_duplicate_groups(no_docs).collect() == []


def test_sample_groups_match_all_pairs_reference(spark, larger_sample, sample_texts):
    result = near_duplicate_documents(spark, larger_sample)
    assert_matches_all_pairs(result, sample_texts, 4)
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{larger_sample}/documents.parquet'"
        )
        expected = conn.execute(NEAR_DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert sorted(result.collect()) == sorted(expected)
