"""Tests for shard balance, co-location of identical texts and contiguous slot numbering."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

from flapboard.llm.queries import document_shards
from flapboard.llm.sharding import assign_shards, place_groups, write_shards
from tests.llm.plain import EDGE_CASE_TEXTS, random_text


def imbalance(rows, num_shards):
    """Return (max - min) / mean of the per-shard byte, token and row counts."""
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    loads = np.zeros((num_shards, 3))
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
        loads[row.shard] += row.size, row.tokens, 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    return np.ptp(loads, axis=0) / loads.mean(axis=0)


def test_places_group_in_shard_with_best_aligned_residual_capacity():
    capacities = np.array([[10, 9, 1], [10, 1, 9]])
    assert place_groups(np.array([[4, 1, 5], [4, 6, 1]]), capacities).tolist() == [1, 0]


def test_group_placement_respects_byte_capacity():
    capacities = np.array([[10, 29, 1], [10, 1, 1]])
    assert place_groups(np.array([[8, 4, 0], [3, 5, 0]]), capacities).tolist() == [0, 1]


def test_balances_bytes_tokens_and_rows_regardless_of_partitioning(table):
    rng = Random(0)
    texts = [
        (doc_id, random_text(doc_id, int(rng.lognormvariate(3, 1))))
        for doc_id in range(6000)
    ]
    tokens = length("text") * (col("doc_id") % 7)
    first, second = (
        sorted(
            assign_shards(
                table(texts).repartition(num_partitions), 5, tokens=tokens
            ).collect()
        )
        for num_partitions in (1, 4)
    )
    assert first == second and len(first) == len(texts)
    assert (imbalance(first, 5) < [0.005, 0.05, 0.05]).all()


def test_balances_bytes_with_many_short_duplicates(table):
    texts = [
        (doc_id, random_text(doc_id, 40) if doc_id % 3 else "same")
        for doc_id in range(3000)
    ]
    assert imbalance(assign_shards(table(texts), 8).collect(), 8)[0] < 0.02


def test_oversized_group_gets_dedicated_shard(table):
    texts = [
        (doc_id, random_text(doc_id if doc_id % 3 else 0, 40)) for doc_id in range(3000)
    ]
    rows = sorted(assign_shards(table(texts), 8).collect())
    other_row_counts = np.delete(
        np.bincount([row.shard for row in rows]), rows[0].shard
    )
    assert other_row_counts.sum() == 2000 and np.ptp(other_row_counts) <= 10


def test_handles_edge_case_inputs(odd_docs, no_docs):
    rows = assign_shards(odd_docs, 20).collect()
    imbalance(rows, 20)
    expected = [
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert sorted((row[:2] for row in rows), key=str) == sorted(expected, key=str)
    assert assign_shards(no_docs, 8).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(no_docs, 0)


def test_write_shards_writes_all_rows_in_slot_order(odd_docs, tmp_path):
    write_shards(odd_docs, assign_shards(odd_docs, 3), str(tmp_path / "out"))
    shards = [
        pq.read_table(tmp_path / "out" / f"shard={shard}").to_pylist()
        for shard in range(3)
    ]
    assert all(
        [row["slot"] for row in rows] == list(range(len(rows))) for rows in shards
    )
    actual = [(row["doc_id"], row["text"]) for rows in shards for row in rows]
    assert sorted(actual, key=str) == sorted(
        ((n, text or "") for n, text in EDGE_CASE_TEXTS), key=str
    )


def test_splits_sample_into_eight_balanced_shards(spark, larger_sample, sample_texts):
    rows = sorted(document_shards(spark, larger_sample).collect())
    contents = (
        (doc_id, text.encode()) for doc_id, text in sorted(sample_texts.items())
    )
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes") for doc_id, data in contents
    ]
    assert [row[:4] for row in rows] == expected
    assert (imbalance(rows, 8) < [0.005, 0.05, 0.2]).all()
