"""Compare operators that avoid single-partition sorts and windows with brute-force results."""

from random import Random

import numpy
import pytest
from pyspark.sql.functions import floor

from flapboard.operators.identifiers import with_surrogate_ids
from flapboard.operators.ranking import exact_percentiles, with_rank
from flapboard.operators.sequences import find_roots, with_previous
from flapboard.sources.literals import literal_df


@pytest.mark.parametrize("reach", [0, 1, 3, 500])
def test_finds_previous_row_within_lookback_across_timestamps_and_buckets(spark, reach):
    rng = Random(0)
    stops = [
        (rng.choice("aab"), rng.choice([1, rng.randrange(-90, 90)]), n)
        for n in range(300)
    ]
    df = literal_df(spark, stops, "train string, at int, id int")
    result_df = with_previous(
        df, "last", df.id, keys=["train"], order=["at", "id"], clock=df.at, reach=reach
    )

    expected, last_by_train = {}, {}
    for train, time, stop_id in sorted(stops):
        prev_time, prev_id = last_by_train.get(train, (time, None))
        expected[stop_id], last_by_train[train] = (
            prev_id if time - prev_time <= reach else None
        ), (time, stop_id)
    assert sorted(result_df.select("id", "last").collect()) == sorted(expected.items())


def test_finds_roots_in_long_chains_and_wide_trees(spark):
    rng = Random(0)
    parents = {0: None, **{node: node - 1 for node in range(1, 300)}}
    parents |= {
        node: rng.choice([None, 0, rng.randrange(node)]) for node in range(300, 500)
    }
    expected = {}
    for node, parent in parents.items():
        root, depth = (node, -1) if parent is None else expected[parent]
        expected[node] = root, depth + 1

    roots_df = find_roots(
        literal_df(spark, parents.items(), "node bigint, parent bigint")
    )
    assert {node: (root, depth) for node, root, depth in roots_df.collect()} == expected


def test_rank_is_one_plus_count_of_higher_scores(spark):
    scores = [Random(seed).randrange(-40, 40) / 4 for seed in range(200)]
    df = literal_df(spark, [(score,) for score in scores], "score double")
    ranked = with_rank(df, "place", "score", floor("score")).collect()
    assert sorted(ranked) == sorted(
        (score, 1 + sum(s > score for s in scores)) for score in scores
    )


def test_percentiles_interpolate_like_numpy(spark):
    groups = {
        size: Random(size).choices(range(-5, 30), k=size)
        for size in (1, 2, 3, 10, 11, 64)
    }
    pairs = [(size, value) for size, values in groups.items() for value in values]
    percentiles = {"lowest": 0, "median": 50, "high": 90, "highest": 100}
    counts_df = (
        literal_df(spark, pairs, "size int, delay int").groupBy("size", "delay").count()
    )
    for size, *actual in exact_percentiles(
        counts_df, "size", "delay", percentiles
    ).collect():
        expected = numpy.percentile(groups[size], list(percentiles.values()))
        assert list(map(float, actual)) == pytest.approx(expected)


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(100_000).selectExpr("id AS key", "IF(id < 10, id, NULL) AS id")
    single_partition_ids, multi_partition_ids = (
        dict(
            with_surrogate_ids(
                df.repartition(num_partitions), "id", ["key"], above=9
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_ids == multi_partition_ids
    assert len(set(single_partition_ids.values())) == 100_000
    assert all(
        row_id == key if key < 10 else row_id > 9
        for key, row_id in single_partition_ids.items()
    )
