"""Check that skewed keys are split or aggregated and large-input paths give the same results."""

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from flapboard.jobs.backlog import merge_staged_departures
from flapboard.operators.matching import with_best_match
from flapboard.operators.sequences import with_previous
from tests.comparing import assert_matches_statement

# Lower the size thresholds so Spark plans a few thousand rows like cluster-scale tables.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def cramped(spark):
    session = spark.newSession()
    for key, value in SCALED_DOWN_SETTINGS.items():
        session.conf.set(key, value)
    return session


def test_skewed_minute_is_matched_with_skew_joins_and_no_cartesian_product(cramped):
    trains_df = cramped.range(0, 100_000, numPartitions=8).selectExpr(
        "id",
        "'A' AS station_id",
        "TIMESTAMP_NTZ '2027-01-04 08:00' AS scheduled_departure_local",
    )
    records_df = trains_df.selectExpr(
        "*",
        "id AS record_id",
        "CAST(id AS STRING) AS vehicle_id",
        "0 AS delay_seconds",
        "false AS is_canceled",
        "'1' AS platform_code",
        "1 AS observation_count",
    )
    schedule_df = trains_df.selectExpr(
        "*",
        "DATE '2027-01-04' AS service_date",
        "'1' AS planned_platform",
        "IF(id < 10, CAST(id AS STRING), NULL) AS train_number",
    )
    vehicles_df = records_df.selectExpr("vehicle_id", "vehicle_id AS vehicle_number")
    inputs = (df.checkpoint() for df in (schedule_df, records_df, vehicles_df))

    matched_df = with_best_match(*inputs).select("id", "record_id", "hour_was_sampled")
    assert sorted(matched_df.collect()) == [
        (n, n if n < 10 else 0, True) for n in range(100_000)
    ]
    assert (
        matched_df._jdf.queryExecution().executedPlan().toString().count("skew=true")
        == 3
    )


def test_skewed_key_with_many_timestamps_is_spread_across_partitions(cramped):
    stops_df = cramped.range(200_000).withColumn(
        "train", expr("CAST(id < 0 AS STRING)")
    )
    time_col = col("id")
    lagged_df = with_previous(
        stops_df,
        "last",
        time_col,
        keys=["train"],
        order=["id"],
        clock=time_col,
        reach=120,
    )
    mismatch_count = expr("count_if(last IS DISTINCT FROM nullif(id - 1, -1))")
    partition_stats = (
        lagged_df.groupBy(spark_partition_id())
        .agg(count("*"), mismatch_count)
        .collect()
    )
    assert sum(row_count for _, row_count, _ in partition_stats) == 200_000
    assert sum(mismatches for _, _, mismatches in partition_stats) == 0
    assert max(row_count for _, row_count, _ in partition_stats) < 40_000


@pytest.mark.parametrize(
    ("job", "free_column"),
    [(merge_staged_departures, "record_id")],
)
def test_loads_above_broadcast_limit_give_same_results(
    cramped, odd, monkeypatch, job, free_column
):
    monkeypatch.setattr("flapboard.functions.frames.MAX_BROADCAST_KEYS", -1)
    assert_matches_statement(job(cramped, odd).drop(free_column), odd, job.__name__)
