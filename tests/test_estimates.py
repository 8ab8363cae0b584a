"""Tests that sketch-based estimates stay within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from flapboard.jobs.summaries import approx_distinct_vehicles
from flapboard.plans.estimates import approx_delay_percentiles
from tests import rows


@pytest.fixture(scope="module")
def records():
    rng = Random(0)
    timestamps = [rows.MONDAY + timedelta(days) for days in (0, 1, 40)]
    random_records = [
        rows.record(
            record_id,
            rng.choice(timestamps),
            station_id=rng.choice(["A", "A", "all", f"S{rng.randrange(30)}"]),
            vehicle_id=str(rng.randrange(20_000)),
            delay_seconds=int(rng.expovariate(1 / 3000)) - 60,
            is_canceled=rng.random() < 0.1,
        )
        for record_id in range(60_000)
    ]
    empty_vehicle_id_record = rows.record(-1, station_id="one train", vehicle_id="")
    return [
        *random_records,
        empty_vehicle_id_record,
        rows.record(-2, station_id="all cancelled", is_canceled=True),
    ]


@pytest.fixture(scope="module")
def source(tmp_path_factory, records):
    return rows.write_tables(tmp_path_factory.mktemp("many"), departure_records=records)


def scopes(record):
    return [("station", record["station_id"]), ("network", "all")]


def test_approx_percentiles_are_within_rank_error_bound(spark, source, records):
    delays = defaultdict(list)
    for record in records:
        for scope in [] if record["is_canceled"] else scopes(record):
            delays[scope].append(record["delay_seconds"])

    result = approx_delay_percentiles(spark, source).collect()
    assert sorted(row[:2] for row in result) == sorted(delays)
    for scope, station_id, count, *estimates in result:
        sorted_delays = sorted(delays[scope, station_id])
        assert count == len(sorted_delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            assert (
                estimate
                in sorted_delays[min_rank - 1 : math.ceil((quantile + 0.001) * count)]
            )


def test_approx_distinct_vehicles_is_within_five_percent(
    spark, source, records, tmp_path
):
    vehicle_ids = defaultdict(list)
    for record in records:
        for scope in scopes(record):
            for period in ("all", f"{record['scheduled_departure_local']:%Y-%m}"):
                vehicle_ids[(*scope, period)].append(record["vehicle_id"])

    result = approx_distinct_vehicles(spark, source, tmp_path).collect()
    assert sorted(row[:3] for row in result) == sorted(vehicle_ids)
    for row in result:
        assert row.departures == len(vehicle_ids[row[:3]])
        assert row.distinct_vehicles == pytest.approx(
            len(set(vehicle_ids[row[:3]])), rel=0.05
        )
    sketches = spark.read.parquet(str(tmp_path / "vehicle_sketches")).collect()
    assert max(len(row.vehicles) for row in sketches) < 17_000


def test_empty_input_yields_only_network_percentile_row(spark, empty):
    assert approx_delay_percentiles(spark, empty).collect() == [
        ("network", "all", 0, *[None] * 3)
    ]
    assert approx_distinct_vehicles(spark, empty).isEmpty()
