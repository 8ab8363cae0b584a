"""Incremental loads process only the affected departures, not entire day partitions."""

from datetime import date, timedelta
from random import Random
from threading import Barrier

import pytest

from flapboard.concurrency import run_concurrently
from flapboard.jobs.backlog import merge_staged_departures
from flapboard.jobs.daily import refresh_daily_punctuality
from flapboard.operators.dimensions import merge_offers
from flapboard.operators.merge import fold_sightings
from flapboard.plans.planned import rank_planned_traffic
from flapboard.session import unless_set
from flapboard.sources.schemas import BOARD_POLLS, STAGED_DEPARTURES
from flapboard.sources.tables import open_tables
from flapboard.sources.warehouse import Warehouse, open_warehouse
from flapboard.streaming import merge, polls
from flapboard.streaming.landing import Landing
from tests import rows
from tests.comparing import assert_matches_statement

OTHER_STATION_RECORDS = [
    rows.record(record_id, station_id=f"S{record_id}") for record_id in range(2, 200)
]


@pytest.fixture
def folds(monkeypatch):
    """Capture the (stored record, sighting) input counts of each `fold_sightings` call."""
    input_counts = []

    def spy_fold_sightings(stored, sightings):
        input_counts.append((stored.count(), sightings.count()))
        return fold_sightings(stored, sightings)

    for module in ("operators.merge", "jobs.backlog"):
        monkeypatch.setattr(f"flapboard.{module}.fold_sightings", spy_fold_sightings)
    return input_counts


def test_stream_merges_only_affected_hours_and_replay_rewrites_no_partition(
    spark, tmp_path, folds
):
    source = rows.write_tables(
        tmp_path / "in", departure_records=[rows.record(1), *OTHER_STATION_RECORDS]
    )
    landing = Landing(tmp_path / "landing")
    warehouse = open_warehouse(spark, source, None)
    layouts = []
    for batch_id, sighting in enumerate(
        [rows.sighting(2), *[rows.sighting(3, station_id="S2")] * 2]
    ):
        rows.write_rows(
            landing.folder / f"{batch_id}.parquet", STAGED_DEPARTURES, [sighting]
        )
        merge.start_sighting_merge(landing, warehouse).awaitTermination()
        layouts.append(warehouse.tables().layouts["departure_records"])

    assert folds == [(1, 1), (1, 1), (1, 2)]
    assert layouts[0] != layouts[1] == layouts[2]
    counts_df = warehouse.tables()["departure_records"].select(
        "record_id", "observation_count"
    )
    assert sorted(counts_df.collect()) == [
        (n, 2 if n < 3 else 1) for n in range(1, 200)
    ]


def test_saturated_filter_does_not_change_merge_result(spark, odd, monkeypatch):
    monkeypatch.setattr("flapboard.operators.touched.FILTER_WORDS", 1)
    merged_df = merge.stream_merge_sightings(spark, odd, waves=2)
    assert_matches_statement(merged_df, odd, "stream_merge_sightings")


def test_late_arriving_rows_stay_in_the_first_batch_of_their_run(spark, tmp_path):
    late_sighting = rows.sighting(
        1, vehicle_id="IC2", landed_utc=rows.MONDAY + timedelta(days=1)
    )
    rows.write_tables(
        tmp_path, staged_departures=[*map(rows.sighting, range(1, 7)), late_sighting]
    )
    batches = merge.split_into_batches_by_run(
        open_tables(spark, tmp_path).read(STAGED_DEPARTURES), 2
    )
    run_ids = [sorted(row.run_id for row in batch_df.collect()) for batch_df in batches]
    assert run_ids == [[1, 1, 2], [3, 4, 5, 6]]


def test_concurrent_loads_share_temporary_config_and_unset_it_on_exit(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    barrier = Barrier(2, timeout=20)

    def simulate_load():
        with unless_set(spark, {config_key: "3m"}):
            barrier.wait()
            return spark.conf.get(config_key)

    assert run_concurrently(spark, [simulate_load, simulate_load]) == ["3m", "3m"]
    assert spark.conf.get(config_key, None) is None


def test_identical_boards_reduce_to_two_upsert_rows_per_dimension(
    spark, tmp_path, monkeypatch
):
    upsert_counts = {}

    def spy_merge_offers(table, stored, offers, **options):
        upsert_counts[table.name] = offers.count()
        return merge_offers(table, stored, offers, **options)

    monkeypatch.setattr("flapboard.jobs.dimensions.merge_offers", spy_merge_offers)
    landing = Landing(tmp_path / "landing")
    warehouse = Warehouse(spark)
    poll_rows = [
        rows.poll(run_id, rows.board([rows.entry()])) for run_id in range(1, 31)
    ]
    rows.write_rows(landing.folder / "polls.parquet", BOARD_POLLS, poll_rows)
    polls.start_poll_ingest(landing, warehouse).awaitTermination()

    for name in ("stations", "vehicles"):
        seen_ranges = (
            warehouse.tables()[name].select("first_seen_utc", "last_seen_utc").collect()
        )
        assert (upsert_counts[name], seen_ranges) == (
            2,
            [(poll_rows[0]["started_utc"], poll_rows[-1]["started_utc"])],
        )


def test_deduplicates_calls_across_day_boundaries_and_long_calendar(spark, tmp_path):
    rng = Random(0)
    days = [date(1969, 10, 1) + timedelta(offset) for offset in range(200)]
    service_dates = [
        rows.service_date(day, service_id=service_id)
        for service_id in "abcd"
        for day in rng.sample(days, 90)
    ]
    calls = [
        rows.call(
            call_id,
            service_id=rng.choice("abcde"),
            departure_secs=rng.choice([0, 3600]) + 86_400 * rng.randint(0, 2),
            trip_short_name=rng.choice([None, " ", "7", " 7"]),
            platform_code=str(call_id),
        )
        for call_id in range(60)
    ]
    source = rows.write_tables(
        tmp_path, timetable_calls=calls, service_dates=service_dates
    )
    assert_matches_statement(
        rank_planned_traffic(spark, source), source, "rank_planned_traffic"
    )


@pytest.fixture
def small_backlog(tmp_path):
    """Write 199 departures on the same day and one staged sighting of the first."""
    stored = [rows.record(1), *OTHER_STATION_RECORDS]
    staged = [rows.sighting(2, delay_seconds=60)]
    return rows.write_tables(
        tmp_path, departure_records=stored, staged_departures=staged
    )


def test_backlog_merge_processes_only_affected_hours(spark, small_backlog, folds):
    delays_df = merge_staged_departures(spark, small_backlog).select(
        "record_id", "delay_seconds"
    )
    assert sorted(delays_df.collect()) == [
        (n, 60 if n == 1 else 0) for n in range(1, 200)
    ]
    assert folds == [(1, 1)]


def test_daily_refresh_merges_only_affected_hours(spark, small_backlog, folds):
    daily_rows = refresh_daily_punctuality(spark, small_backlog).collect()
    refreshed = [
        (row.station_id, row.total_delay_seconds) for row in daily_rows if row.refreshed
    ]
    assert (len(daily_rows), refreshed, folds) == (199, [("A", 60)], [(1, 1)])
