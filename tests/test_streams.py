"""Test that streams give consistent results with out-of-order data, duplicates and restarts."""

import os
from datetime import timedelta

import pytest

from flapboard.jobs.backlog import merge_staged_departures
from flapboard.plans.quality import reconcile_run_log
from flapboard.sources.schemas import BOARD_POLLS, INGESTION_RUNS, STAGED_DEPARTURES
from flapboard.sources.warehouse import Warehouse, open_warehouse
from flapboard.streaming import delays, freshness, horizon, hourly, merge, polls
from flapboard.streaming.landing import Landing
from tests import rows
from tests.comparing import assert_same_rows
from tests.odd_network import generate_edge_case_network

# Statement name -> (source table, function that starts the stream, result reader).
STREAMS = {
    "stream_ingest_polls": (
        BOARD_POLLS,
        polls.start_poll_ingest,
        lambda store: store.tables()["departure_records"].drop("record_id"),
    ),
    "stream_merge_sightings": (
        STAGED_DEPARTURES,
        merge.start_sighting_merge,
        lambda store: merge.streamed_records(store.tables()),
    ),
    "stream_hourly_departures": (
        STAGED_DEPARTURES,
        hourly.start_hourly_counts,
        lambda store: hourly.hourly_departures(store.tables()),
    ),
    "stream_delay_changes": (
        STAGED_DEPARTURES,
        delays.start_delay_tracking,
        lambda store: delays.current_delays(store.tables()),
    ),
    "stream_late_sightings": (
        STAGED_DEPARTURES,
        horizon.start_live_delays,
        lambda store: horizon.apply_late_observations(store.spark, store.folder),
    ),
    "stream_station_freshness": (
        INGESTION_RUNS,
        freshness.start_freshness_tracking,
        lambda store: store.tables()["station_freshness"],
    ),
}


def write_files_in_order(landing, table, batches):
    """Write one file per batch, with increasing modification times."""
    for index, batch in enumerate(batches):
        path = landing.folder / f"{index}.parquet"
        rows.write_rows(path, table, batch)
        os.utime(path, (0, path.stat().st_mtime - len(batches) + index))


class CrashingWarehouse(Warehouse):
    """Fails after committing but before Spark checkpoints the batch, forcing a replay."""

    def commit(self, plan):
        super().commit(plan)
        raise RuntimeError("stopped after the commit")


def test_each_poll_is_routed_to_exactly_one_partition(spark, odd, tmp_path):
    landing = Landing(tmp_path / "landing")
    store = Warehouse(spark, tmp_path / "warehouse")
    input_polls = generate_edge_case_network(seed=1)["board_polls"]
    for index, batch in enumerate([input_polls[30:], input_polls]):
        rows.write_rows(landing.folder / f"{index}.parquet", BOARD_POLLS, batch)
        polls.start_poll_sorting(landing, store).awaitTermination()

    run_ids = [row.run_id for row in polls.sorted_polls(store).collect()]
    assert sorted(run_ids) == sorted({poll["run_id"] for poll in input_polls})
    partition_dirs = (tmp_path / "warehouse" / "sorted_polls").glob("verdict=*")
    assert {path.name for path in partition_dirs} == {
        "verdict=accepted",
        "verdict=quarantined",
    }


def test_each_batch_emits_only_changed_departures(spark, tmp_path):
    landing = Landing(tmp_path / "landing")
    store = Warehouse(spark, tmp_path / "warehouse")
    batches = [
        [rows.sighting(2, delay_seconds=400), rows.sighting(2, vehicle_id="IC2")],
        [rows.sighting(1, delay_seconds=60), rows.sighting(2, vehicle_id="IC2")],
    ]
    for index, batch in enumerate(batches):
        rows.write_rows(landing.folder / f"{index}.parquet", STAGED_DEPARTURES, batch)
        delays.start_delay_tracking(landing, store).awaitTermination()
    changes_df = store.tables()["delay_changes"].select(
        "vehicle_id", "delay_growth_s", "deteriorated"
    )
    assert sorted(changes_df.collect()) == [
        ("IC1", 0, False),
        ("IC1", 340, True),
        ("IC2", 0, False),
    ]
    checkpoint_entries = {
        path.name for path in tmp_path.glob("warehouse/_streams/delay_tracking/*")
    }
    assert "offsets" in checkpoint_entries and "state" not in checkpoint_entries


def test_expired_state_is_evicted_and_late_rows_are_backfilled(spark, tmp_path):
    landing = Landing(tmp_path / "landing")
    store = Warehouse(spark, tmp_path / "warehouse")
    thursday = rows.MONDAY + timedelta(days=3)
    batches = [
        [rows.sighting(1, delay_seconds=60)],
        [
            rows.sighting(2, delay_seconds=900, landed_utc=thursday),
            rows.sighting(3, thursday, landed_utc=thursday),
        ],
    ]
    for index, batch in enumerate(batches):
        rows.write_rows(landing.folder / f"{index}.parquet", STAGED_DEPARTURES, batch)
        horizon.start_live_delays(landing, store).awaitTermination()

    for table, run_id in {
        "released_delays": 1,
        "late_sightings": 2,
        "live_delays": 3,
    }.items():
        assert [row.run_id for row in store.tables()[table].collect()] == [run_id]
    for _ in range(2):
        monday_row, _ = sorted(
            horizon.apply_late_observations(spark, store.folder).collect()
        )
        assert monday_row[3:] == (1, 1, 60, 900, 2)


def test_running_stream_and_batch_job_merge_into_same_table(spark, tmp_path):
    landing = Landing(tmp_path / "landing", interval="100 milliseconds")
    store = Warehouse(spark, tmp_path / "warehouse")
    observations = {
        run_id: rows.sighting(run_id, delay_seconds=60 * run_id)
        for run_id in range(1, 5)
    }

    def ingest_file(name, *run_ids):
        rows.write_rows(
            tmp_path / name,
            STAGED_DEPARTURES,
            [observations[run_id] for run_id in run_ids],
        )
        (tmp_path / name).rename(landing.folder / name)
        stream.processAllAvailable()

    landing.folder.mkdir()
    stream = merge.start_sighting_merge(landing, store)
    try:
        ingest_file("first", 2)
        ingest_file("late", 1)
        backlog = rows.write_tables(
            tmp_path / "in", staged_departures=[observations[2], observations[3]]
        )
        merge_staged_departures(spark, backlog, store.folder)
        ingest_file("overlapping", 3, 4)
    finally:
        stream.stop()
    (record,) = store.tables()["departure_records"].collect()
    assert record.observation_count == 4
    assert (record.delay_first_seen_s, record.delay_seconds) == (60, 240)


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_multi_file_run_is_fully_merged_or_fully_rejected(
    spark, tmp_path, files_per_batch
):
    tuesday = rows.MONDAY + timedelta(days=1)
    batches = [
        [
            rows.sighting(2, delay_seconds=60),
            rows.sighting(3, delay_seconds=900),
            rows.sighting(3, vehicle_id="stored", has_left=True),
            rows.sighting(3, vehicle_id="ghost"),
        ],
        [
            rows.sighting(2, vehicle_id="IC2", delay_seconds=120),
            rows.sighting(2, delay_seconds=60),
        ],
        [rows.sighting(3, tuesday, delay_seconds=172_801)],
    ]
    source = rows.write_tables(
        tmp_path / "in",
        departure_records=[rows.record(7, vehicle_id="stored")],
        staged_departures=[row for batch in batches for row in batch],
    )
    landing = Landing(tmp_path / "landing", files_per_batch=files_per_batch)
    store = open_warehouse(spark, source, tmp_path / "warehouse")
    write_files_in_order(landing, STAGED_DEPARTURES, batches)
    merge.start_sighting_merge(landing, store).awaitTermination()

    streamed_df = store.tables()["departure_records"]
    actual = streamed_df.select(
        "vehicle_id", "delay_seconds", "observation_count"
    ).collect()
    assert sorted(actual) == [("IC1", 60, 1), ("IC2", 120, 1), ("stored", 0, 1)]
    assert store.tables()["rejected_sightings"].count() == 4
    batch_df = merge_staged_departures(spark, source)
    assert_same_rows(
        streamed_df.drop("record_id").collect(), batch_df.drop("record_id").collect()
    )


@pytest.mark.parametrize("statuses", [("running", "failed"), ("failed", "running")])
def test_run_logged_as_running_and_failed_counts_as_one_failure(
    spark, tmp_path, statuses
):
    landing = Landing(tmp_path / "landing", files_per_batch=1)
    store = Warehouse(spark)
    write_files_in_order(
        landing,
        INGESTION_RUNS,
        [[rows.ingestion_run(1, status=status)] for status in statuses],
    )
    freshness.start_freshness_tracking(landing, store).awaitTermination()
    assert store.tables()["station_freshness"].collect() == [
        ("A", 1, rows.MONDAY, "failed", None, 1, 1, 0, False)
    ]
