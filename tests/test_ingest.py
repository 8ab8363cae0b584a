"""Tests for ingestion output, including successive runs and partial failures."""

import time
from datetime import timedelta

import pytest

from flapboard.cli import EXIT_PARTIAL, main
from flapboard.jobs.station_list import ingest_station_list
from flapboard.sources.warehouse import Warehouse
from tests import rows


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    suburban_entry = rows.entry(
        "S7", vehicleinfo={"type": "S41"}, stationinfo={"id": "T"}, platform="4"
    )
    polls = [
        rows.poll(1, rows.board([rows.entry("already loaded")])),
        rows.poll(2, rows.board([rows.entry(delay="60"), suburban_entry])),
        rows.poll(
            3, rows.board([rows.entry(delay="300")]), requested_station=" alpha "
        ),
        rows.poll(4, rows.board([rows.entry()], "B"), requested_station="B"),
        # Both failing payloads are synthetic.
        rows.poll(5, "<html>", api_status_code=503, requested_station="008800001"),
        rows.poll(
            6,
            rows.board([rows.entry("ghost", delay="999999")], "C"),
            requested_station="C",
        ),
    ]
    stale_run = rows.ingestion_run(
        2, status="running", started_utc=rows.MONDAY - timedelta(days=3)
    )
    return rows.write_tables(
        tmp_path_factory.mktemp("polls"),
        board_polls=polls * 2,
        stations=[rows.station(name="Alpha")],
        ingestion_runs=[rows.ingestion_run(1), stale_run],
    )


def statuses(tables):
    return sorted(tables["ingestion_runs"].select("run_id", "status").collect())


def departures(tables):
    columns = ("station_id", "vehicle_id", "delay_seconds", "observation_count")
    return sorted(tables["departure_records"].select(*columns).collect())


EXPECTED_DEPARTURES = [("A", "IC1", 300, 2), ("A", "S7", 0, 1), ("B", "IC1", 0, 1)]
EXPECTED_RUN_STATUSES = [
    *((run_id, "success") for run_id in range(1, 5)),
    (5, "failed"),
    (6, "failed"),
]


def test_reports_requested_stations_and_leaves_others_pending(spark, source, tmp_path):
    requested_stations = ["008800001", "Nowhere", "alpha", " ", "C"]
    outcomes_df = ingest_station_list(
        spark, source, tmp_path, stations=requested_stations
    )
    assert sorted(outcomes_df.collect()) == [
        ("A", 3, 2, 1, 3, 2, 1, 2, "partial", "partial"),
        ("C", 1, 0, 1, 1, 0, 0, 0, "partial", "partial"),
        ("Nowhere", 0, 0, 0, 0, 0, 0, 0, "ok", "partial"),
    ]
    reasons_df = (
        Warehouse(spark, tmp_path)
        .tables()["station_outcomes"]
        .select("failure_reasons")
    )
    assert sorted(text.partition(":")[0] for (text,) in reasons_df.collect()) == [
        "",
        "delay_range",
        "http_error",
    ]
    next_outcomes_df = ingest_station_list(spark, source, tmp_path, stations=["B"])
    assert next_outcomes_df.collect() == [("B", 1, 1, 0, 1, 1, 0, 1, "ok", "ok")]


def test_partial_failure_sets_exit_code_and_keeps_loaded_rows(spark, source, tmp_path):
    command = ["ingest-station-list", str(source), "--warehouse", str(tmp_path)]
    assert main(command, spark) == EXIT_PARTIAL
    assert departures(Warehouse(spark, tmp_path).tables()) == EXPECTED_DEPARTURES[:2]
    assert main([*command, "--stations", "Nowhere"], spark) == 0
