"""Tests for the setup, catalogue and timetable jobs, and the refresh job that runs them all."""

import logging
from datetime import timedelta
from functools import partial

import pytest

from flapboard.jobs import refresh
from flapboard.jobs.catalogue import seed_station_catalogue
from flapboard.jobs.history import build_station_history
from flapboard.jobs.setup import build_date_dimension, migrate_warehouse, set_up
from flapboard.jobs.timetable import NothingToLoad, load_timetable_baseline
from flapboard.plans.views import VIEWS
from flapboard.sources.schemas import STORED_TABLES
from flapboard.sources.warehouse import Warehouse
from tests import rows

SUNDAY = rows.MONDAY - timedelta(days=1)


def test_setup_creates_all_tables_and_views_from_scratch(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "flapboard")
    assert (
        migrate_warehouse(spark, tmp_path / "nowhere", tmp_path / "out").count() == 15
    )

    warehouse = Warehouse(spark, tmp_path / "out")
    tables = warehouse.tables()
    for table in STORED_TABLES:
        assert dict(tables[table.name].dtypes) == table.types
        assert table.name in caplog.text
    assert (tables["dates"].count(), tables["hours"].count()) == (730, 24)
    assert all(spark.catalog.tableExists(view.__name__) for view in VIEWS)
    assert spark.sql("SELECT row_count FROM data_quality_summary").collect() == [(0,)]
    assert set_up(warehouse) == []


def test_setup_upserts_documented_vehicle_types_and_preserves_others(spark, tmp_path):
    stored = [rows.vehicle_type(code, is_documented=False) for code in ("CHAR", "ic")]
    result = migrate_warehouse(
        spark, rows.write_tables(tmp_path, vehicle_types=stored)
    ).collect()
    types_by_code = {row.type_code: row for row in result}
    assert len(result) == 16
    assert tuple(types_by_code.pop("ic")) == ("ic", "ic", None, False)
    assert types_by_code["CHAR"].label == "Charter"
    assert all(
        row.is_documented and 0 < len(row.description) <= 300
        for row in types_by_code.values()
    )


def test_date_dimension_extends_without_gaps_and_never_shrinks(spark, empty, tmp_path):
    assert build_date_dimension(spark, empty, tmp_path).count() == 730
    extended_df = build_date_dimension(
        spark, empty, tmp_path, first_year=2029, last_year=2029
    )
    assert (
        extended_df.count()
        == extended_df.select("date_key").distinct().count()
        == 730 + 366 + 365
    )
    version = Warehouse(spark, tmp_path).tables().version
    build_date_dimension(spark, empty, tmp_path)
    assert Warehouse(spark, tmp_path).tables().version == version


def test_catalogue_matches_hubs_by_id_code_or_name_and_logs_runs(spark, tmp_path):
    entries = [{"id": f"X.00880000{n}", "name": f"Halt {n}"} for n in range(1, 5)]
    pulls = [
        rows.catalogue_pull(1, entries),
        rows.catalogue_pull(2, [], payload="[]"),
        rows.catalogue_pull(3, [], payload="{}"),
    ]
    source = rows.write_tables(tmp_path / "in", catalogue_pulls=pulls)
    hubs = ["X.008800001", "008800002", " HALT 3", "Elsewhere"]
    for _ in range(2):
        stations_df = seed_station_catalogue(spark, source, tmp_path / "out", hubs=hubs)
        assert [row.is_hub for row in sorted(stations_df.collect())] == [
            True,
            True,
            True,
            False,
        ]
    runs_df = Warehouse(spark, tmp_path / "out").tables()["ingestion_runs"]
    assert sorted(
        runs_df.select("run_id", "status", "stations_upserted").collect()
    ) == [
        (1, "success", 4),
        (3, "success", 0),
    ]


def test_station_history_loads_incrementally_and_is_idempotent(spark, tmp_path):
    tuesday = rows.MONDAY + timedelta(days=1)
    pulls = [
        rows.catalogue_pull(
            1,
            [{"id": "A", "name": "Old"}, {"id": "B", "name": "New", "locationX": "4"}],
        ),
        rows.catalogue_pull(2, [{"id": "A", "name": "Renamed"}], started_utc=tuesday),
        rows.catalogue_pull(
            3,
            [{"id": "A", "name": "Old"}, {"id": "B", "name": "New"}],
            started_utc=SUNDAY,
        ),
    ]
    stored = [rows.station(name="Old", first_seen_utc=SUNDAY)]
    for batch_id, batch in enumerate([pulls[:2], pulls, pulls]):
        source = rows.write_tables(
            tmp_path / str(batch_id), catalogue_pulls=batch, stations=stored
        )
        history_df = build_station_history(spark, source, tmp_path / "out")
    assert sorted(history_df.drop("standard_name", "latitude").collect()) == [
        ("A", 1, "Old", None, None, SUNDAY, tuesday, False),
        ("A", 2, "Renamed", None, 2, tuesday, tuesday, False),
        ("A", 3, "Old", None, 3, tuesday, None, True),
        ("B", 1, "New", 4, 1, rows.MONDAY, None, True),
    ]


@pytest.fixture
def timetable(tmp_path):
    return rows.write_tables(
        tmp_path / "in",
        stations=[rows.station()],
        departure_records=[rows.record(1)],
        scheduled_departures=[rows.planned(7, SUNDAY), rows.planned(8)],
        service_dates=[
            rows.service_date(),
            rows.service_date(SUNDAY.date(), exception_type=2),
        ],
        timetable_calls=[
            rows.call(1),
            rows.call(2, departure_secs=90_000),
            rows.call(3, gtfs_station_id="bus"),
            rows.call(4, gtfs_station_id="tt:8800002"),
        ],
    )


def test_timetable_reload_overwrites_its_dates_and_assigns_new_ids(
    spark, timetable, tmp_path
):
    load = partial(load_timetable_baseline, spark, timetable, tmp_path / "out")
    first, second = (
        sorted(load(feed_version=version).collect()) for version in ("first", "second")
    )
    assert [row.feed_version for row in second] == [None, "second", "second"]
    assert first[0] == second[0] and first[0].schedule_id == 7
    assert len({8, *(row.schedule_id for row in first + second)}) == 6

    tables = Warehouse(spark, tmp_path / "out").tables()
    assert tables["timetable_skips"].collect() == [(rows.MONDAY.date(), 4, 1, 1)]
    assert tables["scheduled_departures"].where("loaded_utc IS NULL").isEmpty()


def test_requested_date_without_service_is_cleared(spark, timetable):
    schedule_df = load_timetable_baseline(
        spark, timetable, dates=[f"{SUNDAY:%Y-%m-%d}"]
    )
    assert [row.schedule_id for row in schedule_df.collect()] == [8]


def test_dry_run_logs_counts_without_writing(spark, timetable, tmp_path, caplog):
    caplog.set_level(logging.INFO, "flapboard")
    assert (
        load_timetable_baseline(
            spark, timetable, tmp_path / "out", dry_run=True
        ).count()
        == 3
    )
    assert not (tmp_path / "out").exists()
    assert "'skipped_no_uic': 1" in caplog.text


def test_timetable_load_requires_a_hub_and_a_date(spark, empty, tmp_path):
    with pytest.raises(NothingToLoad, match="hub"):
        load_timetable_baseline(spark, empty)
    with pytest.raises(NothingToLoad, match="date"):
        load_timetable_baseline(
            spark, rows.write_tables(tmp_path, stations=[rows.station()])
        )


def test_interrupted_refresh_recovers_on_rerun(spark, tmp_path, monkeypatch):
    hub_id = "X.008800001"
    source = rows.write_tables(
        tmp_path / "in",
        catalogue_pulls=[rows.catalogue_pull(9, [{"id": hub_id, "name": "Listed"}])],
        board_polls=[
            rows.poll(
                1,
                rows.board(
                    [rows.entry()], stationinfo={"id": hub_id, "name": "Polled"}
                ),
            )
        ],
        service_dates=[rows.service_date()],
        timetable_calls=[rows.call(1)],
    )
    original_files = {path: path.read_bytes() for path in source.iterdir()}

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "load_timetable_baseline", raise_interrupt)
        refresh.refresh_warehouse(spark, source, tmp_path / "out")
    growth_df = refresh.refresh_warehouse(spark, source, tmp_path / "out")

    row_counts = dict(growth_df.select("table_name", "rows_after").collect())
    assert (row_counts.pop("vehicle_types"), row_counts.pop("ingestion_runs")) == (
        15,
        2,
    )
    assert list(row_counts.values()) == [1] * 5
    assert [row.rows_before for row in growth_df.collect()] == [0] * 7
    assert (
        Warehouse(spark, tmp_path / "out").tables()["stations"].first()["name"]
        == "Polled"
    )
    report_paths = (tmp_path / "out" / "_reports").glob("[!.]*")
    assert sorted(path.name.partition("-")[0] for path in report_paths) == [
        "health",
        "stats",
    ]
    assert {path: path.read_bytes() for path in source.iterdir()} == original_files
