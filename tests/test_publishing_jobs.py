"""Tests for the jobs that publish snapshots, report pages, status reports and summary tables."""

import json
from datetime import timedelta

import duckdb
import pytest

from flapboard.jobs import snapshot
from flapboard.jobs.backlog import merge_staged_departures
from flapboard.jobs.daily import refresh_daily_punctuality
from flapboard.jobs.pages import refresh_report_pages
from flapboard.jobs.status import health_snapshot, stats_snapshot
from flapboard.jobs.summaries import ENRICHED_DEPARTURES, departure_derived_columns
from flapboard.sources.schemas import DATES, HOURS
from flapboard.sources.warehouse import Warehouse, open_warehouse
from tests import rows
from tests.comparing import assert_matches_statement

TUESDAY = rows.MONDAY + timedelta(days=1)


@pytest.fixture(scope="module")
def tidy(tmp_path_factory):
    return rows.write_tables(
        tmp_path_factory.mktemp("tidy"),
        stations=[rows.station()],
        vehicles=[rows.vehicle()],
        vehicle_types=[rows.vehicle_type()],
        departure_records=[rows.record(1, delay_seconds=600), rows.record(2, TUESDAY)],
        ingestion_runs=[rows.ingestion_run(1)],
        staged_departures=[rows.sighting(2, delay_seconds=60)],
    )


def test_snapshot_publishes_complete_star_schema_as_plain_parquet(spark, odd, tmp_path):
    departures_df = snapshot.publish_bi_snapshot(spark, odd, tmp_path)
    published = {
        path.name: spark.read.parquet(str(path)) for path in tmp_path.glob("[!_.]*")
    }
    for table in (
        snapshot.DEPARTURES,
        DATES,
        HOURS,
        snapshot.FRESHNESS,
        snapshot.DATA_QUALITY,
    ):
        assert dict(published[table.name].dtypes) == table.types
    assert departures_df.join(published["dates"], "date_key", "anti").isEmpty()
    assert departures_df.join(published["hours"], "hour_of_day", "anti").isEmpty()
    assert_matches_statement(published["freshness"], odd, "ingestion_health")


def test_external_reader_sees_only_latest_snapshot(spark, odd, tidy, tmp_path):
    for source in (odd, tidy):
        snapshot.publish_bi_snapshot(spark, source, tmp_path)
    result = duckdb.sql(
        f"SELECT record_id, station_name FROM '{tmp_path}/departures/**/*.parquet'"
    )
    assert sorted(result.fetchall()) == [(1, "A"), (2, "A")]


def test_failed_publish_preserves_previous_snapshot(
    spark, odd, tidy, tmp_path, monkeypatch
):
    snapshot.publish_bi_snapshot(spark, tidy, tmp_path)
    monkeypatch.setattr(snapshot, "hour_dimension", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        snapshot.publish_bi_snapshot(spark, odd, tmp_path)
    assert spark.read.parquet(str(tmp_path / "departures")).count() == 2


def test_snapshot_schema_change_requires_recreate(spark, tidy, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "leftover"))
    with pytest.raises(snapshot.SnapshotSchemaChanged):
        snapshot.publish_bi_snapshot(spark, tidy, tmp_path)
    snapshot.publish_bi_snapshot(spark, tidy, tmp_path, recreate=True)
    assert len(list(tmp_path.glob("[!_.]*"))) == 5
    assert len(list(tmp_path.glob("_replaced/*/leftover"))) == 1


def test_snapshot_verification_detects_duplicate_rows(spark, tidy, tmp_path):
    departures_df = snapshot.publish_bi_snapshot(spark, tidy, tmp_path)
    assert all(
        row.agrees
        for row in snapshot.verify_bi_snapshot(spark, tidy, tmp_path).collect()
    )
    departures_df.write.mode("append").parquet(str(tmp_path / "departures"))
    checks = snapshot.verify_bi_snapshot(spark, tidy, tmp_path).collect()
    assert {row.measure for row in checks if not row.agrees} == {
        "departures",
        "delay_minutes",
    }


def test_page_refresh_overwrites_tables_with_current_reports(
    spark, odd, tidy, tmp_path
):
    refresh_report_pages(spark, tidy, tmp_path)
    refresh_report_pages(spark, odd, tmp_path)
    published = {
        path.name: spark.read.parquet(str(path)) for path in tmp_path.glob("[!_.]*")
    }
    statement_by_page = {
        "scorecard": "measure_scorecard",
        "rush_hour": "rush_hour_matrix",
        "train_class": "train_class_delay_share",
        "platforms": "platform_congestion",
        "hubs": "hub_comparison_slices",
        "delay_evolution": "delay_evolution_by_bucket",
        "destinations": "destination_performance",
        "quality": "data_quality_summary",
        "freshness": "ingestion_health",
    }
    assert published.keys() == {*statement_by_page, "delay_readings"}
    for page, statement_name in statement_by_page.items():
        assert_matches_statement(published[page], odd, statement_name)


@pytest.mark.parametrize(
    "publish", [refresh_report_pages, snapshot.publish_bi_snapshot]
)
def test_publishing_to_warehouse_directory_is_rejected(spark, tidy, tmp_path, publish):
    warehouse = open_warehouse(spark, tidy, tmp_path)
    with pytest.raises(ValueError, match="of its own"):
        publish(spark, warehouse.folder, warehouse.folder)


@pytest.mark.parametrize(("seconds", "stale"), [(3659, []), (3660, ["A"])])
def test_health_degrades_after_an_hour_without_ingestion(
    spark, tidy, tmp_path, seconds, stale
):
    now = rows.MONDAY + timedelta(seconds=seconds)
    summary = health_snapshot(spark, tidy, tmp_path, now=now).first()
    assert (summary.status, summary.stale_stations) == (
        "degraded" if stale else "ok",
        stale,
    )

    report = {}
    for path in tmp_path.glob("health-*/*.json"):
        for line in path.read_text().splitlines():
            report.update(json.loads(line))
    assert report["summary"]["departure_records_rows"] == 2
    assert report["station"]["is_stale"] is bool(stale)


def test_stats_report_contains_all_four_sections(spark, odd, tmp_path):
    result_df = stats_snapshot(spark, odd, tmp_path)
    assert_matches_statement(result_df, odd, "busiest_stations")
    (path,) = tmp_path.glob("stats-*.json")
    report = json.loads(path.read_text())
    assert len(report["table_counts"]) == 6
    assert (
        report["data_quality"]["row_count"]
        == report["table_counts"]["departure_records"]
    )
    assert len(report["recent_runs"]) == 10
    assert len(report["punctuality_by_station"]) == result_df.count()


def test_enriched_departures_are_partitioned_by_local_date(spark, tidy, tmp_path):
    departure_derived_columns(spark, tidy, tmp_path)
    partition_path = tmp_path / ENRICHED_DEPARTURES / "departure_date_local=2027-01-05"
    assert [
        row.record_id for row in spark.read.parquet(str(partition_path)).collect()
    ] == [2]


def daily_delays(daily_df):
    return [
        (row.total_delay_seconds, row.refreshed) for row in sorted(daily_df.collect())
    ]


def test_daily_refresh_updates_only_partitions_affected_by_merge(spark, tidy, tmp_path):
    first_run_df = refresh_daily_punctuality(spark, tidy, tmp_path)
    assert daily_delays(first_run_df) == [(60, True), (0, False)]
    loads = Warehouse(spark, tmp_path).tables().layouts["daily_punctuality"].loads
    assert loads["2027-01-05"] < loads["2027-01-04"]
    rerun_df = refresh_daily_punctuality(spark, tidy, tmp_path)
    assert daily_delays(rerun_df) == [(60, False), (0, False)]


def test_daily_refresh_picks_up_changes_from_other_jobs(spark, tidy, tmp_path):
    refresh_daily_punctuality(spark, tidy, tmp_path / "out")
    new_sightings = [rows.sighting(3, TUESDAY, delay_seconds=120)]
    other_source = rows.write_tables(tmp_path / "in", staged_departures=new_sightings)
    merge_staged_departures(spark, other_source, tmp_path / "out")
    daily_df = refresh_daily_punctuality(spark, tidy, tmp_path / "out")
    assert daily_delays(daily_df) == [(60, False), (120, False)]


def test_daily_catch_up_crosses_local_midnight_and_skips_unaffected_days(
    spark, tidy, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "out")
    refresh_daily_punctuality(spark, tidy, warehouse.folder)
    loads_before = warehouse.tables().layouts["daily_punctuality"].loads
    friday_night_sighting = rows.sighting(
        3, rows.MONDAY.replace(day=8, hour=23), delay_seconds=30
    )
    other_source = rows.write_tables(
        tmp_path / "in", staged_departures=[friday_night_sighting]
    )
    merge_staged_departures(spark, other_source, warehouse.folder)

    saturday_row = max(
        refresh_daily_punctuality(spark, tidy, warehouse.folder).collect()
    )
    assert (
        saturday_row.departure_date_local.day,
        saturday_row.total_delay_seconds,
    ) == (9, 30)
    assert (
        loads_before.items()
        <= warehouse.tables().layouts["daily_punctuality"].loads.items()
    )
