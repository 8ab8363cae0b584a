"""Small test cases with expected results computed by hand, independently of the SQL statements."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from flapboard.jobs import dimensions
from flapboard.plans import (
    coverage,
    delays,
    hours,
    notices,
    operations,
    pages,
    planned,
    platforms,
    polling,
    quality,
    selection,
    services,
    stations,
    views,
)
from tests import rows
from tests.comparing import assert_same_rows

MONDAY = date(2027, 1, 4)
TUESDAY = date(2027, 1, 5)


def minutes_after_start(minutes):
    return rows.MONDAY + timedelta(minutes=minutes)


def local(hour, minute=0):
    return datetime(2027, 1, 4, hour, minute)


NETWORK = {
    "stations": [
        rows.station("A", name="Alpha"),
        rows.station("B", name="Beta", is_hub=False, country_code="NL"),
    ],
    "vehicles": [
        rows.vehicle("IC1"),
        rows.vehicle("X2", type_code="X", vehicle_number="2"),
    ],
    "vehicle_types": [rows.vehicle_type(), rows.vehicle_type("X", is_documented=False)],
    "departure_records": [
        rows.record(
            1, delay_seconds=600, platform_code="1", destination_station_id="B"
        ),
        rows.record(
            2,
            minutes_after_start(11),
            vehicle_id="X2",
            platform_code="1",
            destination_station_id="B",
        ),
        rows.record(
            3,
            minutes_after_start(540),
            delay_seconds=400,
            is_canceled=True,
            destination_station_id="B",
        ),
        rows.record(4, minutes_after_start(30), station_id="B", delay_seconds=120),
        rows.record(5, minutes_after_start(1440), delay_seconds=80, platform_code="1"),
        rows.record(6, minutes_after_start(1700), is_canceled=True),
    ],
    "scheduled_departures": [
        rows.planned(minute, minutes_after_start(minute)) for minute in (0, 5, 90)
    ],
}


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    return rows.write_tables(tmp_path_factory.mktemp("worked"), **NETWORK)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on only the given tables and collects the rows."""
    return lambda query, **tables: query(
        spark, rows.write_tables(tmp_path, **tables)
    ).collect()


def test_table_counts(spark, network):
    assert dict(operations.table_counts(spark, network).collect()) == {
        "stations": 2,
        "platforms": 0,
        "vehicles": 2,
        "vehicle_types": 2,
        "departure_records": 6,
        "ingestion_runs": 0,
    }


def test_calendar_keys_use_local_time(spark, network):
    keys_df = views.calendar_departures(spark, network).select(
        "record_id", "date_key", "hour_of_day"
    )
    assert {(3, MONDAY, 17), (6, TUESDAY, 12)} < set(keys_df.collect())


def test_hub_daily_trend_excludes_non_hub_stations(spark, network):
    assert sorted(stations.hub_daily_trend(spark, network).collect()) == [
        ("A", "Alpha", MONDAY, 3, 50, 300),
        ("A", "Alpha", TUESDAY, 2, 100, 80),
    ]


def test_vehicle_type_performance_includes_rare_types(spark, network):
    assert sorted(views.vehicle_type_performance(spark, network).collect()) == [
        ("IC", "IC", True, 5, 1, 800 / 3, Decimal("66.67"), 40),
        ("X", "X", False, 1, 1, 0, 100, 0),
    ]


def test_hourly_profile_weights_stations_equally(spark, network):
    hour_8_df = hours.network_hourly_profile(spark, network).where("hour_local = 8")
    mean_delay = pytest.approx((680 / 3 + 120) / 2)
    assert sorted(hour_8_df.collect()) == [
        (8, "all", 4, 2, Decimal("1.25"), mean_delay, Decimal("83.34"), 0),
        (8, "weekday", 4, 2, 2, mean_delay, Decimal("83.34"), 0),
    ]


def test_top_destinations_in_the_morning_and_all_day(spark, network):
    assert sorted(services.top_destinations(spark, network).collect()) == [
        ("all day", "Beta", "NL", 3, 1, 2, 300, 50, 1),
        ("morning", "Beta", "NL", 2, 1, 2, 300, 50, 0),
    ]


def test_station_coverage_includes_only_observed_hours(spark, network):
    assert sorted(coverage.coverage_summary(spark, network).collect()) == [
        (0, None, 3, 1, 1, Decimal("33.33")),
        (1, "Alpha", 2, 1, 1, 50),
    ]


def test_delay_causes_platform_conflict(spark, network):
    conflicts = platforms.platform_conflicts(spark, network).collect()
    assert conflicts == [("A", "1", 3, 1, 1, Decimal("33.33"))]


def test_selection_applies_to_all_three_report_pages(spark, network):
    assert_same_rows(
        selection.report_for_selection(spark, network).collect(),
        [
            ("platforms", "Alpha", "1", 2, 0.5, 340 / 60, 680 / 60, 0.5, 0.5, 0.85),
            ("platforms", "Alpha", "unknown", 2, 0.5, None, None, None, None, None),
            ("hubs", "Alpha", "all", 4, 0.75, 680 / 180, 680 / 60, 2 / 3, 1 / 3, 0.85),
            ("live", "Alpha", "3", 1, 1.0, None, None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("choice", "record_ids"),
    [
        ({"cancelled": True}, [6, 3]),
        ({"late": True}, [3, 1]),
        ({"cancelled": True, "late": True}, [3]),
        ({"stations": ["Beta"]}, [4]),
        ({"hubs_only": True, "limit": 4}, [6, 5, 3, 2]),
    ],
)
def test_live_departures_combines_filters(spark, network, choice, record_ids):
    departures = selection.live_departures(spark, network, **choice).collect()
    assert [row.record_id for row in departures] == record_ids


def test_page_slicers(spark, network):
    (platform,) = pages.platform_congestion(spark, network, classes=["X"]).collect()
    assert platform == ("Alpha", "1", 1, 1, 1, 0, 0, 1)
    slices = pages.hub_comparison_slices(
        spark, network, names=["Beta", "Gamma"]
    ).collect()
    assert [(row.station_name, row.share_of_delay) for row in slices] == [
        ("Beta", 0.15)
    ] * 4


def test_integrity_audit_counts_violations_per_rule(result):
    audit = result(
        quality.audit_warehouse_integrity,
        stations=[rows.station()],
        vehicles=[rows.vehicle(), rows.vehicle("Z", type_code="Z")],
        vehicle_types=[rows.vehicle_type()],
        platforms=[rows.platform("A", "11"), rows.platform("gone", "1")],
        ingestion_runs=[rows.ingestion_run(1)],
        scheduled_departures=[rows.planned(1)],
        departure_records=[
            rows.record(1, platform_code="11"),
            rows.record(
                2, delay_seconds=-3601, observation_count=0, last_seen_run_id=9
            ),
            rows.record(
                3, destination_station_id="IC1", last_seen_utc=minutes_after_start(-1)
            ),
            rows.record(4, station_id="A1", platform_code="1", vehicle_id="A"),
        ],
    )
    assert {row.rule: (row.violations, row.rows_checked) for row in audit} == {
        "duplicate_key": (2, 4),
        **dict.fromkeys(
            ["delay_range", "observation_count", "seen_order", "last_run"], (1, 4)
        ),
        **dict.fromkeys(["station", "destination", "vehicle", "platform"], (1, 4)),
        **dict.fromkeys(["vehicle_type", "platform_station"], (1, 2)),
        "first_run": (0, 4),
        "schedule_station": (0, 1),
    }


def test_run_log_is_reconciled_with_first_seen_counts(result):
    inserts_by_run = {1: 1, 2: 3, 3: 0}
    discrepancies = result(
        quality.reconcile_run_log,
        ingestion_runs=[
            rows.ingestion_run(run_id, rows_inserted=n)
            for run_id, n in inserts_by_run.items()
        ],
        departure_records=[
            rows.record(run_id, first_seen_run_id=run_id) for run_id in (1, 2, 3, 4)
        ],
    )
    assert sorted(discrepancies) == [
        (2, "success", 3, 1, -2, "rows missing"),
        (3, "success", 0, 1, 1, "rows unaccounted"),
        (4, None, None, 1, 1, "not logged"),
    ]


def test_dimension_upserts_preserve_known_values_and_hub_flag(result):
    earlier = {
        "vehicleinfo": {"type": "s41"},
        "stationinfo": {"id": "A", "locationX": "4.5"},
    }
    later = {"vehicleinfo": {"number": "7"}, "stationinfo": {"id": "A", "name": "Alfa"}}
    tables = {
        "board_polls": [
            rows.poll(
                2, rows.board([rows.entry(**later, platform="?")], "X.008400001")
            ),
            rows.poll(1, rows.board([rows.entry(**earlier)], "X.008400001")),
        ],
        "stations": [rows.station()],
        "vehicles": [rows.vehicle()],
    }
    hub, polled_station = sorted(result(dimensions.upsert_stations, **tables))
    assert hub == (
        "A",
        "00000000A",
        "XX",
        "Alfa",
        None,
        None,
        4.5,
        None,
        True,
        minutes_after_start(0),
        minutes_after_start(2),
    )
    assert (
        polled_station.country_code,
        polled_station.is_hub,
        polled_station.first_seen_utc,
    ) == ("NL", True, minutes_after_start(1))
    assert result(dimensions.upsert_vehicles, **tables) == [
        (
            "IC1",
            "IC1",
            "7",
            "s41",
            "TRN",
            "41",
            None,
            minutes_after_start(0),
            minutes_after_start(2),
        )
    ]
    assert result(dimensions.upsert_platforms, **tables) == [
        ("X.008400001", "1", minutes_after_start(1), minutes_after_start(1))
    ]


def test_service_alerts_are_deduplicated_with_departure_counts(result):
    works_alert = {"alert": {"header": "Works"}}
    entries = [
        rows.entry(alerts=works_alert),
        rows.entry("IC2", alerts=works_alert),
        rows.entry("IC3"),
    ]
    polls = [rows.poll(1, rows.board(entries[:1])), rows.poll(31, rows.board(entries))]
    (alert,) = result(notices.service_alerts, board_polls=polls)
    assert alert == (
        "A",
        "Works",
        None,
        2,
        2,
        minutes_after_start(1),
        minutes_after_start(31),
    )


def test_disruption_notice_lead_time(result):
    scheduled_time = minutes_after_start(60)
    staged = [
        rows.sighting(10, scheduled_time),
        rows.sighting(20, scheduled_time, is_canceled=True),
        rows.sighting(30, scheduled_time),
        rows.sighting(50, scheduled_time, vehicle_id="IC2", is_canceled=True),
    ]
    (notice,) = result(notices.disruption_notice, staged_departures=staged)
    assert notice == ("A", "cancellation", 2, 25, 0, 1)


def test_outage_ends_at_next_success_even_within_same_minute(result):
    statuses = {0: "failed", 0.25: "success", 0.5: "failed"}
    statuses |= {61: "failed", 200: "success", 201: "failed"}
    runs = [
        rows.ingestion_run(
            run_id, started_utc=minutes_after_start(minute), status=status
        )
        for run_id, (minute, status) in enumerate(statuses.items())
    ]
    assert sorted(result(operations.polling_outages, ingestion_runs=runs)) == [
        (
            "A",
            minutes_after_start(0),
            minutes_after_start(0),
            1,
            minutes_after_start(0.25),
        ),
        (
            "A",
            minutes_after_start(0.5),
            minutes_after_start(61),
            2,
            minutes_after_start(200),
        ),
        ("A", minutes_after_start(201), minutes_after_start(201), 1, None),
    ]


def test_planned_traffic_counts_departures_and_calls_separately(result):
    ranked = result(
        planned.rank_planned_traffic,
        service_dates=[
            *(rows.service_date(MONDAY + timedelta(days)) for days in (0, 1, 2, 2)),
            rows.service_date(service_id="once"),
        ],
        timetable_calls=[
            rows.call(1, trip_headsign="Overruled"),
            rows.call(2, trip_headsign="Coast", platform_code="1"),
            rows.call(
                3, service_id="once", departure_secs=25 * 3600, trip_headsign="Depot"
            ),
            rows.call(
                4, service_id="once", departure_secs=25 * 3600 + 60, platform_code=""
            ),
        ],
    )
    assert sorted(ranked) == [
        ("hour", "network", "01", 2, 2, 2, 1),
        ("hour", "network", "08", 3, 1, 1, 2),
        ("morning destination", "network", "Coast", 3, 1, 1, 1),
        ("morning destination", "network", "Depot", 1, 1, 2, 1),
        ("platform", "tt:8800001", "1", 3, 1, 1, 2),
        ("platform", "tt:8800001", "unknown", 2, 2, 2, 1),
    ]


def test_expected_poll_slots_span_first_to_last_run_and_gaps_cross_midday(result):
    # Local run times: 09:10, 09:20, 09:25, 09:31, 12:00, 16:15. Expected slots: 09:00 to 16:15.
    statuses = {70: "failed", 80: "failed", 85: "success", 91: "running"}
    statuses |= {240: "success", 495: "success"}
    runs = [
        rows.ingestion_run(
            minute, started_utc=minutes_after_start(minute), status=status
        )
        for minute, status in statuses.items()
    ]
    runs.append(
        rows.ingestion_run(
            1, started_utc=minutes_after_start(110), trigger_source="http"
        )
    )
    hubs = [rows.station("A"), rows.station("idle")]
    assert sorted(
        result(polling.poll_schedule_adherence, ingestion_runs=runs, stations=hubs)
    ) == [
        ("A", MONDAY, 6, 2, 2, 2, 3),
        ("idle", MONDAY, 6, 0, 0, 6, 6),
    ]


def test_announced_delays_are_compared_with_confirmed_delay(result):
    scheduled_time = minutes_after_start(30)
    staged = [
        rows.sighting(1, scheduled_time),
        rows.sighting(15, scheduled_time, delay_seconds=500),
        rows.sighting(20, scheduled_time, is_canceled=True),
        rows.sighting(
            30,
            scheduled_time,
            delay_seconds=360,
            seen_utc=scheduled_time + timedelta(seconds=1),
        ),
        rows.sighting(40, scheduled_time, delay_seconds=400, has_left=True),
        *(
            rows.sighting(run_id, scheduled_time, vehicle_id="unconfirmed")
            for run_id in (1, 2)
        ),
    ]
    assert sorted(
        result(delays.announced_delay_accuracy, staged_departures=staged * 2)
    ) == [
        ("A", -15, 1, 1, -40, 40, 0, 0),
        ("A", 15, 2, 1, -150, 250, 0.5, 0),
    ]
