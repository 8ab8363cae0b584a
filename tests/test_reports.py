"""Test report parameters and check report output against hand-calculated values."""

from datetime import timedelta
from decimal import Decimal

import pytest

from flapboard.plans import (
    coverage,
    departures,
    pages,
    propagation,
    stations,
)
from tests import rows


def minutes_after_start(minutes):
    return rows.MONDAY + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    return rows.write_tables(
        tmp_path_factory.mktemp("network"),
        stations=[rows.station("A", name="Alpha"), rows.station("B", name="Beta")],
        vehicles=[rows.vehicle("IC1"), rows.vehicle("IC2", vehicle_number="2")],
        vehicle_types=[rows.vehicle_type()],
        departure_records=[
            rows.record(1, delay_seconds=600, platform_code="1", observation_count=2),
            rows.record(2, vehicle_id="IC2", delay_seconds=3000, is_canceled=True),
            rows.record(
                3,
                minutes_after_start(10),
                vehicle_id="IC2",
                delay_seconds=120,
                platform_code="1",
            ),
            rows.record(
                4,
                minutes_after_start(30),
                station_id="B",
                delay_seconds=240,
                observation_count=2,
            ),
            rows.record(5, minutes_after_start(1440)),
        ],
        scheduled_departures=[
            rows.planned(1, train_number="2"),
            rows.planned(2, train_number="9", planned_platform="4"),
            rows.planned(3, minutes_after_start(20)),
            rows.planned(4, minutes_after_start(300)),
            rows.planned(5, minutes_after_start(5), station_id="B"),
        ],
        ingestion_runs=[rows.ingestion_run(run_id) for run_id in range(250)],
        timetable_calls=[rows.call(1)],
        service_dates=[rows.service_date()],
    )


def test_cancelled_train_counts_as_departure_but_not_as_late(spark, network):
    monday_row = min(stations.station_daily_punctuality(spark, network).collect())
    assert (monday_row.departures_observed, monday_row.trains_measured) == (3, 2)
    assert (monday_row.avg_delay_seconds, monday_row.max_delay_seconds) == (360, 600)
    assert (monday_row.pct_on_time_6min, monday_row.pct_cancelled) == (
        50,
        Decimal("33.33"),
    )


def test_train_number_disambiguates_departures_in_the_same_minute(spark, network):
    matches = sorted(
        coverage.schedule_vs_observed(spark, network, station="Alpha").collect()
    )
    assert [
        (row.record_id, row.match_quality, row.hour_was_sampled) for row in matches
    ] == [
        (2, "time + train number", True),
        (1, "time only", True),
        (None, "not observed", True),
        (None, "not observed", False),
    ]


def test_delay_propagates_through_trains_and_platforms_within_time_windows(
    spark, network
):
    def get_links(**time_windows):
        result = propagation.delay_propagation_roots(
            spark, network, **time_windows
        ).collect()
        return [
            (row.link, row.root_record_id, row.affected_departures)
            for row in sorted(result)
        ]

    assert get_links() == [("root", 1, 3), ("platform", 1, 3), ("train", 1, 3)]
    narrow_window_links = get_links(train_minutes=29, platform_minutes=10)
    assert narrow_window_links == [("root", 1, 2), ("platform", 1, 2), ("root", 4, 1)]


def test_custom_measures_support_grouping_and_compute_shares_of_unfiltered_total(
    spark, network
):
    measures_df = pages.custom_measures(
        spark, network, by=["vehicle_id"], where="station_id = 'A'"
    )
    ic1_row, ic2_row = sorted(measures_df.collect())
    assert len(measures_df.columns) == 1 + 16
    assert (ic1_row.days_observed, ic1_row.share_of_delay) == (2, 600 / 960)
    assert (ic2_row.reliability_score, ic2_row.cancelled_share) == (0, 0.5)


def test_scorecard_matches_ungrouped_custom_measures(spark, odd):
    network_row = pages.measure_scorecard(spark, odd).where("scope = 'network'").first()
    assert network_row[2:] == tuple(pages.custom_measures(spark, odd).first())


def test_unknown_measure_raises_value_error(spark, network):
    with pytest.raises(ValueError, match="speed"):
        pages.custom_measures(spark, network, names=["speed"])
