"""Check the physical plan properties that the reports need in order to scale."""

import re

import pytest

from flapboard.jobs.backlog import merge_staged_departures
from flapboard.jobs.timetable import load_timetable_baseline
from flapboard.plans import (
    coverage,
    departures,
    hours,
    pages,
    planned,
    platforms,
    quality,
)
from flapboard.session import unless_set
from flapboard.sources.tables import open_tables
from flapboard.streaming.merge import split_into_batches_by_run

_PLAN_INSPECTION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def plan_of(spark, monkeypatch):
    """Yield a function that returns the physical plans of the given DataFrames.

    The output includes the plans of intermediate checkpoints and writes, which still execute.
    Automatic broadcast joins are disabled.
    """
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def capture_plan(df):
        execution = df._jdf.queryExecution()
        plans.append(spark._jvm.PythonSQLUtils.explainString(execution, "formatted"))
        return df

    def explain(*dfs):
        for df in dfs:
            capture_plan(df)
        return "".join(plans)

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(capture_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(capture_plan(df)))
    )
    with unless_set(spark, _PLAN_INSPECTION_SETTINGS):
        yield explain


def pushed_filters(plan, table_name):
    """Return the pushed-down filters for each scan of a plain Parquet table."""
    scans = [node for node in plan.split("\n\n") if f"/{table_name}.parquet]" in node]
    return ["".join(re.findall("PushedFilters: (.*)", scan)) for scan in scans]


def shuffles_with_column(plan, column):
    """Return the Exchange nodes that include the given column."""
    shuffles = [
        node for node in plan.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", node)
    ]
    return [node for node in shuffles if f"{column}#" in node]


@pytest.mark.parametrize(
    "report",
    [
        coverage.schedule_vs_observed,
        coverage.schedule_coverage_kpis,
        departures.latest_departures,
        hours.station_hourly_pressure,
        platforms.platform_pressure,
    ],
)
def test_station_name_is_pushed_down_as_id_to_all_departure_scans(
    spark, odd, plan_of, report
):
    plan = plan_of(report(spark, odd, station="Zèle"))
    scan_filters = pushed_filters(plan, "departure_records") + pushed_filters(
        plan, "scheduled_departures"
    )
    assert scan_filters and all(
        "EqualTo(station_id,all)" in filters for filters in scan_filters
    )


def test_audit_scans_departures_twice(spark, sample, plan_of):
    plan = plan_of(quality.audit_warehouse_integrity(spark, sample))
    assert len(pushed_filters(plan, "departure_records")) == 2


def test_merge_scans_affected_days_once_and_backlog_three_times(spark, sample, plan_of):
    merge_staged_departures(spark, sample)
    plan = plan_of()
    (record_filters,) = pushed_filters(plan, "departure_records")
    assert "GreaterThanOrEqual(scheduled_departure_utc" in record_filters
    assert "LessThan(scheduled_departure_utc" in record_filters
    assert len(pushed_filters(plan, "staged_departures")) == 3


def test_unused_columns_are_pruned(spark, sample, plan_of):
    (schema,) = re.findall(
        "ReadSchema: (.*)", plan_of(hours.busiest_hours(spark, sample))
    )
    assert re.findall(r"(\w+):", schema) == [
        "scheduled_departure_local",
        "delay_seconds",
        "is_canceled",
    ]


def test_departures_are_partially_aggregated_before_shuffle(spark, sample, plan_of):
    plan_tree = plan_of(platforms.platform_hour_grid(spark, sample)).partition("\n\n")[
        0
    ]
    assert re.findall("Exchange|Aggregate", plan_tree) == [
        "Aggregate",
        "Exchange",
        "Aggregate",
    ]
    assert "SortAggregate" not in plan_tree


@pytest.mark.parametrize(
    "report",
    [
        pages.train_class_delay_share,
        pages.platform_congestion,
        pages.hub_comparison_slices,
        pages.destination_performance,
    ],
)
def test_page_aggregates_departures_before_dimension_joins(
    spark, sample, plan_of, report
):
    nodes = plan_of(report(spark, sample)).partition("/departure_records.parquet]")[2]
    assert re.findall(r"\(\d+\) (Exchange|\w+Aggregate|\w+Join)", nodes)[:3] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_top_n_query_avoids_global_sort(spark, sample, plan_of):
    plan = plan_of(coverage.silent_cancellation_candidates(spark, sample))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_splitting_into_batches_does_not_shuffle_sightings(spark, sample, plan_of):
    plan = plan_of(
        *split_into_batches_by_run(open_tables(spark, sample)["staged_departures"], 3)
    )
    assert shuffles_with_column(plan, "run_id") and not shuffles_with_column(
        plan, "vehicle_id"
    )


def test_expanded_timetable_is_shuffled_once(spark, sample, plan_of):
    load_timetable_baseline(spark, sample)
    assert len(shuffles_with_column(plan_of(), "scheduled_departure_local")) == 1


def test_planned_traffic_ranking_does_not_expand_calls_by_date(spark, sample, plan_of):
    nodes = plan_of(planned.rank_planned_traffic(spark, sample)).split("\n\n")
    assert not [
        node for node in nodes if "call_id#" in node and "service_date#" in node
    ]
