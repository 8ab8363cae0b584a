"""Platform, hub and live reports filtered by station, service class, time and disruption."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from flapboard.functions.frames import optional_isin, scalar_aggregate
from flapboard.operators.derived import EVENING_PEAK, MORNING_PEAK
from flapboard.operators.lookups import with_destination
from flapboard.operators.measures import measure_columns
from flapboard.operators.tallies import ALL, COUNTERS, aggregate_departures
from flapboard.plans.departures import (
    LIVE_COLUMNS,
    SELECTION_FILTERS,
    sort_latest_first,
    reportable_departures,
)
from flapboard.sources.tables import Source, Tables, open_tables


def selection_report(
    spark: SparkSession,
    source: Source,
    *,
    stations: list[str] | None = None,
    classes: list[str] | None = None,
    day_types: list[str] | None = None,
    peak_windows: list[str] | None = None,
    cancelled: bool = False,
    late: bool = False,
    limit: int = 200,
    hubs_only: bool = False,
    documented_only: bool = False,
) -> DataFrame:
    """Return filtered metrics for the platform, hub and live pages. Unset filters match all rows.

    ``stations`` and ``hubs_only`` apply to all three pages. ``classes`` and ``documented_only``
    filter the platform page, ``day_types`` and ``peak_windows`` the hub page, and ``cancelled``,
    ``late`` and ``limit`` the live list. Stations and classes are matched by name, so those that
    share a name are combined. The share of delay is always relative to the whole network.
    """
    tables = open_tables(spark, source)
    departures = _select_departures(tables, stations, hubs_only)
    class_departures = departures.where(optional_isin("vehicle_type", classes))
    if documented_only:
        documented_types = (
            tables["vehicle_types"]
            .where("is_documented")
            .selectExpr("label AS vehicle_type")
        )
        class_departures = class_departures.join(
            documented_types, "vehicle_type", "left_semi"
        )
    time_filter = optional_isin("day_type", day_types) & optional_isin(
        "peak_window", peak_windows
    )
    pages = {
        "platforms": (class_departures, col("platform_label")),
        "hubs": (departures.where(time_filter), lit(ALL)),
        "live": (
            _build_live_list(departures, cancelled, late, limit),
            col("record_id").cast("string"),
        ),
    }
    page_aggregates = (
        aggregate_departures(
            df,
            lit(page).alias("page"),
            "station_name",
            item.alias("item"),
            international="count_if(is_international)",
        )
        for page, (df, item) in pages.items()
    )
    network_delay_sum = scalar_aggregate(
        reportable_departures(tables), COUNTERS["running_delay_sum"]
    )
    combined = reduce(DataFrame.union, page_aggregates).withColumn(
        "network_delay_sum", network_delay_sum
    )
    return combined.select(
        "page",
        "station_name",
        "item",
        "departures",
        expr("international / departures AS international_share"),
        *measure_columns("mean_delay_min", "delay_minutes", "on_time_2min"),
        *measure_columns("reliability_score", "share_of_delay"),
    )


def report_for_selection(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report for hubs, documented classes, weekday peaks and late cancelled trains."""
    return selection_report(
        spark,
        source,
        hubs_only=True,
        documented_only=True,
        day_types=["weekday"],
        peak_windows=[MORNING_PEAK, EVENING_PEAK],
        cancelled=True,
        late=True,
    )


def live_departures(
    spark: SparkSession,
    source: Source,
    *,
    stations: list[str] | None = None,
    cancelled: bool = False,
    late: bool = False,
    limit: int = 200,
    hubs_only: bool = False,
) -> DataFrame:
    """Return details of the latest matching departures. ``cancelled`` and ``late`` are ANDed."""
    departures = _select_departures(open_tables(spark, source), stations, hubs_only)
    return _build_live_list(departures, cancelled, late, limit).select(*LIVE_COLUMNS)


def _select_departures(
    tables: Tables, stations: list[str] | None, hubs_only: bool
) -> DataFrame:
    departures = with_destination(
        reportable_departures(tables, stations), tables["stations"]
    )
    hub_names = tables["stations"].where("is_hub").selectExpr("name AS station_name")
    return (
        departures.join(hub_names, "station_name", "left_semi")
        if hubs_only
        else departures
    )


def _build_live_list(
    departures: DataFrame, cancelled: bool, late: bool, limit: int
) -> DataFrame:
    for name, is_enabled in {"cancelled": cancelled, "late": late}.items():
        if is_enabled:
            departures = departures.where(SELECTION_FILTERS[name])
    return sort_latest_first(departures).limit(limit)
