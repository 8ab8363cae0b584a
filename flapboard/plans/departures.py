"""Row-level departure reports and network-wide KPIs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from flapboard.functions.ratios import rounded_ratio
from flapboard.operators.derived import DERIVED_COLUMNS, ON_TIME_S, with_derived_columns
from flapboard.operators.lookups import with_destination, with_station, with_vehicle
from flapboard.operators.tallies import DISTINCT_DAYS, pct_on_time, aggregate_departures
from flapboard.sources.narrowing import filter_by_stations
from flapboard.sources.tables import Source, Tables, open_tables

SELECTION_FILTERS = {
    "all": "true",
    "cancelled": "is_canceled",
    "late": f"delay_seconds >= {ON_TIME_S}",
}

LIVE_COLUMNS = (
    "record_id",
    "scheduled_departure_local",
    "station_name",
    "destination_name",
    "platform_label",
    "vehicle_name",
    "vehicle_type",
    "delay_minutes",
    "delay_bucket",
    "is_canceled",
    "platform_is_normal",
    "occupancy",
    "observation_count",
    "delay_growth_s",
    "last_seen_utc",
)


def all_departures(tables: Tables) -> DataFrame:
    """Return all stored departures with the derived columns."""
    return with_derived_columns(tables["departure_records"])


def classified_departures(tables: Tables) -> DataFrame:
    """Return departures with a known vehicle and vehicle type, joined to the vehicle attributes."""
    return with_vehicle(
        all_departures(tables), tables["vehicles"], tables["vehicle_types"]
    )


def reportable_departures(
    tables: Tables, stations: str | list[str] | None = None
) -> DataFrame:
    """Return classified departures at known stations, optionally filtered by station ID or name."""
    return with_station(
        classified_departures(filter_by_stations(tables, stations)), tables["stations"]
    )


def aggregate_reportable_departures(
    tables: Tables, *keys: str, stations: str | list[str] | None = None
) -> DataFrame:
    """Aggregate reportable departures by station, vehicle and ``keys``, then join the dimensions.

    The same trains run day after day, so aggregating first makes the join input scale with the
    size of the timetable rather than the length of the history.
    """
    departures = all_departures(filter_by_stations(tables, stations))
    base_agg = aggregate_departures(departures, "station_id", "vehicle_id", *keys)
    classified = with_vehicle(base_agg, tables["vehicles"], tables["vehicle_types"])
    return with_station(classified, tables["stations"])


def sort_latest_first(departures: DataFrame) -> DataFrame:
    """Sort ``departures`` in live list order, with the latest scheduled time first."""
    return departures.orderBy(desc("scheduled_departure_local"), desc("record_id"))


def departures_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Return reportable departures denormalised with station, vehicle and derived columns."""
    tables = open_tables(spark, source)
    return with_destination(
        reportable_departures(tables), tables["stations"]
    ).selectExpr(
        "record_id",
        "station_id",
        "station_name",
        "station_standard_name",
        "station_country",
        "station_latitude",
        "station_longitude",
        "station_is_hub",
        "destination_station_id",
        "destination_name",
        "destination_country",
        "is_international",
        "platform_code",
        "platform_label",
        "platform_is_normal",
        "vehicle_id",
        "vehicle_name",
        "vehicle_number",
        "vehicle_type_code",
        "vehicle_type",
        "service_line",
        "scheduled_departure_utc",
        "scheduled_departure_local",
        "delay_seconds",
        *DERIVED_COLUMNS,
        "is_canceled",
        "has_left",
        "is_extra",
        "occupancy",
        "first_seen_utc",
        "last_seen_utc",
        "observation_count",
        "delay_first_seen_s",
        "first_seen_run_id",
        "last_seen_run_id",
    )


def network_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of network-wide KPIs."""
    return aggregate_departures(
        reportable_departures(open_tables(spark, source)),
        stations_covered="count(DISTINCT station_id)",
        distinct_vehicles="count(DISTINCT vehicle_id)",
        days_covered=DISTINCT_DAYS,
        earliest_local="min(scheduled_departure_local)",
        latest_local="max(scheduled_departure_local)",
    ).select(
        "departures",
        "stations_covered",
        "distinct_vehicles",
        "days_covered",
        rounded_ratio("running_delay_sum", "trains_measured", scale=1).alias(
            "avg_delay_seconds"
        ),
        pct_on_time(6),
        pct_on_time(2),
        "cancellations",
        "platform_changes",
        "earliest_local",
        "latest_local",
    )


def latest_departures(
    spark: SparkSession, source: Source, *, station: str | None = None, limit: int = 200
) -> DataFrame:
    """Return the latest departures for each of ``SELECTION_FILTERS``, optionally at one station."""
    tables = open_tables(spark, source)
    departures = reportable_departures(tables, station)
    selection_dfs = (
        sort_latest_first(departures.where(condition))
        .limit(limit)
        .withColumn("selection", lit(name))
        for name, condition in SELECTION_FILTERS.items()
    )
    combined = with_destination(
        reduce(DataFrame.union, selection_dfs), tables["stations"]
    )
    return combined.select("selection", *LIVE_COLUMNS)
