"""Register the main reports as temporary views for ``spark.sql`` and SQL clients."""

import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flapboard.concurrency import run_concurrently
from flapboard.plans import (
    coverage,
    delays,
    hours,
    operations,
    platforms,
    quality,
    services,
    stations,
)
from flapboard.plans.departures import departures_wide
from flapboard.sources.schemas import STORED_TABLES
from flapboard.sources.tables import Source, Tables, open_tables


def calendar_departures(spark: SparkSession, source: Source) -> DataFrame:
    """Return the wide view with the calendar dimension keys ``date_key`` and ``hour_of_day``."""
    return departures_wide(spark, source).selectExpr(
        "*", "departure_date_local AS date_key", "departure_hour_local AS hour_of_day"
    )


def vehicle_type_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return volume, delay and cancellations per service class, with no minimum volume."""
    return services.service_class_performance(spark, source, min_departures=1)


VIEWS = (
    departures_wide,
    calendar_departures,
    stations.station_daily_punctuality,
    stations.station_delay_distribution,
    hours.station_hourly_pressure,
    platforms.platform_pressure,
    vehicle_type_performance,
    operations.ingestion_health,
    quality.data_quality_summary,
    coverage.schedule_vs_observed,
    coverage.schedule_coverage,
)

# Additional reports available to SQL queries. Some are partly computed at registration time.
ANALYSIS_VIEWS = (
    hours.busiest_hours,
    hours.station_peak_hours,
    hours.busiest_vs_worst_hour,
    platforms.station_platform_comparison,
    platforms.platform_rank_divergence,
    platforms.platform_hour_grid,
    services.top_destinations,
    services.destination_morning_ratio,
    services.service_class_performance,
    stations.hub_leaderboard,
    stations.disruption_days,
    delays.delay_trajectories,
    delays.worst_deteriorations,
    delays.repeat_offenders,
    delays.occupancy_vs_delay,
)

View = Callable[[SparkSession, Source], DataFrame]


def register_views(tables: Tables, views: Iterable[View] = VIEWS) -> list[str]:
    """Register ``views`` as temporary views named after their functions, and return the names.

    The views read the current snapshot of the tables. Register them again to see later commits.
    """

    def register(view: View) -> str:
        view(tables.spark, tables).createOrReplaceTempView(view.__name__)
        return view.__name__

    return run_concurrently(tables.spark, [partial(register, view) for view in views])


def register_referenced_views(tables: Tables, sql: str) -> None:
    """Register the stored tables and views whose names appear in ``sql``."""
    tokens = set(re.findall(r"\w+", sql.lower()))
    table_names = {table.name for table in STORED_TABLES}.union(
        tables.layouts if tables.version else ()
    )
    for name in table_names & tokens:
        tables[name].createOrReplaceTempView(name)
    register_views(
        tables, [view for view in VIEWS + ANALYSIS_VIEWS if view.__name__ in tokens]
    )


def run_sql(spark: SparkSession, source: Source, query: str) -> DataFrame:
    """Run a Spark SQL query against the stored tables and reporting views."""
    register_referenced_views(open_tables(spark, source), query)
    return spark.sql(query)
