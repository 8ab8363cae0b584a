"""Reports comparing scheduled departures with those observed on the boards.

An unobserved scheduled train is only suspicious if its hour was sampled, so these reports
distinguish between sampled and unsampled hours.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from flapboard.functions.frames import aggregate
from flapboard.functions.ratios import percentage
from flapboard.operators.lookups import with_station
from flapboard.operators.matching import with_best_match, with_coverage
from flapboard.sources.narrowing import filter_by_stations
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Source, Tables, open_tables

_IS_MISSING = "hour_was_sampled AND NOT was_observed"

_COUNTS = {
    "scheduled": "count(*)",
    "observed": "count_if(was_observed)",
    "scheduled_sampled": "count_if(hour_was_sampled)",
    "observed_sampled": "count_if(hour_was_sampled AND was_observed)",
    "silent_candidates": f"count_if({_IS_MISSING})",
}


def schedule_vs_observed(
    spark: SparkSession, source: Source, *, station: str | None = None
) -> DataFrame:
    """Return each scheduled departure with its best observed match, if any, and match quality."""
    tables = filter_by_stations(open_tables(spark, source), station)
    schedule = with_station(tables["scheduled_departures"], tables["stations"])
    return with_best_match(
        schedule, tables["departure_records"], tables["vehicles"]
    ).selectExpr(
        "schedule_id",
        "station_id",
        "station_name",
        "service_date",
        "scheduled_departure_local",
        "scheduled_hour_local",
        "train_number",
        "route_short_name",
        "trip_headsign",
        "planned_platform",
        "record_id",
        "delay_seconds",
        "is_canceled",
        "observed_platform",
        "observation_count",
        "was_observed",
        "hour_was_sampled",
        "match_quality",
        "departed_from_different_platform",
    )


def schedule_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count scheduled and observed departures per station, service date and hour."""
    keys = ("station_id", "station_name", "service_date", "scheduled_hour_local")
    hourly_counts = aggregate(
        schedule_vs_observed(spark, source),
        *keys,
        "hour_was_sampled",
        cancelled_observed="count_if(is_canceled)",
        **_COUNTS,
    )
    return hourly_counts.select(
        *keys,
        "hour_was_sampled",
        "scheduled",
        "observed",
        expr("scheduled - observed AS not_observed"),
        _coverage_pct(),
        "cancelled_observed",
        col("silent_candidates").alias("silent_cancellation_candidates"),
    )


def schedule_coverage_kpis(
    spark: SparkSession, source: Source, *, station: str | None = None
) -> DataFrame:
    """Return one row of schedule coverage KPIs, overall and for sampled hours."""
    schedule = _schedule_with_coverage(open_tables(spark, source), station)
    return aggregate(
        schedule, days_covered="count(DISTINCT service_date)", **_COUNTS
    ).select(
        "scheduled",
        "observed",
        "days_covered",
        _coverage_pct(),
        "scheduled_sampled",
        "observed_sampled",
        percentage("observed_sampled", "scheduled_sampled").alias(
            "coverage_sampled_pct"
        ),
        expr("scheduled - scheduled_sampled AS scheduled_unsampled"),
        "silent_candidates",
    )


def coverage_by_hour(
    spark: SparkSession, source: Source, *, station: str | None = None
) -> DataFrame:
    """Count scheduled and observed departures per hour of day, unpivoted into two chart series."""
    hourly_counts = aggregate(
        _schedule_with_coverage(open_tables(spark, source), station),
        col("scheduled_hour_local").alias("hour_local"),
        **_COUNTS,
    )
    return hourly_counts.select(
        "hour_local",
        expr(
            "stack(2, 'scheduled', scheduled, 'observed', observed) AS (series, departures)"
        ),
        expr("scheduled_sampled > 0 AS hour_was_sampled"),
        _coverage_pct(),
    )


def coverage_by_station(spark: SparkSession, source: Source) -> DataFrame:
    """Return schedule coverage per station name, for sampled hours only."""
    sampled = _schedule_with_coverage(open_tables(spark, source)).where(
        "hour_was_sampled"
    )
    return aggregate(sampled, "station_name", **_COUNTS).select(
        "station_name",
        "scheduled",
        "observed",
        _coverage_pct(),
        col("silent_candidates").alias("unseen_while_watching"),
    )


def coverage_summary(
    spark: SparkSession, source: Source, *, limit: int = 5
) -> DataFrame:
    """Return total coverage (``place`` 0) and the top station names by trains in sampled hours."""
    schedule = _schedule_with_coverage(open_tables(spark, source))
    station_counts = checkpoint_df(aggregate(schedule, "station_name", **_COUNTS))
    total = station_counts.selectExpr(
        "0 AS place",
        "CAST(NULL AS STRING) AS station_name",
        "coalesce(sum(scheduled), 0) AS scheduled",
        "coalesce(sum(observed), 0) AS observed",
        "coalesce(sum(silent_candidates), 0) AS silent_candidates",
    )
    top_stations = (
        station_counts.where("scheduled_sampled > 0")
        .orderBy(desc("scheduled_sampled"), "station_name")
        .limit(limit)
        .selectExpr(
            "row_number() OVER (ORDER BY scheduled_sampled DESC, station_name) AS place",
            "station_name",
            "scheduled_sampled AS scheduled",
            "observed_sampled AS observed",
            "silent_candidates",
        )
    )
    return total.union(top_stations).select("*", _coverage_pct())


def schedule_match_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Count scheduled departures confirmed by train number, matched by time only, or unobserved."""
    quality_counts = aggregate(
        schedule_vs_observed(spark, source), "match_quality", departures="count(*)"
    )
    return quality_counts.withColumn(
        "pct_of_all", percentage("departures", "sum(departures) OVER ()")
    )


def platform_plan_vs_actual(
    spark: SparkSession, source: Source, *, station: str | None = None, limit: int = 25
) -> DataFrame:
    """Return the latest departures whose observed platform differs from the planned one."""
    matches = schedule_vs_observed(spark, source, station=station)
    return _get_latest_departures(
        matches.where("departed_from_different_platform"), limit
    ).select(
        "schedule_id",
        "station_name",
        "scheduled_departure_local",
        "train_number",
        "trip_headsign",
        "planned_platform",
        "observed_platform",
        "delay_seconds",
        "is_canceled",
    )


def silent_cancellation_candidates(
    spark: SparkSession, source: Source, *, station: str | None = None, limit: int = 25
) -> DataFrame:
    """Return the latest trains scheduled in a sampled hour but never observed, even as cancelled."""
    missing = _schedule_with_coverage(open_tables(spark, source), station).where(
        _IS_MISSING
    )
    return _get_latest_departures(missing, limit).select(
        "schedule_id",
        "station_name",
        "scheduled_departure_local",
        "train_number",
        "route_short_name",
        "trip_headsign",
        "planned_platform",
    )


def _schedule_with_coverage(tables: Tables, station: str | None = None) -> DataFrame:
    tables = filter_by_stations(tables, station)
    schedule = with_station(tables["scheduled_departures"], tables["stations"])
    return with_coverage(schedule, tables["departure_records"])


def _coverage_pct() -> Column:
    return percentage("observed", "scheduled").alias("coverage_pct")


def _get_latest_departures(schedule: DataFrame, limit: int) -> DataFrame:
    return schedule.orderBy(
        desc("scheduled_departure_local"), desc("schedule_id")
    ).limit(limit)
