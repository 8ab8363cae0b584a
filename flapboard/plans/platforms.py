"""Platform congestion reports. Ranks and shares use per-platform aggregates within each station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from flapboard.functions.clock import epoch_minute
from flapboard.functions.frames import aggregate
from flapboard.functions.ratios import percentage, rounded_ratio
from flapboard.operators.derived import UNKNOWN_PLATFORM
from flapboard.operators.lookups import with_station
from flapboard.operators.sequences import with_previous
from flapboard.operators.tallies import (
    DISTINCT_DAYS,
    MEAN_DELAY,
    departures_per_day,
    mean_delay,
    pct_on_time,
    roll_up,
    aggregate_departures,
)
from flapboard.plans.departures import all_departures
from flapboard.sources.narrowing import filter_by_stations
from flapboard.sources.tables import Source, open_tables

_PLATFORM_KEY = ["station_id", "platform_label"]
_IS_ALLOCATED = f"platform_label != '{UNKNOWN_PLATFORM}'"
_LOAD_RANK = (
    "rank() OVER (PARTITION BY station_id ORDER BY departures DESC) AS load_rank"
)


def platform_pressure(
    spark: SparkSession, source: Source, *, station: str | None = None
) -> DataFrame:
    """Compute each platform's load, peak hourly volume, reliability and rank within its station."""
    tables = filter_by_stations(open_tables(spark, source), station)
    departures_df = all_departures(tables)
    vehicle_counts_df = aggregate(
        departures_df, *_PLATFORM_KEY, distinct_vehicles="count(DISTINCT vehicle_id)"
    )
    platform_stats_df = _aggregate_by_platform(departures_df).join(
        vehicle_counts_df, _PLATFORM_KEY
    )
    pct_of_station = percentage(
        "departures", "sum(departures) OVER (PARTITION BY station_id)"
    )
    return with_station(platform_stats_df, tables["stations"]).select(
        "station_id",
        "station_name",
        "platform_label",
        "departures",
        col("days_observed").alias("days_covered"),
        departures_per_day(),
        "distinct_vehicles",
        "cancellations",
        "platform_changes",
        "peak_hour_departures",
        mean_delay("avg_delay_seconds"),
        pct_on_time(6),
        pct_of_station.alias("pct_of_station"),
        expr(_LOAD_RANK),
    )


def station_platform_comparison(
    spark: SparkSession, source: Source, *, stations: list[str] | None = None
) -> DataFrame:
    """Compare departures per platform in use across the given stations (all by default)."""
    tables = filter_by_stations(open_tables(spark, source), stations)
    totals_df = roll_up(
        _aggregate_by_platform(all_departures(tables).where(_IS_ALLOCATED)),
        "station_id",
        platforms_in_use="count(*)",
        busiest_platform_hour="max(peak_hour_departures)",
        avg_delay_seconds=f"avg({MEAN_DELAY})",
    )
    return with_station(totals_df, tables["stations"]).select(
        "station_id",
        "station_name",
        "platforms_in_use",
        "departures",
        rounded_ratio("departures", "platforms_in_use").alias(
            "departures_per_platform"
        ),
        "busiest_platform_hour",
        "avg_delay_seconds",
        "platform_changes",
    )


def platform_rank_divergence(
    spark: SparkSession, source: Source, *, min_departures: int = 5
) -> DataFrame:
    """Rank platforms within each station by load and by delay.

    A positive divergence means that a platform ranks higher for delay than for load.
    """
    departures_df = all_departures(open_tables(spark, source)).where(_IS_ALLOCATED)
    platform_stats_df = aggregate_departures(
        departures_df, "station_id", "platform_code"
    )
    ranked_df = platform_stats_df.where(col("departures") >= min_departures).select(
        "station_id",
        "platform_code",
        "departures",
        expr(_LOAD_RANK),
        mean_delay("avg_delay_seconds"),
        expr(
            f"rank() OVER (PARTITION BY station_id ORDER BY {MEAN_DELAY} DESC) AS delay_rank"
        ),
    )
    return ranked_df.selectExpr("*", "load_rank - delay_rank AS rank_divergence")


def platform_hour_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Compute departure counts and mean delay per platform and local hour, across all dates."""
    local_hour = col("departure_hour_local").alias("hour_local")
    hourly_df = aggregate_departures(
        all_departures(open_tables(spark, source)), *_PLATFORM_KEY, local_hour
    )
    return hourly_df.select(
        *_PLATFORM_KEY, "hour_local", "departures", mean_delay("avg_delay_s")
    )


def platform_conflicts(
    spark: SparkSession, source: Source, *, min_gap_minutes: int = 3
) -> DataFrame:
    """Count departures less than ``min_gap_minutes`` after the previous one, per platform.

    ``from_delay`` counts conflicts between trains scheduled at least ``min_gap_minutes`` apart.
    The remaining conflicts are already present in the timetable.
    """
    departures_df = all_departures(open_tables(spark, source))
    running_df = departures_df.where(f"NOT is_canceled AND {_IS_ALLOCATED}").select(
        *_PLATFORM_KEY,
        "record_id",
        epoch_minute("actual_departure_utc").alias("actual"),
        epoch_minute("scheduled_departure_utc").alias("planned"),
    )
    pairs_df = with_previous(
        running_df,
        "ahead",
        struct("actual", "planned"),
        keys=_PLATFORM_KEY,
        order=["actual", "record_id"],
        clock=col("actual"),
        reach=min_gap_minutes,
    )
    is_conflict = f"actual - ahead.actual < {min_gap_minutes:d}"
    has_scheduled_gap = f"abs(planned - ahead.planned) >= {min_gap_minutes:d}"
    return aggregate(
        pairs_df,
        *_PLATFORM_KEY,
        trains_measured="count(*)",
        conflicts=f"count_if({is_conflict})",
        from_delay=f"count_if({is_conflict} AND {has_scheduled_gap})",
    ).withColumn("pct_in_conflict", percentage("conflicts", "trains_measured"))


def _aggregate_by_platform(departures_df: DataFrame) -> DataFrame:
    hourly_df = aggregate_departures(
        departures_df, *_PLATFORM_KEY, "departure_date_local", "departure_hour_local"
    )
    return roll_up(
        hourly_df,
        *_PLATFORM_KEY,
        days_observed=DISTINCT_DAYS,
        peak_hour_departures="max(departures)",
    )
