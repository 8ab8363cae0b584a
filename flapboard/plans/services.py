"""Reports by destination and by service class."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_contains, col, desc, expr, lit, row_number, when

from flapboard.functions.frames import aggregate, scalar_aggregate
from flapboard.functions.ratios import rounded_ratio
from flapboard.operators.lookups import with_destination, with_vehicle
from flapboard.operators.tallies import (
    mean_delay,
    pct_cancelled,
    pct_on_time,
    roll_up,
    aggregate_departures,
)
from flapboard.plans.departures import all_departures
from flapboard.sources.tables import Source, open_tables

_IS_MORNING = "departure_hour_local < 12"
_DEFAULT_GROUP_SIZE = 3


def service_class_performance(
    spark: SparkSession, source: Source, *, min_departures: int = 20
) -> DataFrame:
    """Return volume, delay and cancellations per service class with at least ``min_departures``."""
    tables = open_tables(spark, source)
    vehicle_stats = aggregate_departures(all_departures(tables), "vehicle_id")
    class_stats = roll_up(
        with_vehicle(vehicle_stats, tables["vehicles"], tables["vehicle_types"]),
        col("vehicle_type_code").alias("type_code"),
        "vehicle_type",
        "type_is_documented",
        distinct_vehicles="count(*)",
    )
    return class_stats.where(col("departures") >= min_departures).select(
        "type_code",
        "vehicle_type",
        "type_is_documented",
        "departures",
        "distinct_vehicles",
        mean_delay("avg_delay_seconds"),
        pct_on_time(6),
        pct_cancelled(),
    )


def top_destinations(
    spark: SparkSession, source: Source, *, limit: int = 15
) -> DataFrame:
    """Return the busiest destinations before noon and all day, with their punctuality."""
    tables = open_tables(spark, source)
    route_stats = aggregate_departures(
        all_departures(tables),
        "destination_station_id",
        "station_id",
        "vehicle_id",
        expr(f"{_IS_MORNING} AS is_morning"),
    )
    routes_by_scope = with_destination(
        route_stats, tables["stations"], "inner"
    ).selectExpr(
        "*",
        "explode(IF(is_morning, array('morning', 'all day'), array('all day'))) AS scope",
    )
    keys = ("destination_name", "destination_country")
    destination_stats = roll_up(
        routes_by_scope,
        "scope",
        *keys,
        served_from_hubs="count(DISTINCT station_id)",
        distinct_services="count(DISTINCT vehicle_id)",
    )
    # Spark also applies the limit within each task, so only each task's top rows are shuffled.
    rank = row_number().over(
        Window.partitionBy("scope").orderBy(desc("departures"), *keys)
    )
    top_ranked = destination_stats.withColumn("place", rank).where(
        col("place") <= limit
    )
    return top_ranked.select(
        "scope",
        *keys,
        "departures",
        "served_from_hubs",
        "distinct_services",
        mean_delay("avg_delay_s"),
        pct_on_time(6),
        "cancellations",
    )


def destination_morning_ratio(
    spark: SparkSession, source: Source, *, min_departures: int = 20
) -> DataFrame:
    """Return the AM/PM departure ratio per destination name with at least ``min_departures``."""
    tables = open_tables(spark, source)
    counts_by_id = aggregate(
        all_departures(tables),
        "destination_station_id",
        morning=f"count_if({_IS_MORNING})",
        afternoon=f"count_if(NOT {_IS_MORNING})",
    )
    counts_by_name = aggregate(
        with_destination(counts_by_id, tables["stations"], "inner"),
        "destination_name",
        morning="sum(morning)",
        afternoon="sum(afternoon)",
    )
    eligible = counts_by_name.where(col("morning") + col("afternoon") >= min_departures)
    return eligible.withColumn("morning_ratio", rounded_ratio("morning", "afternoon"))


def delay_share_gap(
    spark: SparkSession, source: Source, *, station_ids: list[str] | None = None
) -> DataFrame:
    """Compare share of delay with share of departures, by destination type and by station group.

    Destinations are international, domestic or unknown. The station group defaults to the three
    stations with the most departures.
    """
    tables = open_tables(spark, source)
    departures = all_departures(tables)
    destination_segments = with_destination(
        aggregate_departures(departures, "destination_station_id"), tables["stations"]
    ).selectExpr(
        "'destination' AS split_by",
        """CASE is_international WHEN true THEN 'international' WHEN false THEN 'domestic'
                ELSE 'unknown' END AS segment""",
        "departures",
        "running_delay_sum",
    )

    origin_stats = aggregate_departures(departures, "station_id")
    if station_ids is None:
        busiest = origin_stats.orderBy(desc("departures"), "station_id").limit(
            _DEFAULT_GROUP_SIZE
        )
        in_group = array_contains(
            scalar_aggregate(busiest, "array_agg(station_id)"), col("station_id")
        )
    else:
        in_group = col("station_id").isin(station_ids)
    station_segments = origin_stats.select(
        lit("station").alias("split_by"),
        when(in_group, "group").otherwise("others").alias("segment"),
        "departures",
        "running_delay_sum",
    )

    segment_totals = aggregate(
        destination_segments.union(station_segments),
        "split_by",
        "segment",
        departures="sum(departures)",
        delay_sum="coalesce(sum(running_delay_sum), 0)",
    )
    shares = segment_totals.selectExpr(
        "split_by",
        "segment",
        "departures",
        "delay_sum / 60 AS delay_minutes",
        "departures / sum(departures) OVER (PARTITION BY split_by) AS share_of_departures",
        "try_divide(delay_sum, sum(delay_sum) OVER (PARTITION BY split_by)) AS share_of_delay",
    )
    return shares.selectExpr("*", "share_of_delay - share_of_departures AS share_gap")
