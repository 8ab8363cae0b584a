"""Station punctuality reports and hub leaderboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, greatest, lit

from flapboard.functions.clock import is_on_dates
from flapboard.functions.ratios import percentage, rounded_ratio
from flapboard.operators.lookups import with_station
from flapboard.operators.ranking import exact_percentiles, with_rank
from flapboard.operators.tallies import (
    DISTINCT_DAYS,
    MEAN_DELAY,
    MAX_RUNNING_DELAY,
    mean_delay,
    pct_cancelled,
    pct_on_time,
    roll_up,
    aggregate_departures,
)
from flapboard.plans.departures import all_departures
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Source, Tables, open_tables

MIN_HUB_TRAINS = 30


def station_daily_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Return punctuality, delay and cancellations per known station and local date."""
    return _aggregate_station_days(open_tables(spark, source)).select(
        "station_id",
        "station_name",
        "station_is_hub",
        "departure_date_local",
        col("departures").alias("departures_observed"),
        "cancellations",
        "platform_changes",
        "trains_measured",
        mean_delay("avg_delay_seconds"),
        "max_delay_seconds",
        expr("coalesce(running_delay_sum, 0) AS total_delay_seconds"),
        "pct_on_time_2min",
        "pct_on_time_6min",
        pct_cancelled(),
    )


def hub_daily_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily volume and punctuality per hub, for a time series chart."""
    daily_stats = station_daily_punctuality(spark, source).where("station_is_hub")
    return daily_stats.select(
        "station_id",
        "station_name",
        "departure_date_local",
        "departures_observed",
        "pct_on_time_6min",
        "avg_delay_seconds",
    )


def station_delay_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return departures per station and delay bucket, with their share of the station total."""
    tables = open_tables(spark, source)
    bucket_stats = aggregate_departures(
        all_departures(tables), "station_id", "delay_bucket", "delay_bucket_order"
    )
    share = percentage("departures", "sum(departures) OVER (PARTITION BY station_id)")
    return with_station(bucket_stats, tables["stations"]).select(
        "station_id",
        "station_name",
        "delay_bucket",
        "delay_bucket_order",
        "departures",
        share.alias("pct_of_station"),
    )


def hub_leaderboard(
    spark: SparkSession, source: Source, *, min_trains: int = MIN_HUB_TRAINS
) -> DataFrame:
    """Rank hubs by reliability and report their exact delay percentiles.

    Only hubs with at least ``min_trains`` non-cancelled trains are included. The score subtracts
    one on-time train per cancellation, so a hub cannot improve its rank by cancelling late trains.
    """
    tables = open_tables(spark, source)
    hub_stats = roll_up(
        _aggregate_station_days(tables).where("station_is_hub"),
        "station_id",
        "station_name",
        days_covered="count(*)",
        worst_delay_s="max(max_delay_seconds)",
    ).where(col("trains_measured") >= min_trains)
    non_cancelled = tables["departure_records"].where("NOT is_canceled")
    histogram = non_cancelled.groupBy("station_id", "delay_seconds").count()
    percentiles = exact_percentiles(
        histogram.join(tables["stations"].where("is_hub"), "station_id", "left_semi"),
        "station_id",
        "delay_seconds",
        {"median_delay_s": 50, "p90_delay_s": 90},
    )
    net_on_time = "100 * (trains_on_time_6min - cancellations)"
    scored_hubs = hub_stats.join(percentiles, "station_id").select(
        "station_id",
        "station_name",
        "departures",
        "days_covered",
        pct_on_time(6),
        pct_on_time(2),
        mean_delay("avg_delay_s"),
        col("median_delay_s").cast("decimal(12,1)"),
        col("p90_delay_s").cast("decimal(12,1)"),
        "worst_delay_s",
        "cancellations",
        pct_cancelled(),
        "platform_changes",
        rounded_ratio(net_on_time, "trains_measured").alias("reliability_score"),
        expr(f"{net_on_time} / trains_measured AS exact_score"),
    )
    score_bucket = greatest("reliability_score", lit(-100))
    ranked = with_rank(
        checkpoint_df(scored_hubs), "reliability_rank", "exact_score", score_bucket
    )
    return ranked.drop("exact_score")


def hub_leaderboard_from_daily(
    spark: SparkSession, source: Source, *, dates: list[str] | None = None
) -> DataFrame:
    """Roll up daily metrics per hub, optionally restricted to the given local ``dates``.

    Percentages are weighted means of the rounded daily values, so they agree with the daily table.
    """
    daily_stats = _aggregate_station_days(open_tables(spark, source)).where(
        "station_is_hub"
    )
    if dates is not None:
        daily_stats = daily_stats.where(is_on_dates("departure_date_local", dates))
    hub_stats = roll_up(
        daily_stats,
        "station_id",
        "station_name",
        days_covered="count(*)",
        worst_delay_seconds="max(max_delay_seconds)",
        points_6min="sum(pct_on_time_6min * trains_measured)",
        points_2min="sum(pct_on_time_2min * trains_measured)",
    )
    score = rounded_ratio("points_6min - 100 * cancellations", "trains_measured")
    return hub_stats.select(
        "station_id",
        "station_name",
        "departures",
        "days_covered",
        rounded_ratio("running_delay_sum", "trains_measured", scale=1).alias(
            "avg_delay_seconds"
        ),
        "worst_delay_seconds",
        rounded_ratio("points_6min", "trains_measured", precision=5).alias(
            "pct_on_time_6min"
        ),
        rounded_ratio("points_2min", "trains_measured", precision=5).alias(
            "pct_on_time_2min"
        ),
        "cancellations",
        "platform_changes",
        score.alias("reliability_score"),
    )


def busiest_stations(
    spark: SparkSession, source: Source, *, limit: int = 25
) -> DataFrame:
    """Return the station names with the most departures. Mean delay weights each day equally."""
    stats_by_name = roll_up(
        _aggregate_station_days(open_tables(spark, source)),
        "station_name",
        days_covered=DISTINCT_DAYS,
        avg_delay_seconds=f"avg({MEAN_DELAY})",
        points="sum(pct_on_time_6min * trains_measured)",
    )
    busiest = stats_by_name.orderBy(desc("departures"), "station_name").limit(limit)
    return busiest.select(
        "station_name",
        "departures",
        "cancellations",
        "days_covered",
        "avg_delay_seconds",
        rounded_ratio("points", "trains_measured", precision=5).alias(
            "pct_on_time_6min"
        ),
    )


def disruption_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days with a cancellation or platform change for each station name."""
    keys = ("station_name", "departure_date_local")
    daily_stats = roll_up(_aggregate_station_days(open_tables(spark, source)), *keys)
    return daily_stats.where("cancellations > 0 OR platform_changes > 0").select(
        *keys,
        "departures",
        "cancellations",
        "platform_changes",
        "extra_services",
        pct_cancelled(),
    )


def station_directory(
    spark: SparkSession, source: Source, *, hubs_only: bool = False
) -> DataFrame:
    """Return the stations that have coordinates or are the origin of at least one departure."""
    tables = open_tables(spark, source)
    stations = tables["stations"].where("is_hub") if hubs_only else tables["stations"]
    origins = (
        tables["departure_records"]
        .selectExpr("station_id", "true AS is_origin")
        .distinct()
    )
    directory = stations.join(origins, "station_id", "left").selectExpr(
        "station_id",
        "name AS station_name",
        "country_code",
        "latitude",
        "longitude",
        "is_hub",
        "latitude IS NOT NULL AND longitude IS NOT NULL AS on_map",
        "is_origin IS NOT NULL AS is_origin",
    )
    return directory.where("on_map OR is_origin")


def _aggregate_station_days(tables: Tables) -> DataFrame:
    daily_stats = aggregate_departures(
        all_departures(tables),
        "station_id",
        "departure_date_local",
        max_delay_seconds=MAX_RUNNING_DELAY,
    )
    return with_station(daily_stats, tables["stations"]).select(
        "*", pct_on_time(2), pct_on_time(6)
    )
