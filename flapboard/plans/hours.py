"""Departure volume and delay reports by hour of day.

Polling coverage varies by hour, so volumes are normalized by the number of observed days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from flapboard.functions.frames import aggregate
from flapboard.functions.ratios import rounded_ratio
from flapboard.operators.derived import EVENING_PEAK, MORNING_PEAK
from flapboard.operators.lookups import with_station
from flapboard.operators.tallies import (
    ALL,
    expand_with_all_group,
    expand_with_network_scope,
    departures_per_day,
    mean_delay,
    pct_on_time,
    aggregate_departures,
    aggregate_with_days_observed,
)
from flapboard.plans.departures import all_departures
from flapboard.sources.narrowing import filter_by_stations
from flapboard.sources.tables import Source, open_tables


def station_hourly_pressure(
    spark: SparkSession, source: Source, *, station: str | None = None
) -> DataFrame:
    """Aggregate departure volume and delay by station, local hour and day type."""
    tables = filter_by_stations(open_tables(spark, source), station)
    group_keys = ("station_id", "departure_hour_local", "day_type")
    hourly_df = aggregate_with_days_observed(all_departures(tables), *group_keys)
    return with_station(hourly_df, tables["stations"]).select(
        "station_id",
        "station_name",
        "departure_hour_local",
        "day_type",
        "departures",
        col("days_observed").alias("days_covered"),
        departures_per_day(),
        mean_delay("avg_delay_seconds"),
        pct_on_time(6),
        "cancellations",
    )


def station_peak_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return each station's busiest weekday hour, including ties."""
    weekday_df = station_hourly_pressure(spark, source).where("day_type = 'weekday'")
    volume_rank = expr(
        "rank() OVER (PARTITION BY station_id ORDER BY departures_per_day DESC)"
    )
    peak_hours_df = weekday_df.withColumn("place", volume_rank).where("place = 1")
    return peak_hours_df.selectExpr(
        "station_id",
        "station_name",
        "departure_hour_local AS hour_local",
        "departures",
        "departures_per_day",
        "avg_delay_seconds",
        "pct_on_time_6min",
    )


def network_hourly_profile(
    spark: SparkSession, source: Source, *, station: str | None = None
) -> DataFrame:
    """Compute hourly metrics per day type and for ``all`` days, weighting stations equally."""
    station_hourly_df = station_hourly_pressure(spark, source, station=station)
    hourly_df = aggregate(
        expand_with_all_group(station_hourly_df, "day_type"),
        col("departure_hour_local").alias("hour_local"),
        "day_type",
        departures="sum(departures)",
        cancellations="sum(cancellations)",
        days_observed="max(days_covered)",
        avg_delay_seconds="avg(avg_delay_seconds)",
        cells="count(*)",
        rate_sum="sum(departures_per_day)",
        measured_cells="count(pct_on_time_6min)",
        pct_sum="sum(pct_on_time_6min)",
    )
    all_days_rate = when(col("day_type") == ALL, rounded_ratio("rate_sum", "cells"))
    return hourly_df.select(
        "hour_local",
        "day_type",
        "departures",
        "days_observed",
        all_days_rate.otherwise(departures_per_day()).alias("departures_per_day"),
        "avg_delay_seconds",
        rounded_ratio("pct_sum", "measured_cells", precision=5).alias(
            "pct_on_time_6min"
        ),
        "cancellations",
    )


def busiest_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Rank hours within each day type by network-wide departures per observed day."""
    departures_df = all_departures(open_tables(spark, source))
    rank_expr = (
        "rank() OVER (PARTITION BY day_type ORDER BY departures / days_observed DESC)"
    )
    return aggregate_with_days_observed(
        departures_df, "departure_hour_local", "day_type"
    ).select(
        col("departure_hour_local").alias("hour_local"),
        "day_type",
        "departures",
        "days_observed",
        departures_per_day(),
        mean_delay("avg_delay_s"),
        "cancellations",
        pct_on_time(6),
        expr(rank_expr).alias("rank_in_day_type"),
    )


def busiest_vs_worst_hour(
    spark: SparkSession, source: Source, *, min_departures: int = 10
) -> DataFrame:
    """Return the busiest weekday hour and the most delayed one with at least ``min_departures``."""
    weekday_df = busiest_hours(spark, source).where("day_type = 'weekday'")
    hour_struct = "struct(hour_local, departures, departures_per_day, avg_delay_s)"
    top_hours_df = aggregate(
        weekday_df,
        busiest=f"max_by({hour_struct}, struct(departures_per_day, -hour_local))",
        worst=f"""max_by({hour_struct}, struct(avg_delay_s, -hour_local))
                  FILTER (WHERE departures >= {min_departures:d})""",
    )
    unpivoted_df = top_hours_df.selectExpr(
        "stack(2, 'busiest hour', busiest, 'worst-delay hour', worst) AS (metric, hour)"
    )
    return unpivoted_df.where("hour IS NOT NULL").select("metric", "hour.*")


def evening_vs_morning_peak(spark: SparkSession, source: Source) -> DataFrame:
    """Compare evening and morning peak volume and mean delay, per station and network-wide."""
    peak_windows = {"morning": MORNING_PEAK, "evening": EVENING_PEAK}
    departures_df = all_departures(open_tables(spark, source))
    peak_df = departures_df.where(col("peak_window").isin(*peak_windows.values()))
    totals_df = expand_with_network_scope(
        aggregate_departures(peak_df, "station_id", "peak_window"), "station_id"
    )

    def sum_for_peak(column: str, peak: str) -> str:
        return f"sum(IF(peak_window = '{peak_windows[peak]}', {column}, 0))"

    volume_aggs = {
        f"{peak}_departures": sum_for_peak("departures", peak) for peak in peak_windows
    }
    delay_aggs = {
        f"{peak}_delay_s": (
            f"try_divide({sum_for_peak('running_delay_sum', peak)}, {sum_for_peak('trains_measured', peak)})"
        )
        for peak in peak_windows
    }
    pivoted_df = aggregate(
        totals_df, "scope", "station_id", **volume_aggs, **delay_aggs
    )
    return pivoted_df.selectExpr(
        "*",
        "try_divide(evening_departures, morning_departures) AS volume_ratio",
        "try_divide(evening_delay_s, morning_delay_s) AS delay_ratio",
    )
