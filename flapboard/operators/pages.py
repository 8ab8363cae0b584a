"""Aggregate the shared measures at the grain of each report page.

Pages that count days take departure rows joined to their dimension names. The others use only
additive counters, so they accept pre-aggregated ``tallies`` at any grain that includes their keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from flapboard.functions.frames import scalar_aggregate
from flapboard.operators.calendars import hour_dimension
from flapboard.operators.measures import MEASURES, measure_columns
from flapboard.operators.tallies import (
    ALL,
    DISTINCT_DAYS,
    expand_with_all_group,
    expand_with_network_scope,
    roll_up,
    aggregate_departures,
    aggregate_with_days_observed,
)
from flapboard.sources.scratch import checkpoint_df


def scorecard_page(departures: DataFrame) -> DataFrame:
    """Return all measures for the network and for each station name."""
    base_agg = checkpoint_df(
        aggregate_departures(departures, "station_name", "departure_date_local")
    )
    keys = ("scope", "station_name")
    scope_agg = roll_up(
        expand_with_network_scope(base_agg, "station_name"),
        *keys,
        days_observed=DISTINCT_DAYS,
    )
    return _with_network_delay(scope_agg, base_agg).select(
        *keys, *measure_columns(*MEASURES)
    )


def rush_hour_page(departures: DataFrame) -> DataFrame:
    """Return volume and delay for each day type and each row of the hour dimension."""
    keys = ["day_type", "hour_of_day"]
    hourly = departures.withColumnRenamed("departure_hour_local", "hour_of_day")
    expanded = expand_with_all_group(
        aggregate_with_days_observed(hourly, *keys), "day_type"
    )
    # Weekday and weekend dates are disjoint, so their distinct day counts can be summed.
    hourly_agg = roll_up(expanded, *keys, days_observed="sum(days_observed)")
    day_types = explode(lit(["weekday", "weekend", ALL])).alias("day_type")
    grid = hour_dimension(departures.sparkSession).select(day_types, "*")
    return grid.join(hourly_agg, keys, "left").select(
        *grid.columns,
        *measure_columns(
            "departures", "departures_per_day", "mean_delay_min", "on_time_2min"
        ),
    )


def train_class_page(tallies: DataFrame) -> DataFrame:
    """Return total delay, share of delay and mean delay per train class label and day type."""
    keys = ("vehicle_type", "day_type")
    base_agg = checkpoint_df(roll_up(tallies, *keys))
    class_agg = roll_up(expand_with_all_group(base_agg, "day_type"), *keys)
    measure_names = (
        "departures",
        "delay_minutes",
        "share_of_delay",
        "mean_delay_min",
        "on_time_2min",
    )
    return _with_network_delay(class_agg, base_agg).select(
        *keys, *measure_columns(*measure_names)
    )


def platforms_page(tallies: DataFrame) -> DataFrame:
    """Return volume, delay and the share of international trains for each platform."""
    keys = ("station_name", "platform_label")
    international_sql = "sum(IF(is_international, departures, 0))"
    return roll_up(tallies, *keys, international_departures=international_sql).select(
        *keys,
        "departures",
        "international_departures",
        expr("international_departures / departures AS international_share"),
        *measure_columns("mean_delay_min", "delay_minutes", "on_time_2min"),
    )


def hubs_page(tallies: DataFrame) -> DataFrame:
    """Return volume, delay and reliability measures per station name, day type and peak window."""
    keys = ("station_name", "day_type", "peak_window")
    base_agg = checkpoint_df(roll_up(tallies, *keys))
    hub_agg = roll_up(
        expand_with_all_group(
            expand_with_all_group(base_agg, "day_type"), "peak_window"
        ),
        *keys,
    )
    return _with_network_delay(hub_agg, base_agg).select(
        *keys,
        *measure_columns(
            "departures", "on_time_2min", "mean_delay_min", "delay_minutes"
        ),
        *measure_columns("share_of_delay", "reliability_score"),
    )


def destinations_page(tallies: DataFrame) -> DataFrame:
    """Return volume, delay and cancellation measures for each destination name."""
    return roll_up(tallies, "destination_name").select(
        "destination_name",
        *measure_columns(
            "departures", "mean_delay_min", "on_time_2min", "cancelled_share"
        ),
    )


def _with_network_delay(tallies: DataFrame, base_agg: DataFrame) -> DataFrame:
    return tallies.withColumn(
        "network_delay_sum", scalar_aggregate(base_agg, "sum(running_delay_sum)")
    )
