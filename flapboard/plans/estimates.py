"""Approximate metrics from mergeable summaries whose size is independent of the departure count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from flapboard.functions.frames import aggregate
from flapboard.operators.ranking import with_cumulative_counts
from flapboard.operators.tallies import expand_with_all_group, expand_with_network_scope
from flapboard.plans.departures import all_departures
from flapboard.sources.tables import Source, open_tables

_PERCENTILES = (50, 90, 99)

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_REGISTER_BITS = 14


def approx_delay_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 delays of non-canceled trains per station and network-wide.

    The error is at most one rank. Delays are whole seconds in a fixed range, so their histogram
    has bounded size. It also merges in parallel, whereas quantile sketches would all be merged
    in a single task.
    """
    running_df = open_tables(spark, source)["departure_records"].where(
        "NOT is_canceled"
    )
    group_keys = ["scope", "station_id"]
    scoped_df = expand_with_network_scope(
        running_df.groupBy("station_id", "delay_seconds").count(), "station_id"
    )
    histogram_df = aggregate(
        scoped_df, *group_keys, "delay_seconds", count="sum(count)"
    )
    percentile_aggs = {
        f"p{percentile}_delay_s": f"min(delay_seconds) FILTER (WHERE 100 * up_to >= {percentile} * total)"
        for percentile in _PERCENTILES
    }
    return aggregate(
        with_cumulative_counts(histogram_df, group_keys, "delay_seconds"),
        *group_keys,
        trains_measured="coalesce(sum(count), 0)",
        **percentile_aggs,
    )


def daily_vehicle_sketches(spark: SparkSession, source: Source) -> DataFrame:
    """Count departures and build an HLL sketch of vehicle IDs per station and local date."""
    return aggregate(
        all_departures(open_tables(spark, source)),
        "departure_date_local",
        "station_id",
        departures="count(*)",
        vehicles=f"hll_sketch_agg(xxhash64(vehicle_id), {_REGISTER_BITS})",
    )


def estimate_distinct_vehicles(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per station and network-wide by merging daily sketches.

    Returns estimates for each month and for the ``all`` period, which covers the entire input.
    """
    merge_aggs = {
        "departures": "sum(departures)",
        "vehicles": "hll_union_agg(vehicles)",
    }
    period = date_format("departure_date_local", "yyyy-MM").alias("period")
    monthly_df = aggregate(sketches_df, "station_id", period, **merge_aggs)
    scoped_df = expand_with_network_scope(
        expand_with_all_group(monthly_df, "period"), "station_id"
    )
    group_keys = ("scope", "station_id", "period")
    return aggregate(
        scoped_df.where("period IS NOT NULL"), *group_keys, **merge_aggs
    ).selectExpr(
        *group_keys, "departures", "hll_sketch_estimate(vehicles) AS distinct_vehicles"
    )
