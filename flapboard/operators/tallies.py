"""Additive counters per group of departures, and the metrics derived from them.

Reports pre-aggregate departures by ID, which reduces shuffle volume regardless of skew. Name
lookups, roll-ups and totals then run on the aggregates. Spark prunes any counters that a report
does not use, along with their source columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flapboard.functions.frames import aggregate
from flapboard.functions.ratios import percentage, rounded_ratio
from flapboard.operators.derived import DETERIORATION_S

ALL = "all"

COUNTERS = {
    "departures": "count(*)",
    "cancellations": "count_if(is_canceled)",
    "trains_measured": "count_if(NOT is_canceled)",
    "trains_on_time_2min": "count_if(is_on_time_2min)",
    "trains_on_time_6min": "count_if(is_on_time_6min)",
    "platform_changes": "count_if(NOT platform_is_normal)",
    "extra_services": "count_if(is_extra)",
    "deteriorated_5min": f"count_if(delay_growth_s > {DETERIORATION_S})",
    "running_delay_sum": "sum(IF(is_canceled, NULL, delay_seconds))",
    "delay_sum": "sum(delay_seconds)",
    "first_delay_sum": "sum(delay_first_seen_s)",
    "observation_sum": "sum(observation_count)",
}

MEAN_DELAY = "try_divide(running_delay_sum, trains_measured)"
MAX_RUNNING_DELAY = "max(IF(is_canceled, NULL, delay_seconds))"
DISTINCT_DAYS = "count(DISTINCT departure_date_local)"


def aggregate_departures(
    departures: DataFrame, *keys: str | Column, **extra_aggs: str
) -> DataFrame:
    """Compute ``COUNTERS`` and extra SQL aggregates by ``keys``. Requires the derived columns."""
    return aggregate(departures, *keys, **COUNTERS, **extra_aggs)


def roll_up(aggregates: DataFrame, *keys: str | Column, **extra_aggs: str) -> DataFrame:
    """Sum pre-aggregated counters to a coarser grain and compute any extra SQL aggregates."""
    return aggregate(
        aggregates, *keys, **{name: f"sum({name})" for name in COUNTERS}, **extra_aggs
    )


def aggregate_with_days_observed(departures: DataFrame, *keys: str) -> DataFrame:
    """Run :func:`aggregate_departures`, adding the count of local dates as ``days_observed``."""
    daily_agg = aggregate_departures(departures, *keys, "departure_date_local")
    return roll_up(daily_agg, *keys, days_observed="count(*)")


def expand_with_all_group(aggregates: DataFrame, column: str) -> DataFrame:
    """Add a copy of each row with ``column`` set to ``all``, so a roll-up includes the total."""
    return aggregates.withColumn(column, expr(f"explode(array({column}, '{ALL}'))"))


def expand_with_network_scope(df: DataFrame, station_col: str) -> DataFrame:
    """Emit each row with ``scope`` ``station``, and again as ``network`` with station ``all``.

    A placeholder row of nulls ensures that the network group exists even when the input is empty.
    """
    placeholder = df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "'network' AS scope"
    )
    exploded = df.selectExpr("*", "explode(array('station', 'network')) AS scope")
    scoped = exploded.unionByName(placeholder, allowMissingColumns=True)
    station = expr(f"IF(scope = 'station', {station_col}, '{ALL}')")
    return scoped.withColumn(station_col, station)


def mean_delay(output_col: str) -> Column:
    """Return the mean delay of non-cancelled trains in seconds, aliased as ``output_col``."""
    return expr(f"{MEAN_DELAY} AS {output_col}")


def pct_on_time(minutes: int) -> Column:
    """Return the on-time percentage of non-cancelled trains at a 2- or 6-minute threshold."""
    on_time = percentage(f"trains_on_time_{minutes}min", "trains_measured")
    return on_time.alias(f"pct_on_time_{minutes}min")


def pct_cancelled() -> Column:
    """Return the percentage of a group's departures that were cancelled."""
    return percentage("cancellations", "departures").alias("pct_cancelled")


def departures_per_day() -> Column:
    """Return departures per observed day, which normalises the raw count for polling coverage."""
    return rounded_ratio("departures", "days_observed").alias("departures_per_day")
