"""Queries that build the dataset for each report page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flapboard.functions.frames import optional_isin
from flapboard.operators import pages
from flapboard.operators.lookups import with_destination
from flapboard.operators.measures import MEASURES, evaluate_measures, measure_columns
from flapboard.operators.tallies import aggregate_departures
from flapboard.plans.departures import (
    all_departures,
    departures_wide,
    reportable_departures,
    aggregate_reportable_departures,
)
from flapboard.sources.tables import Source, open_tables


def custom_measures(
    spark: SparkSession,
    source: Source,
    *,
    by: list[str] | None = None,
    where: str | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """Evaluate the named measures (all by default) over the wide departures view.

    ``by`` lists the grouping columns, and ``where`` is an optional SQL predicate.
    """
    departures_df = departures_wide(spark, source)
    return evaluate_measures(departures_df, by or (), where, names or tuple(MEASURES))


def measure_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute all sixteen measures for the network and for each station name."""
    return pages.scorecard_page(reportable_departures(open_tables(spark, source)))


def rush_hour_matrix(
    spark: SparkSession, source: Source, *, station: str | None = None
) -> DataFrame:
    """Return volume and delay for all 24 hours of each day type, including empty hours."""
    return pages.rush_hour_page(
        reportable_departures(open_tables(spark, source), station)
    )


def train_class_delay_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total and per-train delay by train class. The two rank classes very differently."""
    return pages.train_class_page(
        aggregate_reportable_departures(open_tables(spark, source), "day_type")
    )


def platform_congestion(
    spark: SparkSession,
    source: Source,
    *,
    station: str | None = None,
    classes: list[str] | None = None,
) -> DataFrame:
    """Compute load, delay and the share of international trains per platform.

    The share is included because international trains carry in delay from other networks.
    ``classes`` filters trains by class label.
    """
    tables = open_tables(spark, source)
    totals_df = aggregate_reportable_departures(
        tables, "platform_label", "destination_station_id", stations=station
    )
    filtered_df = totals_df.where(optional_isin("vehicle_type", classes))
    return pages.platforms_page(with_destination(filtered_df, tables["stations"]))


def hub_comparison_slices(
    spark: SparkSession, source: Source, *, names: list[str] | None = None
) -> DataFrame:
    """Compare stations for each combination of day type and peak window, including ``all`` totals.

    ``names`` filters the result by station name. Delay shares remain relative to the whole network.
    """
    totals_df = aggregate_reportable_departures(
        open_tables(spark, source), "day_type", "peak_window"
    )
    return pages.hubs_page(totals_df).where(optional_isin("station_name", names))


def delay_evolution_by_bucket(spark: SparkSession, source: Source) -> DataFrame:
    """Build the network delay histogram with each bucket's delay growth since first observation."""
    group_keys = ("delay_bucket", "delay_bucket_order")
    return aggregate_departures(
        all_departures(open_tables(spark, source)), *group_keys
    ).select(
        *group_keys,
        "departures",
        expr("departures / sum(departures) OVER () AS share_of_departures"),
        *measure_columns("delay_growth_s", "deteriorated_5min"),
    )


def destination_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate volume, delay and cancellations by destination name (null if unknown)."""
    tables = open_tables(spark, source)
    totals_df = aggregate_reportable_departures(tables, "destination_station_id")
    return pages.destinations_page(with_destination(totals_df, tables["stations"]))
