"""Daily and monthly departure time series, zero-filled for periods with no observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from flapboard.functions.frames import aggregate, scalar_aggregate
from flapboard.operators.calendars import (
    FIRST_YEAR,
    LAST_YEAR,
    date_dimension,
    year_range,
)
from flapboard.operators.tallies import DISTINCT_DAYS
from flapboard.plans.departures import all_departures
from flapboard.sources.tables import Source, open_tables


def daily_departures_ytd(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR
) -> DataFrame:
    """Return the departure count and year-to-date total for every date in a range of years."""
    date_key = col("departure_date_local").alias("date_key")
    counts_df = aggregate(
        all_departures(open_tables(spark, source)), date_key, departures="count(*)"
    )
    daily_df = date_dimension(year_range(spark, first_year, last_year)).join(
        counts_df, "date_key", "left"
    )
    return daily_df.fillna(0, ["departures"]).selectExpr(
        "date_key",
        "is_capture_day",
        "departures > 0 AS was_observed",
        "departures",
        "sum(departures) OVER (PARTITION BY year_number ORDER BY date_key) AS departures_ytd",
    )


def monthly_departure_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly departure counts, daily rates and month-over-month change per station.

    Each station gets a row for every month in the table's date range.
    """
    month_index = expr(
        "year(departure_date_local) * 12 + month(departure_date_local) - 1"
    )
    departures_df = all_departures(open_tables(spark, source)).withColumn(
        "month", month_index
    )
    monthly_df = aggregate(
        departures_df,
        "station_id",
        "month",
        departures="count(*)",
        days_observed=DISTINCT_DAYS,
    )
    # A station's map has at most one entry per calendar month.
    station_maps_df = aggregate(
        monthly_df,
        "station_id",
        by_month="map_from_entries(array_agg(struct(month, struct(departures, days_observed))))",
    ).withColumn(
        "months", scalar_aggregate(departures_df, "sequence(min(month), max(month))")
    )
    filled_df = station_maps_df.selectExpr(
        "*", "posexplode(months) AS (position, month)"
    ).selectExpr(
        "station_id",
        "make_date(month DIV 12, month % 12 + 1, 1) AS first_day",
        "coalesce(by_month[month].departures, 0) AS departures",
        "coalesce(by_month[month].days_observed, 0) AS days_observed",
        "IF(position = 0, NULL, coalesce(by_month[month - 1].departures, 0)) AS previous",
    )
    return filled_df.selectExpr(
        "station_id",
        "date_format(first_day, 'yyyy-MM') AS year_month",
        "departures",
        "days_observed",
        "day(last_day(first_day)) AS days_in_month",
        "try_divide(departures, days_observed) AS per_observed_day",
        "departures / day(last_day(first_day)) AS per_calendar_day",
        "departures - previous AS change_from_previous",
    )
