"""Date and hour dimensions, which let reports include periods with no observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, year

from flapboard.operators.derived import peak_window_sql, window_number_sql

FIRST_YEAR = 2026
LAST_YEAR = 2027

# The local hours in which the scheduler polls the boards on weekdays.
SAMPLED_HOURS = (6, 7, 8, 9, 16, 17, 18, 19)


def year_range(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Return a single row with ``first_year`` and ``last_year`` for :func:`date_dimension`."""
    bounds = (lit(first_year).alias("first_year"), lit(last_year).alias("last_year"))
    return spark.range(0, 1, numPartitions=1).select(*bounds)


def years_covering(
    df: DataFrame,
    date_col: Column | str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return a :func:`year_range` extended to cover every ``date_col`` value in ``df``."""
    return df.agg(
        least(year(F.min(date_col)), lit(first_year)).alias("first_year"),
        greatest(year(F.max(date_col)), lit(last_year)).alias("last_year"),
    )


def date_dimension(years: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day in the year range."""
    days = years.selectExpr(
        "explode(sequence(first_year, last_year)) AS year"
    ).selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date_key"
    )
    return days.selectExpr(
        "date_key",
        "year(date_key) AS year_number",
        "quarter(date_key) AS quarter_number",
        "month(date_key) AS month_number",
        "day(date_key) AS day_of_month",
        "weekday(date_key) + 1 AS day_of_week_iso",
        "weekofyear(date_key) AS iso_week",
        "date_format(date_key, 'MMMM') AS month_name",
        "date_format(date_key, 'MMM') AS month_short",
        "date_format(date_key, 'EEEE') AS day_name",
        "date_format(date_key, 'EEE') AS day_short",
        "date_format(date_key, 'yyyy-MM') AS year_month",
        "year(date_key) * 100 + month(date_key) AS year_month_sort",
        "weekday(date_key) >= 5 AS is_weekend",
        "weekday(date_key) < 5 AS is_capture_day",
    )


def hour_dimension(spark: SparkSession) -> DataFrame:
    """Build the hour dimension, with one row per hour of the day."""
    hours = spark.range(0, 24, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS hour_of_day"
    )
    return hours.selectExpr(
        "hour_of_day",
        "format_string('%02d:00', hour_of_day) AS hour_label",
        f"{peak_window_sql('hour_of_day')} AS peak_window",
        f"{window_number_sql('hour_of_day')} AS window_sort",
        f"hour_of_day IN {SAMPLED_HOURS} AS is_sampled",
    )
