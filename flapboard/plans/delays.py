"""Reports on how delays change between a departure's first and latest observation.

These reports describe what the boards announced, so their averages include cancelled trains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from flapboard.functions.clock import minutes_between
from flapboard.functions.frames import aggregate, join_summary, scalar_aggregate
from flapboard.functions.ratios import percentage, rounded_ratio
from flapboard.operators.derived import DETERIORATION_S, ON_TIME_S, is_plausible_delay
from flapboard.operators.lookups import with_destination
from flapboard.operators.tallies import DISTINCT_DAYS, pct_on_time, aggregate_departures
from flapboard.plans.departures import all_departures, reportable_departures
from flapboard.sources.schemas import DEPARTURE_KEY
from flapboard.sources.tables import Source, open_tables

# A delay that changes by no more than this is considered stable.
STABLE_DELAY_THRESHOLD_S = 60

_TRAJECTORY = f"""
    CASE WHEN observation_count = 1 THEN 'seen once (no revision possible)'
         WHEN delay_growth_s > {DETERIORATION_S} THEN 'deteriorated by 5+ min'
         WHEN delay_growth_s > {STABLE_DELAY_THRESHOLD_S} THEN 'deteriorated by 1-5 min'
         WHEN delay_growth_s < -{STABLE_DELAY_THRESHOLD_S} THEN 'recovered'
         ELSE 'held steady' END
"""


def delay_trajectories(spark: SparkSession, source: Source) -> DataFrame:
    """Return departure counts and mean first and final delays for each delay trajectory."""
    departures = all_departures(open_tables(spark, source))
    return aggregate_departures(
        departures, expr(_TRAJECTORY).alias("trajectory")
    ).select(
        "trajectory",
        "departures",
        percentage("departures", "sum(departures) OVER ()").alias("pct_of_all"),
        rounded_ratio("first_delay_sum", "departures", scale=1).alias(
            "avg_first_delay_s"
        ),
        rounded_ratio("delay_sum", "departures", scale=1).alias("avg_final_delay_s"),
        rounded_ratio("observation_sum", "departures").alias("avg_observations"),
    )


def worst_deteriorations(
    spark: SparkSession,
    source: Source,
    *,
    min_growth_s: int = DETERIORATION_S,
    limit: int = 25,
) -> DataFrame:
    """Return the departures whose delay grew most, with their first observation's lead time."""
    tables = open_tables(spark, source)
    worst = (
        reportable_departures(tables)
        .where((col("observation_count") > 1) & (col("delay_growth_s") > min_growth_s))
        .orderBy(desc("delay_growth_s"), "record_id")
        .limit(limit)
    )
    return with_destination(worst, tables["stations"]).select(
        "record_id",
        "station_name",
        "vehicle_name",
        "destination_name",
        "scheduled_departure_local",
        expr("delay_first_seen_s / 60 AS first_reported_delay_min"),
        col("delay_minutes").alias("final_delay_min"),
        expr("delay_growth_s / 60 AS growth_min"),
        "observation_count",
        minutes_between("first_seen_utc", "scheduled_departure_utc").alias(
            "minutes_of_notice"
        ),
        "is_canceled",
    )


def repeat_offenders(
    spark: SparkSession,
    source: Source,
    *,
    min_days: int = 2,
    min_observations: int = 2,
    limit: int = 20,
) -> DataFrame:
    """Return the services with the highest mean delay at a station over several days.

    Recurring delays suggest a timetable problem rather than a one-off disruption.
    """
    tables = open_tables(spark, source)
    keys = ("vehicle_name", "vehicle_type", "station_name", "destination_name")
    service_agg = aggregate_departures(
        with_destination(reportable_departures(tables), tables["stations"]),
        *keys,
        days_seen=DISTINCT_DAYS,
        worst_delay_s="max(delay_seconds)",
    ).where((col("days_seen") >= min_days) & (col("departures") >= min_observations))
    metrics = service_agg.select(
        *keys,
        col("departures").alias("observations"),
        "days_seen",
        rounded_ratio("delay_sum", "departures", scale=1).alias("avg_delay_s"),
        "worst_delay_s",
        col("cancellations").alias("times_cancelled"),
        pct_on_time(6),
    )
    return metrics.orderBy(desc("avg_delay_s"), *keys).limit(limit)


def occupancy_vs_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Return delay and punctuality for each reported occupancy level."""
    departures = all_departures(open_tables(spark, source))
    occupancy_agg = aggregate_departures(
        departures, expr("coalesce(occupancy, 'not reported') AS occupancy")
    )
    return occupancy_agg.withColumn(
        "total", scalar_aggregate(departures, "count(*)")
    ).select(
        "occupancy",
        "departures",
        percentage("departures", "total").alias("pct_of_all"),
        rounded_ratio("delay_sum", "departures", scale=1).alias("avg_delay_s"),
        pct_on_time(6),
    )


def announced_delay_accuracy(
    spark: SparkSession, source: Source, *, step_minutes: int = 15
) -> DataFrame:
    """Compare announced delays with those confirmed at departure, per station and lead time.

    A departure is confirmed if its last plausible observation shows it departed and not cancelled.
    Its earlier non-cancelled observations are the readings, bucketed by lead time before the
    scheduled departure, rounded down to a multiple of ``step_minutes``. A negative bias means that
    early readings underestimate the delay.
    """
    staged = open_tables(spark, source)["staged_departures"]
    plausible = staged.where(is_plausible_delay(col("delay_seconds")))
    final_delays = aggregate(
        plausible,
        *DEPARTURE_KEY,
        last_run_id="max(run_id)",
        final_delay_s="max_by(IF(has_left AND NOT is_canceled, delay_seconds, NULL), run_id)",
    ).where("final_delay_s IS NOT NULL")
    lead_s = "CAST(CAST(scheduled_departure_utc - seen_utc AS INTERVAL SECOND) AS DECIMAL(20,6))"
    announced = plausible.where("NOT is_canceled").selectExpr(
        *DEPARTURE_KEY,
        "run_id",
        "delay_seconds",
        f"bigint(floor({lead_s} / {60 * step_minutes:d})) * {step_minutes:d} AS lead_min",
    )
    readings = join_summary(
        announced.distinct(), final_delays, list(DEPARTURE_KEY), "inner"
    )
    return aggregate(
        readings.where("run_id < last_run_id"),
        "station_id",
        "lead_min",
        readings="count(*)",
        departures="count(DISTINCT vehicle_id, scheduled_departure_utc)",
        bias_s="avg(delay_seconds - final_delay_s)",
        mean_abs_error_s="avg(abs(delay_seconds - final_delay_s))",
        announced_on_time=f"avg(int(delay_seconds < {ON_TIME_S}))",
        final_on_time=f"avg(int(final_delay_s < {ON_TIME_S}))",
    )
