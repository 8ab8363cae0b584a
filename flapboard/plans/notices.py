"""Reports on service alerts and the lead time of disruption announcements."""

from pyspark.sql import DataFrame, SparkSession

from flapboard.functions.clock import minutes_between
from flapboard.functions.frames import aggregate
from flapboard.operators.boards import alert_sightings
from flapboard.operators.merge import find_rejected_runs
from flapboard.sources.schemas import DEPARTURE_KEY
from flapboard.sources.scratch import materialize_keys
from flapboard.sources.tables import Source, open_tables


def service_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize affected departures, polls and first/last seen times per station and alert text."""
    return aggregate(
        alert_sightings(open_tables(spark, source)["board_polls"]),
        "station_id",
        "header",
        "description",
        departures="count(DISTINCT vehicle_id, scheduled_departure_utc)",
        polls="count(DISTINCT run_id)",
        first_seen_utc="min(seen_utc)",
        last_seen_utc="max(seen_utc)",
    )


def disruption_notice(
    spark: SparkSession, source: Source, *, short_minutes: int = 10
) -> DataFrame:
    """Summarize announcement lead times for cancellations and platform changes per station.

    ``short_notice`` counts disruptions first seen less than ``short_minutes`` before the scheduled
    departure, and ``withdrawn`` counts those reverted by a later run. Reads staged observations
    because departure records retain only the latest state.
    """
    staged_df = open_tables(spark, source)["staged_departures"]
    observations_df = staged_df.join(
        materialize_keys(find_rejected_runs(staged_df)), "run_id", "left_anti"
    ).selectExpr(
        "*",
        """stack(2, 'cancellation', is_canceled, 'platform change', NOT platform_is_normal)
           AS (disruption, is_shown)""",
    )
    announcements_df = aggregate(
        observations_df.where("is_shown IS NOT NULL"),
        *DEPARTURE_KEY,
        "disruption",
        announced_utc="min(seen_utc) FILTER (WHERE is_shown)",
        still_shown="max_by(is_shown, run_id)",
    ).where("announced_utc IS NOT NULL")
    notice_minutes = minutes_between("announced_utc", "scheduled_departure_utc")
    return aggregate(
        announcements_df.withColumn("notice", notice_minutes),
        "station_id",
        "disruption",
        announced="count(*)",
        avg_notice_minutes="avg(notice)",
        short_notice=f"count_if(notice < {short_minutes:d})",
        withdrawn="count_if(NOT still_shown)",
    )
