"""Operational reports for monitoring the ingestion pipeline."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from flapboard.functions.clock import truncate_to_hour
from flapboard.functions.frames import aggregate
from flapboard.functions.ratios import rounded_ratio
from flapboard.operators.lookups import with_station
from flapboard.operators.run_log import resolve_check_time, with_staleness
from flapboard.sources.tables import Source, open_tables

MAX_RECENT_RUNS = 200

INGESTED_TABLES = (
    "stations",
    "platforms",
    "vehicles",
    "vehicle_types",
    "departure_records",
    "ingestion_runs",
)


def table_counts(
    spark: SparkSession, source: Source, *, names: list[str] | None = None
) -> DataFrame:
    """Count the rows in each named table, defaulting to the tables written by ingestion."""
    tables = open_tables(spark, source)
    count_dfs = (
        tables[name].select(
            lit(name).alias("table_name"), expr("count(*) AS row_count")
        )
        for name in names or INGESTED_TABLES
    )
    return reduce(DataFrame.union, count_dfs)


def ingestion_health(
    spark: SparkSession, source: Source, *, now: datetime | None = None
) -> DataFrame:
    """Return each station's latest run, staleness, and run and failure counts for the last 24 hours.

    ``now`` is in UTC and defaults to the start time of the latest run.
    """
    tables = open_tables(spark, source)
    run_log_df = tables["ingestion_runs"]
    checked_at = resolve_check_time(run_log_df, now)
    is_recent = col("started_utc") > checked_at - expr("INTERVAL 24 HOURS")
    station_stats_df = aggregate(
        run_log_df.where("station_id IS NOT NULL").withColumn("is_recent", is_recent),
        "station_id",
        latest="""max(struct(
            started_utc AS last_run_started_utc, run_id, status AS last_run_status,
            departures_returned AS last_run_departures, rows_inserted AS last_run_inserted,
            rows_updated AS last_run_updated, duration_ms AS last_run_duration_ms))""",
        failures_last_24h="count_if(is_recent AND status = 'failed')",
        runs_last_24h="count_if(is_recent)",
    ).select("*", "latest.*")
    return with_station(
        with_staleness(station_stats_df, checked_at), tables["stations"], "left"
    ).select(
        "station_id",
        "station_name",
        col("station_is_hub").alias("is_hub"),
        "last_run_started_utc",
        "last_run_status",
        "last_run_departures",
        "last_run_inserted",
        "last_run_updated",
        "last_run_duration_ms",
        "minutes_since_last_run",
        "is_stale",
        "failures_last_24h",
        "runs_last_24h",
    )


def recent_runs(spark: SparkSession, source: Source, *, limit: int = 20) -> DataFrame:
    """Return the latest run log entries, with ``limit`` clamped between 1 and 200."""
    run_log_df = open_tables(spark, source)["ingestion_runs"].select(
        "run_id",
        "trigger_source",
        "requested_station",
        "station_id",
        "status",
        "api_status_code",
        "departures_returned",
        "rows_inserted",
        "rows_updated",
        "rows_skipped",
        "duration_ms",
        "started_utc",
        "finished_utc",
        "error_message",
    )
    return run_log_df.orderBy(desc("run_id")).limit(min(max(limit, 1), MAX_RECENT_RUNS))


def run_totals_by_trigger(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the run log by trigger source.

    A high update-to-insert ratio means that polls are revising existing records.
    """
    totals_df = aggregate(
        open_tables(spark, source)["ingestion_runs"],
        "trigger_source",
        runs="count(*)",
        rows_inserted="sum(rows_inserted)",
        rows_updated="sum(rows_updated)",
        rows_skipped="sum(rows_skipped)",
        failed_runs="count_if(status = 'failed')",
        total_ms="sum(duration_ms)",
        timed_runs="count(duration_ms)",
    )
    avg_duration = rounded_ratio("total_ms", "timed_runs", scale=1)
    return totals_df.withColumn("avg_duration_ms", avg_duration).drop(
        "total_ms", "timed_runs"
    )


def invocation_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each ingestion invocation across its stations.

    The status is ``ok`` if every poll succeeded and ``partial`` otherwise.
    """
    sum_columns = (
        "departures_returned",
        "rows_inserted",
        "rows_updated",
        "duration_ms",
    )
    return aggregate(
        open_tables(spark, source)["ingestion_runs"].where("invocation_id IS NOT NULL"),
        "invocation_id",
        "trigger_source",
        started_utc="min(started_utc)",
        stations_polled="count(*)",
        stations_succeeded="count_if(status = 'success')",
        stations_failed="count_if(status != 'success')",
        **{column: f"coalesce(sum({column}), 0)" for column in sum_columns},
        status="IF(every(status = 'success'), 'ok', 'partial')",
    )


def polling_outages(
    spark: SparkSession, source: Source, *, min_failures: int = 1
) -> DataFrame:
    """Group each station's consecutive failed polls into outages, with the recovery time if any.

    No board data was collected for the station during an outage. Each failed run is assigned to
    the station's first successful run that started at or after it. The lookup runs within each
    hour first and then across later hours, so no single task processes a station's entire log.
    """
    run_log_df = open_tables(spark, source)["ingestion_runs"]
    runs_df = run_log_df.where(
        "station_id IS NOT NULL AND status IN ('success', 'failed')"
    ).select(
        "station_id",
        "started_utc",
        truncate_to_hour("started_utc").alias("hour"),
        expr("IF(status = 'success', started_utc, NULL) AS success_utc"),
    )
    next_success_in_hour = "min(success_utc) OVER (PARTITION BY station_id, hour ORDER BY started_utc DESC)"
    segments_df = aggregate(
        runs_df.withColumn("ended_utc", expr(next_success_in_hour)),
        "station_id",
        "hour",
        "ended_utc",
        first_start="min(started_utc)",
        first_failure="min(started_utc) FILTER (WHERE success_utc IS NULL)",
        last_failure="max(started_utc) FILTER (WHERE success_utc IS NULL)",
        failures="count_if(success_utc IS NULL)",
    )
    next_success = (
        "min(ended_utc) OVER (PARTITION BY station_id ORDER BY first_start DESC)"
    )
    outages_df = aggregate(
        segments_df.withColumn("recovered_utc", expr(next_success)).where(
            "failures > 0"
        ),
        "station_id",
        "recovered_utc",
        first_failure_utc="min(first_failure)",
        last_failure_utc="max(last_failure)",
        failed_runs="sum(failures)",
    )
    return outages_df.where(col("failed_runs") >= min_failures).select(
        "station_id",
        "first_failure_utc",
        "last_failure_utc",
        "failed_runs",
        "recovered_utc",
    )
