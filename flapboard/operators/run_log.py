"""Build run log entries and derive each station's data freshness from the log."""

from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from flapboard.functions.clock import minutes_between, timestamp_ntz_literal, utc_now
from flapboard.functions.frames import aggregate, scalar_aggregate, within_range_of
from flapboard.operators.derived import MAX_DELAY_S, MIN_DELAY_S
from flapboard.operators.hubs import with_requested_hub
from flapboard.sources.schemas import INGESTION_RUNS

CATALOGUE_REQUEST = "__station_catalogue__"
STALE_AFTER_MINUTES = 60

FAILURE_MESSAGES = {
    "http_error": "the feed gave no answer or an error status",
    "bad_json": "the payload is not a JSON object",
    "no_station": "the payload does not say which station it describes",
    "delay_range": f"a delay lies outside {MIN_DELAY_S}..{MAX_DELAY_S} seconds",
}

_POLL_COLUMNS = (
    "run_id",
    "trigger_source",
    "invocation_id",
    "requested_station",
    "started_utc",
    "api_status_code",
)


def get_successful_run_ids(log: DataFrame) -> DataFrame:
    """Return the IDs of successful runs."""
    return log.where("status = 'success'").select("run_id")


def build_running_entries(polls: DataFrame) -> DataFrame:
    """Build entries with status ``running``, which remain in the log if the load never finishes."""
    return _to_run_log_schema(
        polls.selectExpr(*_POLL_COLUMNS, "'running' AS status").distinct()
    )


def build_validated_entries(parsed_polls: DataFrame, stations: DataFrame) -> DataFrame:
    """Build partial entries for parsed polls, with the fields that do not depend on the merge.

    A failed poll without a station ID is attributed to the requested hub, so that the failure
    appears in that hub's health metrics.
    """
    success_entries = parsed_polls.where("failure IS NULL").selectExpr(
        *_POLL_COLUMNS,
        "station_id",
        "feed_timestamp_utc",
        "departures_returned",
        "duplicates_dropped + unusable_dropped AS rows_skipped",
        "stations_named AS stations_upserted",
        "vehicles_named AS vehicles_upserted",
        "'success' AS status",
    )

    failed_polls = with_requested_hub(
        parsed_polls.where("failure IS NOT NULL"), stations.where("is_hub")
    )
    when_clauses = " ".join(
        f"WHEN '{code}' THEN '{message}'" for code, message in FAILURE_MESSAGES.items()
    )
    failure_entries = failed_polls.selectExpr(
        *_POLL_COLUMNS,
        "coalesce(station_id, hub.station_id) AS station_id",
        "departures_returned",
        "'failed' AS status",
        f"concat(failure, ': ', CASE failure {when_clauses} END) AS error_message",
    )
    return success_entries.unionByName(failure_entries, allowMissingColumns=True)


def build_final_entries(
    validated_entries: DataFrame,
    merge_counts: DataFrame,
    load_started: datetime,
    run_count: int,
) -> DataFrame:
    """Build a load's final entries by adding each run's insert and update counts and timing."""
    count_cols = [
        "rows_inserted",
        "rows_updated",
        "stations_upserted",
        "vehicles_upserted",
    ]
    entries = validated_entries.join(merge_counts, "run_id", "left").fillna(
        0, count_cols
    )
    return _to_run_log_schema(_with_finish_time(entries, load_started, run_count))


def build_corrected_entries(log: DataFrame, recomputed_records: DataFrame) -> DataFrame:
    """Reclassify logged inserts as updates where a late-arriving run observed the record first."""
    reassigned = recomputed_records.where("first_seen_run_id < first_run_before")
    reassigned_counts = aggregate(
        reassigned, col("first_run_before").alias("run_id"), lost="count(*)"
    )
    entries = log.where(within_range_of(reassigned_counts, "run_id")).join(
        reassigned_counts, "run_id"
    )
    corrections = {
        "rows_inserted": "rows_inserted - lost",
        "rows_updated": "rows_updated + lost",
    }
    return _to_run_log_schema(
        entries.withColumns({name: expr(sql) for name, sql in corrections.items()})
    )


def build_catalogue_entries(
    pulls: DataFrame, trigger_source: str, load_started: datetime
) -> DataFrame:
    """Build entries for parsed catalogue pulls, each with its number of upserted stations."""
    entries = pulls.withColumn("trigger_source", lit(trigger_source)).selectExpr(
        "run_id",
        "trigger_source",
        f"'{CATALOGUE_REQUEST}' AS requested_station",
        "started_utc",
        "0 AS departures_returned",
        "0 AS rows_inserted",
        "0 AS rows_updated",
        "coalesce(array_size(stations), 0) AS stations_upserted",
        "0 AS vehicles_upserted",
        "'success' AS status",
    )
    return _to_run_log_schema(_with_finish_time(entries, load_started, pulls.count()))


def resolve_check_time(log: DataFrame, now: datetime | None) -> Column:
    """Return ``now``, defaulting to the latest run's start time to keep reports reproducible."""
    return (
        scalar_aggregate(log, "max(started_utc)")
        if now is None
        else timestamp_ntz_literal(now)
    )


def with_staleness(stations: DataFrame, now: Column) -> DataFrame:
    """Add ``minutes_since_last_run`` and ``is_stale``, based on ``last_run_started_utc``."""
    elapsed_minutes = minutes_between("last_run_started_utc", "now_utc")
    return (
        stations.withColumn("now_utc", now)
        .withColumn("minutes_since_last_run", elapsed_minutes)
        .withColumn("is_stale", col("minutes_since_last_run") > STALE_AFTER_MINUTES)
        .drop("now_utc")
    )


def _with_finish_time(
    entries: DataFrame, load_started: datetime, run_count: int
) -> DataFrame:
    """Add the finish time and a duration, split evenly across runs to sum to the load's total."""
    now = utc_now()
    ms_per_run = ceil((now - load_started).total_seconds() * 1000 / max(run_count, 1))
    return entries.withColumns(
        {
            "finished_utc": greatest("started_utc", timestamp_ntz_literal(now)),
            "duration_ms": lit(ms_per_run),
        }
    )


def _to_run_log_schema(df: DataFrame) -> DataFrame:
    """Cast ``df`` to the run log schema, filling missing columns with null."""
    return df.selectExpr(
        *(
            f"CAST({name if name in df.columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in INGESTION_RUNS.types.items()
        )
    )
