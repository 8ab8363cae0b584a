"""Monitor the run log for stations with stale data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flapboard.functions.clock import is_on_dates
from flapboard.functions.frames import aggregate, scalar_aggregate, within_range_of
from flapboard.operators.run_log import with_staleness
from flapboard.sources.changes import Change, Replace, Upsert
from flapboard.sources.schemas import INGESTION_RUNS, Table
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Source, Tables, open_tables
from flapboard.sources.warehouse import Warehouse
from flapboard.streaming.landing import (
    DEFAULT_NUM_BATCHES,
    Landing,
    split_into_batches,
    replay,
)

STATION_FRESHNESS = Table(
    "station_freshness",
    """station_id string, last_run_id bigint, last_run_started_utc timestamp_ntz,
    last_run_status string, last_success_utc timestamp_ntz, runs bigint, failed_runs bigint,
    minutes_since_last_run bigint, is_stale boolean""",
)

# The highest-precedence log entry of each run, and those entries aggregated by station and day.
WATCHED_RUNS = Table(
    "watched_runs",
    "run_id bigint, started_utc timestamp_ntz, station_id string, status string",
    key=("run_id",),
    day_column="started_utc",
)
STATION_RUN_DAYS = Table(
    "station_run_days",
    """station_id string, started_on date,
    latest struct<last_run_started_utc:timestamp_ntz,last_run_id:bigint,last_run_status:string>,
    last_success_utc timestamp_ntz, runs bigint, failed_runs bigint""",
    day_column="started_on",
)

_TOTALS = {
    "latest": "max(latest)",
    "last_success_utc": "max(last_success_utc)",
    "runs": "sum(runs)",
    "failed_runs": "sum(failed_runs)",
}


def start_freshness_tracking(landing: Landing, store: Warehouse) -> StreamingQuery:
    """Start a stream that updates ``station_freshness`` from log entries arriving in any order.

    Entries are deduplicated by run: a finished entry supersedes a running one, and a success
    supersedes a failure. Every batch rewrites all stations, because the latest run of any station
    advances the reference time and can make another station stale.
    """
    return landing.start(INGESTION_RUNS, store, _plan_batch, "freshness_tracking")


def stream_station_freshness(
    spark: SparkSession, source: Source, *, waves: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the run log and return each station's latest run, latest success and staleness."""
    batches = split_into_batches(
        open_tables(spark, source).read(INGESTION_RUNS), "started_utc", waves
    )
    return replay(batches, Warehouse(spark), start_freshness_tracking).read(
        STATION_FRESHNESS
    )


def _plan_batch(tables: Tables, batch: DataFrame) -> list[Change]:
    candidates_df = tables.read(WATCHED_RUNS).where(within_range_of(batch, "run_id"))
    entries_df = candidates_df.join(batch, "run_id", "left_semi").union(
        batch.select(WATCHED_RUNS.columns)
    )
    status_rank_expr = "int(status != 'running') + int(status = 'success') AS progress"
    top_entry_expr = f"max(struct({status_rank_expr}, started_utc, station_id, status))"
    deduped_df = aggregate(entries_df, "run_id", entry=top_entry_expr).select(
        "run_id", "entry.*"
    )
    runs_df, affected_days = Upsert(WATCHED_RUNS, deduped_df.drop("progress")).outcome(
        tables
    )

    run_metrics_df = runs_df.selectExpr(
        "station_id",
        "CAST(started_utc AS DATE) AS started_on",
        f"CAST((started_utc, run_id, status) AS {STATION_RUN_DAYS.types['latest']}) AS latest",
        "IF(status = 'success', started_utc, NULL) AS last_success_utc",
        "1 AS runs",
        "int(status = 'failed') AS failed_runs",
    )
    recomputed_df = checkpoint_df(
        aggregate(run_metrics_df, "station_id", "started_on", **_TOTALS)
    )
    unchanged_df = tables.read(STATION_RUN_DAYS).where(
        ~is_on_dates("started_on", affected_days)
    )
    stations_df = aggregate(unchanged_df.union(recomputed_df), "station_id", **_TOTALS)
    stations_df = stations_df.select("*", "latest.*")
    # Runs without a station get no freshness row, but still advance the reference time.
    as_of = scalar_aggregate(stations_df, "max(last_run_started_utc)")
    return [
        Replace(WATCHED_RUNS, runs_df, affected_days),
        Replace(STATION_RUN_DAYS, recomputed_df, affected_days),
        Replace(
            STATION_FRESHNESS,
            with_staleness(stations_df.dropna(subset="station_id"), as_of),
        ),
    ]
