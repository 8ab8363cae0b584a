"""Ingest polls for a list of stations and report the outcome for each station."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from flapboard.functions.frames import aggregate
from flapboard.jobs.ingest import ingest_polls, poll_targets, polls_of, unloaded
from flapboard.sources.schemas import (
    BOARD_POLLS,
    DEPARTURE_RECORDS,
    INGESTION_RUNS,
    STATIONS,
    Table,
)
from flapboard.sources.tables import Folder, Source, open_tables
from flapboard.sources.warehouse import open_warehouse

# Per-station results of the latest job run, including the distinct failure reasons.
STATION_OUTCOMES = Table("station_outcomes")

_RUN_AGGREGATES = {
    "runs": "count(*)",
    "runs_succeeded": "count_if(status = 'success')",
    "runs_failed": "count_if(status = 'failed')",
    "departures_returned": "sum(departures_returned)",
    "rows_inserted": "sum(rows_inserted)",
    "rows_updated": "sum(rows_updated)",
}

logger = logging.getLogger(__name__)


def ingest_station_list(
    spark: SparkSession,
    source: Source,
    warehouse: Folder | None = None,
    *,
    stations: list[str] | None = None,
) -> DataFrame:
    """Ingest pending polls for the given stations; return per-station counts and the job status.

    ``stations`` are IDs, UIC codes or names, defaulting to the hub names; unknown ones are matched
    verbatim. Other polls stay pending. If any poll fails, the status is ``partial``, successful
    polls remain committed, and the ``station_outcomes`` table records the failure reasons.
    """
    store = open_warehouse(spark, source, warehouse)
    tables_before = store.tables()
    hubs = tables_before.read(STATIONS).where("is_hub")
    targets = poll_targets(stations, hubs)
    polls = polls_of(targets, open_tables(spark, source).read(BOARD_POLLS), hubs)
    tables_after = ingest_polls(store, polls)

    new_runs = unloaded(tables_before, polls).select("run_id", "poll_target").distinct()
    run_stats = aggregate(
        tables_after.read(INGESTION_RUNS).join(new_runs, "run_id"),
        "poll_target",
        failure_reasons="concat_ws('; ', sort_array(collect_set(error_message)))",
        **_RUN_AGGREGATES,
    )
    station_key = col("station_id").alias("poll_target")
    row_counts = aggregate(
        tables_after.read(DEPARTURE_RECORDS), station_key, records_after="count(*)"
    )
    outcomes = targets.join(run_stats, "poll_target", "left").join(
        row_counts, "poll_target", "left"
    )
    status = expr("IF(runs_failed > 0, 'partial', 'ok')")
    outcomes = outcomes.fillna(0).fillna("").withColumn("station_status", status)
    outcomes = store.replace(STATION_OUTCOMES, outcomes)

    totals = aggregate(
        outcomes, **{name: f"nvl(sum({name}), 0)" for name in _RUN_AGGREGATES}
    )
    totals = totals.withColumn("job_status", status).first()
    logger.info("ingest of the station list: %s", totals.asDict())
    return outcomes.drop("failure_reasons").withColumn(
        "job_status", lit(totals.job_status)
    )
