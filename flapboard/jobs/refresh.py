"""Run all loading jobs in order."""

from pyspark.sql import DataFrame, SparkSession

from flapboard.concurrency import run_concurrently
from flapboard.jobs.catalogue import seed_station_catalogue
from flapboard.jobs.ingest import ingest_board_polls
from flapboard.jobs.setup import set_up
from flapboard.jobs.status import health_snapshot, stats_snapshot
from flapboard.jobs.timetable import load_timetable_baseline
from flapboard.plans.operations import table_counts
from flapboard.sources.schemas import STORED_TABLES, Table
from flapboard.sources.tables import Folder, Source
from flapboard.sources.warehouse import open_warehouse

# Table row counts at the start of the in-progress refresh; empty between refreshes.
PENDING_REFRESH = Table("open_refresh", "table_name string, rows_before bigint")


class IngestNotIdempotent(RuntimeError):
    """Raised when re-ingesting the same polls changes the departure count."""


def refresh_warehouse(
    spark: SparkSession, source: Source, warehouse: Folder | None = None
) -> DataFrame:
    """Run setup, load the catalogue, polls and timetable, and write the stats and health reports.

    Returns each table's row count before and after. Polls are ingested twice to verify idempotency.
    Every stage is an idempotent commit, so an interrupted job can be rerun from the start.
    """
    store = open_warehouse(spark, source, warehouse)
    table_names = [table.name for table in STORED_TABLES]
    rows_before = store.tables().read(PENDING_REFRESH)
    if rows_before.isEmpty():
        row_counts = table_counts(spark, store.tables(), names=table_names)
        rows_before = store.replace(
            PENDING_REFRESH, row_counts.toDF(*PENDING_REFRESH.columns)
        )

    set_up(store)
    seed_station_catalogue(spark, source, store.folder)
    first_count, second_count = (
        ingest_board_polls(spark, source, store.folder).count() for _ in range(2)
    )
    if second_count != first_count:
        raise IngestNotIdempotent(
            f"the second ingest took {first_count} departures to {second_count}"
        )
    load_timetable_baseline(spark, source, store.folder)

    tables_after = store.tables()
    reports_folder = f"{store.folder}/_reports"
    run_concurrently(
        spark,
        [
            lambda: stats_snapshot(spark, tables_after, reports_folder),
            lambda: health_snapshot(spark, tables_after, reports_folder),
        ],
    )
    store.replace(PENDING_REFRESH, rows_before.limit(0))
    rows_after = table_counts(spark, tables_after, names=table_names).toDF(
        "table_name", "rows_after"
    )
    return rows_before.join(rows_after, "table_name")
