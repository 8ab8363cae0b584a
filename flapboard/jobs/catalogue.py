"""Load the feed's station catalogue so the dimension includes stations not seen on any board."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flapboard.functions.clock import utc_now
from flapboard.functions.frames import join_summary
from flapboard.jobs.dimensions import plan_dimension_upsert
from flapboard.operators.catalogue import extract_stations, parse_pulls
from flapboard.operators.hubs import with_requested_hub
from flapboard.operators.run_log import build_catalogue_entries
from flapboard.sources.changes import Append, Change, Upsert
from flapboard.sources.literals import literal_df
from flapboard.sources.schemas import (
    BOARD_POLLS,
    CATALOGUE_PULLS,
    INGESTION_RUNS,
    STATIONS,
    Table,
)
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Folder, Source, Tables, open_tables
from flapboard.sources.warehouse import open_warehouse

# Tracks every processed pull so a rerun cannot overwrite later corrections from board data.
PROCESSED_CATALOGUE_PULLS = Table(
    "catalogue_receipts",
    "run_id bigint, started_utc timestamp_ntz, is_readable boolean",
    day_column="started_utc",
)


def seed_station_catalogue(
    spark: SparkSession,
    source: Source,
    warehouse: Folder | None = None,
    *,
    hubs: list[str] | None = None,
    trigger_source: str = "local",
) -> DataFrame:
    """Upsert stations from new catalogue pulls, flag hubs, log each pull, and return all stations.

    ``hubs`` identifies stations by id, UIC code or name. It defaults to the stations requested by
    id in timer-triggered polls.
    """
    source_tables = open_tables(spark, source)
    started_at = utc_now()

    def plan_changes(tables: Tables) -> list[Change]:
        processed_df = tables.read(PROCESSED_CATALOGUE_PULLS)
        unprocessed_df = source_tables.read(CATALOGUE_PULLS).join(
            processed_df, "run_id", "left_anti"
        )
        pulls_df = checkpoint_df(parse_pulls(unprocessed_df))
        if pulls_df.isEmpty():
            return []
        stations_df = extract_stations(pulls_df)
        hub_ids_df = _resolve_hub_ids(hubs, stations_df, source_tables).withColumn(
            "is_hub", lit(True)
        )
        flagged_df = join_summary(stations_df, hub_ids_df, "station_id").fillna(
            False, ["is_hub"]
        )
        readable_df = pulls_df.where("is_readable")
        return [
            plan_dimension_upsert(tables, STATIONS, flagged_df),
            Upsert(
                INGESTION_RUNS,
                build_catalogue_entries(readable_df, trigger_source, started_at),
            ),
            Append(PROCESSED_CATALOGUE_PULLS, pulls_df),
        ]

    return open_warehouse(spark, source, warehouse).commit(plan_changes).read(STATIONS)


def _resolve_hub_ids(
    hubs: list[str] | None, stations_df: DataFrame, source_tables: Tables
) -> DataFrame:
    if hubs is None:
        timer_polls_df = source_tables.read(BOARD_POLLS).where(
            "trigger_source = 'timer'"
        )
        return timer_polls_df.selectExpr("requested_station AS station_id").distinct()
    requests_df = literal_df(
        source_tables.spark, [(hub,) for hub in hubs], "requested_station string"
    )
    return (
        with_requested_hub(requests_df, stations_df).select("hub.station_id").distinct()
    )
