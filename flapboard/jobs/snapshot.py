"""Publish a small star schema for BI tools and reconcile it with the warehouse."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flapboard.concurrency import run_concurrently
from flapboard.operators.calendars import date_dimension, hour_dimension, years_covering
from flapboard.operators.measures import evaluate_measures
from flapboard.plans.departures import all_departures
from flapboard.plans.operations import ingestion_health
from flapboard.plans.quality import data_quality_summary
from flapboard.plans.views import calendar_departures
from flapboard.sources.publishing import StagedOutput
from flapboard.sources.schemas import DATES, HOURS, Table
from flapboard.sources.tables import Folder, Source, open_tables

# The published schemas. Reports built on the snapshot depend on these columns and types.
DEPARTURES = Table(
    "departures",
    """record_id bigint, station_name string, station_country string, station_latitude double,
    station_longitude double, destination_name string, destination_country string,
    is_international boolean, platform_label string, platform_is_normal boolean,
    vehicle_name string, vehicle_type string, service_line string,
    scheduled_departure_local timestamp_ntz, date_key date, hour_of_day int, day_type string,
    peak_window string, delay_seconds int, delay_minutes double, delay_bucket string,
    delay_bucket_order int, is_on_time_2min boolean, is_on_time_6min boolean, is_canceled boolean,
    has_left boolean, occupancy string, observation_count int, delay_first_seen_s int,
    delay_growth_s bigint""",
)
FRESHNESS = Table(
    "freshness",
    """station_id string, station_name string, is_hub boolean, last_run_started_utc timestamp_ntz,
    last_run_status string, last_run_departures int, last_run_inserted int, last_run_updated int,
    last_run_duration_ms int, minutes_since_last_run bigint, is_stale boolean,
    failures_last_24h bigint, runs_last_24h bigint""",
)
DATA_QUALITY = Table(
    "data_quality",
    """row_count bigint, earliest_departure_local timestamp_ntz,
    latest_departure_local timestamp_ntz, distinct_dates bigint, distinct_stations bigint,
    platform_unknown bigint, pct_platform_unknown decimal(5,2), destination_missing bigint,
    occupancy_unknown bigint, pct_occupancy_unknown decimal(5,2), observed_once bigint,
    avg_observations decimal(12,2), confirmed_departed bigint""",
)

VERIFIED_MEASURES = (
    "departures",
    "on_time_2min",
    "on_time_6min",
    "mean_delay_min",
    "delay_minutes",
    "cancellations",
    "platform_changes",
)
TOLERANCE = 0.00005


class SnapshotSchemaChanged(ValueError):
    """Raised when the target's tables or columns differ from those being published."""


def publish_bi_snapshot(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    recreate: bool = False,
) -> DataFrame:
    """Create or refresh all five snapshot tables together; return the published departures.

    Each is a plain Parquet folder ``TARGET/NAME`` containing only the current snapshot. A refresh
    that would change the snapshot's tables or columns fails unless ``recreate`` is set.
    """
    tables = open_tables(spark, source)
    snapshot = StagedOutput(spark, target)
    years = years_covering(tables["departure_records"], "scheduled_departure_local")
    table_builders = {
        DEPARTURES: partial(calendar_departures, spark, tables),
        DATES: partial(date_dimension, years),
        HOURS: partial(hour_dimension, spark),
        FRESHNESS: partial(ingestion_health, spark, tables),
        DATA_QUALITY: partial(data_quality_summary, spark, tables),
    }
    if not recreate and not _matches_schema(snapshot, table_builders):
        raise SnapshotSchemaChanged(
            f"{target} has another shape; publish with recreate"
        )

    def stage_table(table: Table) -> None:
        snapshot.stage(table, table_builders[table]())

    run_concurrently(spark, [partial(stage_table, table) for table in table_builders])
    snapshot.switch(*snapshot.published())
    return snapshot.read(DEPARTURES)


def verify_bi_snapshot(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Reconcile the snapshot in ``target`` with all departure records on seven measures.

    Without a target, departures are first published to scratch space. The snapshot excludes records
    with unknown stations or vehicles, so these cause mismatches, as do missing or duplicate rows.
    """
    tables = open_tables(spark, source)
    snapshot = StagedOutput(spark, target)
    if target is None:
        snapshot.stage(DEPARTURES, calendar_departures(spark, tables))
        snapshot.switch()
    warehouse_measures = _compute_measures(all_departures(tables), "warehouse_value")
    snapshot_measures = _compute_measures(snapshot.read(DEPARTURES), "snapshot_value")
    is_close = f"abs(warehouse_value - snapshot_value) < {TOLERANCE}"
    return warehouse_measures.join(snapshot_measures, "measure").selectExpr(
        "*", f"coalesce({is_close}, warehouse_value <=> snapshot_value) AS agrees"
    )


def _matches_schema(snapshot: StagedOutput, tables: Iterable[Table]) -> bool:
    """Return whether every published table is in ``tables`` and matches its declared schema."""
    expected_types = {table.name: table.types for table in tables}
    return all(
        name in expected_types
        and dict(snapshot.read(Table(name)).dtypes) == expected_types[name]
        for name in snapshot.published()
    )


def _compute_measures(departures: DataFrame, value_column: str) -> DataFrame:
    totals = evaluate_measures(departures, names=VERIFIED_MEASURES)
    return totals.unpivot([], list(VERIFIED_MEASURES), "measure", value_column)
