"""Track station names and coordinates as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    first,
    isnull,
    lag,
    last,
    lead,
    row_number,
    struct,
    zeroifnull,
)

from flapboard.operators.catalogue import extract_stations, parse_pulls
from flapboard.sources.changes import Append, Change, Replace
from flapboard.sources.schemas import CATALOGUE_PULLS, STATIONS, Table
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Folder, Source, Tables, open_tables
from flapboard.sources.warehouse import open_warehouse

TRACKED_COLUMNS = ("name", "standard_name", "latitude", "longitude")

STATION_HISTORY = Table(
    "station_history",
    """station_id string, version int, name string, standard_name string, latitude decimal(9,6),
    longitude decimal(9,6), run_id bigint, valid_from_utc timestamp_ntz,
    valid_to_utc timestamp_ntz, is_current boolean""",
)

# Catalogue pulls that have already been applied to the history.
HISTORY_PROCESSED_PULLS = Table(
    "station_history_receipts",
    "run_id bigint, started_utc timestamp_ntz",
    day_column="started_utc",
)


def build_station_history(
    spark: SparkSession, source: Source, warehouse: Folder | None = None
) -> DataFrame:
    """Apply unprocessed catalogue pulls to ``station_history`` and return the table.

    An existing station with no history is seeded from its stored values. A pull creates a version
    when it changes a name or coordinate; missing values and stations do not count as changes.
    """
    landed_pulls = open_tables(spark, source).read(CATALOGUE_PULLS)

    def plan_changes(tables: Tables) -> list[Change]:
        history = tables.read(STATION_HISTORY)
        new_stations = tables.read(STATIONS).join(history, "station_id", "left_anti")
        unprocessed = landed_pulls.join(
            tables.read(HISTORY_PROCESSED_PULLS), "run_id", "left_anti"
        )
        pulls = checkpoint_df(parse_pulls(unprocessed))
        if pulls.isEmpty() and new_stations.isEmpty():
            return []
        initial_versions = new_stations.selectExpr(
            "station_id", *TRACKED_COLUMNS, "first_seen_utc AS valid_from_utc"
        )
        current = history.where("is_current").unionByName(
            initial_versions, allowMissingColumns=True
        )
        versions = _build_scd2_versions(current, extract_stations(pulls))
        return [
            Replace(
                STATION_HISTORY, history.where("NOT is_current").unionByName(versions)
            ),
            Append(HISTORY_PROCESSED_PULLS, pulls),
        ]

    return (
        open_warehouse(spark, source, warehouse)
        .commit(plan_changes)
        .read(STATION_HISTORY)
    )


def _build_scd2_versions(
    current: DataFrame, catalogue_stations: DataFrame
) -> DataFrame:
    """Return the current versions and their successors, given one row per station per pull."""
    updates = catalogue_stations.selectExpr(
        "station_id",
        *TRACKED_COLUMNS,
        "run_id",
        "run_id AS step",
        "seen_utc AS valid_from_utc"
    )
    window = Window.partitionBy("station_id").orderBy(asc_nulls_first("step"))
    forward_filled = current.unionByName(updates, allowMissingColumns=True).withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in TRACKED_COLUMNS}
    )
    is_unchanged = (
        lag(struct(*TRACKED_COLUMNS)).over(window).eqNullSafe(struct(*TRACKED_COLUMNS))
    )
    changed_rows = forward_filled.withColumn("is_same", is_unchanged).where(
        "NOT is_same"
    )
    version_offset = zeroifnull(first("version").over(window) - 1)
    versions = changed_rows.withColumns(
        {
            "version": version_offset + row_number().over(window),
            "valid_from_utc": F.max("valid_from_utc").over(window),
        }
    )
    intervals = versions.withColumn("valid_to_utc", lead("valid_from_utc").over(window))
    return intervals.withColumn("is_current", isnull("valid_to_utc")).select(
        STATION_HISTORY.columns
    )
