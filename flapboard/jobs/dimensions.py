"""Upsert individual dimensions from all parseable board polls, without loading departures."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flapboard.concurrency import run_concurrently
from flapboard.operators.boards import (
    parse_polls,
    platform_offers,
    station_offers,
    vehicle_offers,
)
from flapboard.operators.dimensions import (
    find_new_vehicle_types,
    merge_offers,
    with_stream_lineage,
)
from flapboard.sources.changes import Change, ChangeResult
from flapboard.sources.schemas import (
    BOARD_POLLS,
    PLATFORMS,
    STATIONS,
    VEHICLES,
    VEHICLE_TYPES,
    Table,
)
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Folder, Source, Tables, open_tables
from flapboard.sources.warehouse import Warehouse, open_warehouse

# Maps each dimension to the function that extracts its candidate rows from parsed polls.
BOARD_CANDIDATE_EXTRACTORS = {
    STATIONS: station_offers,
    VEHICLE_TYPES: vehicle_offers,
    VEHICLES: vehicle_offers,
    PLATFORMS: platform_offers,
}


@dataclass(frozen=True, eq=False)
class _DimensionMerge(Change):
    """Overwrite the dimension with ``rows``, unless there are no candidate rows in ``offers``."""

    offers: DataFrame

    def outcome(self, tables: Tables) -> ChangeResult:
        return self.rows, () if self.offers.isEmpty() else None


def extract_dimension_candidates(parsed_polls: DataFrame) -> dict[Table, DataFrame]:
    """Extract candidates for all four dimensions, casting each distinct station or vehicle once."""
    stations, vehicles = run_concurrently(
        parsed_polls.sparkSession,
        [
            lambda: checkpoint_df(station_offers(parsed_polls, condensed=True)),
            lambda: checkpoint_df(vehicle_offers(parsed_polls, condensed=True)),
        ],
    )
    platforms = platform_offers(parsed_polls)
    return {
        STATIONS: stations,
        VEHICLE_TYPES: vehicles,
        VEHICLES: vehicles,
        PLATFORMS: platforms,
    }


def plan_dimension_upsert(
    tables: Tables,
    dimension: Table,
    candidates: DataFrame,
    *,
    accept_late_runs: bool = False
) -> Change:
    """Return the change that upserts ``candidates`` into one of the four dimensions."""
    if dimension == VEHICLE_TYPES:
        new_types = find_new_vehicle_types(tables.read(dimension), candidates)
        return _DimensionMerge(
            dimension, tables.read(dimension).unionByName(new_types), new_types
        )
    table = with_stream_lineage(dimension)
    merged = merge_offers(
        table, tables.read(table), candidates, accept_late_runs=accept_late_runs
    )
    return _DimensionMerge(table, merged, candidates)


def upsert_stations(
    spark: SparkSession, source: Source, warehouse: Folder | None = None
) -> DataFrame:
    """Upsert polled stations (marked as hubs) and train destinations; return all stations."""
    return _upsert(open_warehouse(spark, source, warehouse), source, STATIONS)


def upsert_vehicles(
    spark: SparkSession, source: Source, warehouse: Folder | None = None
) -> DataFrame:
    """Upsert vehicles from the board polls, with their type and line; return all vehicles."""
    return _upsert(open_warehouse(spark, source, warehouse), source, VEHICLES)


def upsert_platforms(
    spark: SparkSession, source: Source, warehouse: Folder | None = None
) -> DataFrame:
    """Upsert platforms from the board polls, as no catalogue lists them; return all platforms."""
    return _upsert(open_warehouse(spark, source, warehouse), source, PLATFORMS)


def extend_vehicle_types(
    spark: SparkSession, source: Source, warehouse: Folder | None = None
) -> DataFrame:
    """Insert newly observed vehicle types as undocumented; return all types, flagging new ones."""
    store = open_warehouse(spark, source, warehouse)
    known_types = (
        store.tables().read(VEHICLE_TYPES).selectExpr("type_code", "true AS was_known")
    )
    types = _upsert(store, source, VEHICLE_TYPES).join(known_types, "type_code", "left")
    return types.selectExpr(
        "type_code", "label", "is_documented", "was_known IS NULL AS added"
    )


def _upsert(store: Warehouse, source: Source, dimension: Table) -> DataFrame:
    parsed_polls = parse_polls(open_tables(store.spark, source).read(BOARD_POLLS))
    candidates = BOARD_CANDIDATE_EXTRACTORS[dimension](parsed_polls)
    return store.commit(
        lambda tables: [plan_dimension_upsert(tables, dimension, candidates)]
    ).read(dimension)
