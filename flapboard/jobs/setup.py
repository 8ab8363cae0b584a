"""Set up a warehouse idempotently, writing only tables that are missing or out of date."""

import logging

from pyspark.sql import DataFrame, SparkSession

from flapboard.operators.calendars import (
    FIRST_YEAR,
    LAST_YEAR,
    date_dimension,
    hour_dimension,
    year_range,
    years_covering,
)
from flapboard.operators.dimensions import upsert_documented_types
from flapboard.plans.views import register_views
from flapboard.sources.changes import Change, Replace
from flapboard.sources.schemas import DATES, HOURS, STORED_TABLES, VEHICLE_TYPES
from flapboard.sources.tables import Folder, Source, Tables
from flapboard.sources.warehouse import Warehouse, open_warehouse

logger = logging.getLogger(__name__)


def migrate_warehouse(
    spark: SparkSession, source: Source, warehouse: Folder | None = None
) -> DataFrame:
    """Set up tables, calendar dimensions and views, log the changes, and return vehicle types."""
    store = open_warehouse(spark, source, warehouse)
    written_tables = set_up(store)
    tables = store.tables()
    views = register_views(tables)
    logger.info("tables written: %s", ", ".join(written_tables) or "none")
    logger.info("views registered: %s", ", ".join(views))
    return tables.read(VEHICLE_TYPES)


def build_date_dimension(
    spark: SparkSession,
    source: Source,
    warehouse: Folder | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Extend the date dimension to the given years and all years with departures, and return it."""

    def plan_changes(tables: Tables) -> list[Change]:
        records = tables["departure_records"]
        years = years_covering(
            records, "scheduled_departure_local", first_year, last_year
        )
        return _plan_missing_dates(tables, years)

    return open_warehouse(spark, source, warehouse).commit(plan_changes).read(DATES)


def set_up(store: Warehouse) -> list[str]:
    """Create missing tables, upsert documented vehicle types and populate calendar dimensions.

    Returns the names of the tables that were written.
    """
    layouts_before = store.tables().layouts
    layouts_after = store.commit(_plan_set_up).layouts
    return [
        name
        for name, layout in layouts_after.items()
        if layout != layouts_before.get(name)
    ]


def _plan_set_up(tables: Tables) -> list[Change]:
    changes = [
        Replace(table, tables.read(table))
        for table in STORED_TABLES
        if table.name not in tables and table != VEHICLE_TYPES
    ]
    existing_types = tables.read(VEHICLE_TYPES)
    merged_types = upsert_documented_types(existing_types)
    if not merged_types.subtract(existing_types).isEmpty():
        changes.append(Replace(VEHICLE_TYPES, merged_types))
    if HOURS.name not in tables:
        changes.append(Replace(HOURS, hour_dimension(tables.spark)))
    return changes + _plan_missing_dates(
        tables, year_range(tables.spark, FIRST_YEAR, LAST_YEAR)
    )


def _plan_missing_dates(tables: Tables, years: DataFrame) -> list[Change]:
    if DATES.name not in tables:
        return [Replace(DATES, date_dimension(years))]
    existing = tables.read(DATES)
    ranges = years.union(existing.selectExpr("min(year_number)", "max(year_number)"))
    full_range = ranges.selectExpr(
        "min(first_year) AS first_year", "max(last_year) AS last_year"
    )
    missing = date_dimension(full_range).join(existing, "date_key", "left_anti")
    return [] if missing.isEmpty() else [Replace(DATES, existing.unionByName(missing))]
