"""Load a published timetable as the baseline of scheduled departures from the hubs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flapboard.functions.clock import is_on_dates, timestamp_ntz_literal, utc_now
from flapboard.functions.frames import collect_distinct_dates
from flapboard.operators.identifiers import hash_bucket, with_surrogate_ids
from flapboard.operators.timetable import (
    expand_hub_calls_by_date,
    deduplicate_departures,
    resolve_call_stations,
    observed_service_dates,
    get_active_services,
    count_skipped_calls,
)
from flapboard.plans.coverage import coverage_summary
from flapboard.sources.changes import Replace
from flapboard.sources.schemas import SCHEDULED_DEPARTURES, Table
from flapboard.sources.tables import Folder, Source, Tables, open_tables
from flapboard.sources.warehouse import open_warehouse, read_initial_tables

DEFAULT_FEED_VERSION = "winter-2026"

# Call counts per date in the latest load: total, and skipped (no UIC code or no matching hub).
TIMETABLE_SKIPS = Table("timetable_skips")

logger = logging.getLogger(__name__)


class NothingToLoad(ValueError):
    """Raised when the warehouse has no hubs or there are no service dates to load."""


def load_timetable_baseline(
    spark: SparkSession,
    source: Source,
    warehouse: Folder | None = None,
    *,
    dates: list[str] | None = None,
    feed_version: str = DEFAULT_FEED_VERSION,
    dry_run: bool = False,
) -> DataFrame:
    """Overwrite the given service dates from the timetable and return the full schedule.

    ``dates`` defaults to the timetable dates that have observed departures. Skipped calls are
    reported in the ``timetable_skips`` table. A ``dry_run`` logs them instead, writes nothing, and
    returns a preview of the resulting schedule.
    """
    source_tables = open_tables(spark, source)
    if dry_run:
        tables = read_initial_tables(spark, source, warehouse)
        schedule_change, skips_change = _plan_timetable_load(
            tables, source_tables, dates, feed_version
        )
        for row in skips_change.rows.orderBy("service_date").collect():
            logger.info("dry run: %s", row.asDict())
        unchanged = tables.read(SCHEDULED_DEPARTURES).where(
            ~is_on_dates("service_date", schedule_change.days)
        )
        return unchanged.unionByName(schedule_change.rows).drop("loaded_utc")

    store = open_warehouse(spark, source, warehouse)
    tables_after = store.commit(
        lambda tables: _plan_timetable_load(tables, source_tables, dates, feed_version)
    )
    return tables_after.read(SCHEDULED_DEPARTURES).drop("loaded_utc")


def coverage_after_timetable_load(
    spark: SparkSession, source: Source, warehouse: Folder | None = None
) -> DataFrame:
    """Load the timetable, then report the written schedule's coverage and largest stations."""
    store = open_warehouse(spark, source, warehouse)
    load_timetable_baseline(spark, source, store.folder)
    return coverage_summary(spark, store.tables())


def _plan_timetable_load(
    tables: Tables, source_tables: Tables, dates: list[str] | None, feed_version: str
) -> tuple[Replace, Replace]:
    if tables["stations"].where("is_hub").isEmpty():
        raise NothingToLoad(
            "no station is a hub; load the catalogue or ingest a board first"
        )
    service_dates = source_tables["service_dates"]
    if dates is None:
        observed_dates = observed_service_dates(
            service_dates, tables["departure_records"]
        )
        dates = collect_distinct_dates(observed_dates, "service_date")
    else:
        dates = [date.fromisoformat(day).isoformat() for day in dates]
    if not dates:
        raise NothingToLoad(
            "no date to load; name some, or ingest boards of the timetable's dates"
        )

    calls = resolve_call_stations(source_tables["timetable_calls"], tables["stations"])
    services = get_active_services(
        service_dates.where(is_on_dates("service_date", dates))
    )
    table = SCHEDULED_DEPARTURES
    # Reuse one shuffle for deduplication, surrogate ID assignment and write distribution.
    bucketed_calls = expand_hub_calls_by_date(calls, services).withColumn(
        "lane", hash_bucket(table.key)
    )
    departures = deduplicate_departures(
        bucketed_calls.repartition("lane"), "lane"
    ).withColumns(
        {
            "schedule_id": lit(None).cast("bigint"),
            "feed_version": lit(feed_version),
            "loaded_utc": timestamp_ntz_literal(utc_now()),
        }
    )
    max_id = tables.highest_id(table)
    departures_with_ids = with_surrogate_ids(
        departures, table.id_column, table.key, max_id, col("lane")
    )
    return (
        Replace(
            table, departures_with_ids.select(*table.columns), dates, is_arranged=True
        ),
        Replace(TIMETABLE_SKIPS, count_skipped_calls(calls, services)),
    )
