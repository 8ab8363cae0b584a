"""Publish the datasets for the report pages."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from flapboard.concurrency import run_concurrently
from flapboard.operators import pages
from flapboard.operators.derived import with_derived_columns
from flapboard.operators.tallies import aggregate_departures
from flapboard.plans.departures import departures_wide
from flapboard.plans.operations import ingestion_health
from flapboard.plans.pages import delay_evolution_by_bucket
from flapboard.plans.quality import data_quality_summary
from flapboard.sources.publishing import StagedOutput
from flapboard.sources.schemas import Table
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Folder, Source, open_tables

# Each reportable departure's first and latest delay, with every column the pages group by.
DELAY_READINGS = Table(
    "delay_readings",
    """record_id bigint, station_name string, vehicle_name string, vehicle_type string,
    destination_name string, is_international boolean, platform_code string,
    platform_is_normal boolean, scheduled_departure_utc timestamp_ntz,
    scheduled_departure_local timestamp_ntz, delay_first_seen_s int, delay_seconds int,
    observation_count int, is_canceled boolean, is_extra boolean""",
)

# Combined grouping keys of the four pre-aggregated pages, so they share one scan of the readings.
_GROUPING_KEYS = (
    "station_name",
    "platform_label",
    "vehicle_type",
    "destination_name",
    "is_international",
    "day_type",
    "peak_window",
)

# Per page, the SQL for a row's departure count, excluding rows that would double-count.
PAGE_DEPARTURE_COUNT_SQL = {
    "scorecard": "IF(scope = 'network', departures, 0)",
    "rush_hour": "IF(day_type = 'all', departures, 0)",
    "train_class": "IF(day_type = 'all', departures, 0)",
    "platforms": "departures",
    "hubs": "IF(day_type = 'all' AND peak_window = 'all', departures, 0)",
    "delay_evolution": "departures",
    "destinations": "departures",
    "quality": "row_count",
}


def refresh_report_pages(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Overwrite the ``TARGET/PAGE`` folders from one warehouse snapshot; return per-page counts.

    Each departure's first and latest delay and per-station freshness are written alongside them.
    The pages are computed from the written delay readings, so the dimensions are joined only once.
    """
    tables = open_tables(spark, source)
    output = StagedOutput(spark, target)
    output.stage(DELAY_READINGS, departures_wide(spark, tables))
    readings = spark.read.parquet(output.staged_path(DELAY_READINGS.name))
    departures = with_derived_columns(readings)
    aggregates = checkpoint_df(aggregate_departures(departures, *_GROUPING_KEYS))
    report_builders = {
        "scorecard": partial(pages.scorecard_page, departures),
        "rush_hour": partial(pages.rush_hour_page, departures),
        "train_class": partial(pages.train_class_page, aggregates),
        "platforms": partial(pages.platforms_page, aggregates),
        "hubs": partial(pages.hubs_page, aggregates),
        "delay_evolution": partial(delay_evolution_by_bucket, spark, tables),
        "destinations": partial(pages.destinations_page, aggregates),
        "quality": partial(data_quality_summary, spark, tables),
        "freshness": partial(ingestion_health, spark, tables),
    }

    def stage_report(name: str) -> None:
        output.stage(Table(name), report_builders[name]())

    run_concurrently(spark, [partial(stage_report, name) for name in report_builders])
    output.switch()
    page_counts = (
        output.read(Table(page)).selectExpr(
            f"'{page}' AS page",
            "count(*) AS rows_written",
            f"coalesce(sum({count_sql}), 0) AS departures_covered",
        )
        for page, count_sql in PAGE_DEPARTURE_COUNT_SQL.items()
    )
    return reduce(DataFrame.union, page_counts)
