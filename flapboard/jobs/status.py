"""Write JSON reports on warehouse health and statistics for monitoring."""

import json
import logging
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from flapboard.concurrency import run_concurrently
from flapboard.functions.clock import utc_now
from flapboard.functions.frames import scalar_aggregate
from flapboard.operators.run_log import resolve_check_time
from flapboard.plans.operations import (
    INGESTED_TABLES,
    ingestion_health,
    recent_runs,
    table_counts,
)
from flapboard.plans.quality import data_quality_summary
from flapboard.plans.stations import busiest_stations
from flapboard.sources.files import HadoopFileSystem
from flapboard.sources.scratch import checkpoint_df, create_scratch_folder
from flapboard.sources.tables import Folder, Source, open_tables

logger = logging.getLogger(__name__)


def health_snapshot(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Return one row with table counts and a status: ``ok``, or ``degraded`` if a station is stale.

    Also writes a new ``health-...`` folder of JSON Lines containing this summary, then per-station
    freshness. ``now`` is in UTC and defaults to the start time of the latest run.
    """
    tables = open_tables(spark, source)
    station_health = checkpoint_df(ingestion_health(spark, tables, now=now))
    overall_status = station_health.selectExpr(
        "IF(count_if(is_stale) > 0, 'degraded', 'ok') AS status",
        "count(*) AS stations_checked",
        "sort_array(array_agg(station_id) FILTER (WHERE is_stale)) AS stale_stations",
    )
    row_counts = [
        scalar_aggregate(tables[name], "count(*)").alias(f"{name}_rows")
        for name in INGESTED_TABLES
    ]
    checked_at = resolve_check_time(tables["ingestion_runs"], now).alias("now_utc")
    summary = checkpoint_df(overall_status.select(checked_at, "*", *row_counts))

    report_rows = summary.select(struct("*").alias("summary")).unionByName(
        station_health.select(struct("*").alias("station")), allowMissingColumns=True
    )
    path = _report_path(spark, target, "health")
    report_rows.write.json(path)
    logger.info("health report written to %s", path)
    return summary


def stats_snapshot(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Write a statistics report and return the punctuality of the 25 busiest stations.

    The report is a new ``stats-....json`` file that also contains table counts, the data quality
    summary and the ten latest runs. All four sections are bounded in size.
    """
    tables = open_tables(spark, source)
    punctuality, row_counts, quality, runs = run_concurrently(
        spark,
        [
            lambda: checkpoint_df(busiest_stations(spark, tables)),
            lambda: table_counts(spark, tables).collect(),
            lambda: data_quality_summary(spark, tables).first(),
            lambda: recent_runs(spark, tables, limit=10).collect(),
        ],
    )
    report = {
        "table_counts": dict(row_counts),
        "data_quality": quality.asDict(),
        "punctuality_by_station": [row.asDict() for row in punctuality.collect()],
        "recent_runs": [row.asDict() for row in runs],
    }
    path = f"{_report_path(spark, target, 'stats')}.json"
    HadoopFileSystem(spark, path).create_text(
        path, json.dumps(report, indent=2, default=_json_default)
    )
    logger.info("statistics report written to %s", path)
    return punctuality


def _report_path(spark: SparkSession, target: Folder | None, prefix: str) -> str:
    return f"{target or create_scratch_folder(spark, 'reports')}/{prefix}-{utc_now():%Y%m%dT%H%M%S%f}"


def _json_default(value: Decimal | datetime) -> float | str:
    return float(value) if isinstance(value, Decimal) else value.isoformat()
