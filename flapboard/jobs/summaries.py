"""Materialize tables derived from the departure records for reuse."""

from pyspark.sql import DataFrame, SparkSession

from flapboard.operators.derived import DERIVED_COLUMNS
from flapboard.plans.departures import all_departures
from flapboard.plans.estimates import daily_vehicle_sketches, estimate_distinct_vehicles
from flapboard.sources.publishing import StagedOutput
from flapboard.sources.schemas import Table
from flapboard.sources.tables import Folder, Source, open_tables

ENRICHED_DEPARTURES = "enriched_departures"

VEHICLE_SKETCHES = Table("vehicle_sketches")


def departure_derived_columns(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Publish enriched departures partitioned by local date; return IDs and derived columns."""
    departures = all_departures(open_tables(spark, source))
    partition_column = "departure_date_local"
    output = StagedOutput(spark, target)
    writer = departures.hint("rebalance", partition_column).write.partitionBy(
        partition_column
    )
    writer.parquet(output.staged_path(ENRICHED_DEPARTURES))
    output.switch()
    reader = spark.read.schema(departures.schema)
    published = reader.parquet(f"{output.folder}/{ENRICHED_DEPARTURES}")
    return published.select("record_id", *DERIVED_COLUMNS)


def approx_distinct_vehicles(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Write a vehicle sketch per station and day; estimate monthly and total distinct counts.

    Daily distinct counts are not additive, as most trains run daily, but sketches can be merged.
    """
    output = StagedOutput(spark, target)
    output.stage(VEHICLE_SKETCHES, daily_vehicle_sketches(spark, source))
    output.switch()
    return estimate_distinct_vehicles(output.read(VEHICLE_SKETCHES))
