"""Merge a backlog of typed observations into the departure table."""

from collections.abc import Collection, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from flapboard.concurrency import run_concurrently
from flapboard.functions.clock import is_on_dates
from flapboard.functions.frames import (
    aggregate,
    broadcast_if_small,
    collect_distinct_dates,
)
from flapboard.operators.derived import is_plausible_delay
from flapboard.operators.identifiers import with_surrogate_ids
from flapboard.operators.merge import RECORDS_WITH_BASELINE, WAS_CHANGED, fold_sightings
from flapboard.operators.touched import (
    build_bloom_filter,
    touched,
    filter_untouched,
    with_bloom_bits,
    with_touched_flag,
)
from flapboard.plans.quality import find_staged_violations
from flapboard.sources.changes import Change, Insert, Replace
from flapboard.sources.schemas import (
    DEPARTURE_KEY,
    DEPARTURE_RECORDS,
    STAGED_DEPARTURES,
    Table,
)
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Folder, Source, Tables, open_tables, with_day
from flapboard.sources.warehouse import open_warehouse
from flapboard.sources.writing import conform_to_schema, repartition_by_day

REJECTED_OBSERVATIONS = Table(
    "rejected_sightings",
    STAGED_DEPARTURES.schema,
    key=("run_id", *DEPARTURE_KEY),
    day_column="landed_utc",
)

QUARANTINED_OBSERVATIONS = Table("quarantined_sightings")


class Backlog(NamedTuple):
    """Observations from accepted and rejected runs, with the departure days and hours affected."""

    accepted: DataFrame
    rejected: DataFrame
    days: Collection[str]
    hours: DataFrame

    def stored_records(self, tables: Tables) -> DataFrame:
        """Read all stored records for the backlog's days and add an ``is_touched`` flag."""
        return with_touched_flag(
            tables.read(RECORDS_WITH_BASELINE, self.days), self.hours
        )


def merge_staged_departures(
    spark: SparkSession, source: Source, warehouse: Folder | None = None
) -> DataFrame:
    """Merge staged observations, store rejected runs separately, and return the departure table.

    Each record retains its first observation, its last known values and, once set, its departed
    status. The merge is idempotent: runs that a record has already advanced past are skipped.
    """
    backlog = classify_backlog(open_tables(spark, source).read(STAGED_DEPARTURES))

    def plan_changes(tables: Tables) -> Iterator[Change]:
        yield Insert(REJECTED_OBSERVATIONS, backlog.rejected)
        stored_df = checkpoint_df(backlog.stored_records(tables))
        yield plan_records_write(
            tables,
            merge_observations(touched(stored_df), backlog.accepted),
            filter_untouched(stored_df),
        )

    return (
        open_warehouse(spark, source, warehouse)
        .commit(plan_changes)
        .read(DEPARTURE_RECORDS)
    )


def validate_staged_departures(
    spark: SparkSession, source: Source, warehouse: Folder | None = None
) -> DataFrame:
    """Quarantine and list the staged observations that violate a range or foreign key rule.

    The quarantine table stores the full observation once per violated rule.
    """
    store = open_warehouse(spark, source, warehouse)
    staged_df = open_tables(spark, source).read(STAGED_DEPARTURES)
    quarantine_df = store.replace(
        QUARANTINED_OBSERVATIONS, find_staged_violations(staged_df, store.tables())
    )
    return quarantine_df.select(
        "run_id",
        "station_id",
        "vehicle_id",
        "scheduled_departure_utc",
        "rule",
        "bad_value",
    )


def classify_backlog(staged_df: DataFrame) -> Backlog:
    """Find the affected days and hours and the rejected runs in a single scan of four columns."""
    rejected_run_id = when(~is_plausible_delay(col("delay_seconds")), col("run_id"))
    annotated_df = with_day(with_bloom_bits(staged_df), DEPARTURE_RECORDS)
    summary_df = annotated_df.select(
        "day", "word", "bits", rejected_run_id.alias("run_id")
    )
    summary_df = checkpoint_df(summary_df.distinct())
    daily_counts = aggregate(summary_df, "day", rejections="count(run_id)").collect()
    days = sorted(row.day.isoformat() for row in daily_counts)
    rejection_count = sum(row.rejections for row in daily_counts)
    rejected_ids_df = broadcast_if_small(
        summary_df.select("run_id").dropna(), rejection_count
    )
    accepted_df = staged_df.join(rejected_ids_df, "run_id", "left_anti")
    rejected_df = staged_df.join(rejected_ids_df, "run_id", "left_semi").distinct()
    return Backlog(
        accepted_df, rejected_df, days, checkpoint_df(build_bloom_filter(summary_df))
    )


def merge_observations(stored_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Merge observations into the stored records they may affect and checkpoint the result."""
    merged_df = fold_sightings(stored_df, observations_df)
    return checkpoint_df(
        merged_df.withColumn("baseline", expr(f"IF({WAS_CHANGED}, NULL, baseline)"))
    )


def plan_records_write(
    tables: Tables,
    merged_df: DataFrame,
    untouched_df: DataFrame,
    changed_df: DataFrame | None = None,
) -> Change:
    """Assign surrogate ids to new records and plan an overwrite of the changed day partitions.

    Rows of ``untouched_df`` in those partitions were not merged and are copied without a shuffle.
    """
    table = RECORDS_WITH_BASELINE
    changed_df = merged_df.where(WAS_CHANGED) if changed_df is None else changed_df
    max_id, days = run_concurrently(
        tables.spark,
        [
            lambda: tables.highest_id(table),
            lambda: collect_distinct_dates(changed_df, table.day_column),
        ],
    )
    partition_filter = is_on_dates(table.day_column, days)
    with_ids_df = with_surrogate_ids(
        merged_df.where(partition_filter), table.id_column, table.key, max_id
    )
    partitioned_df = repartition_by_day(conform_to_schema(with_ids_df, table), table)
    return Replace(
        table,
        partitioned_df.unionByName(untouched_df.where(partition_filter)),
        days,
        is_arranged=True,
    )
