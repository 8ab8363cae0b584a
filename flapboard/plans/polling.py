"""Reconcile timer-triggered ingestion runs with the hub polling schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    hour,
    lit,
    minute,
    sequence,
    timestamp_add,
    to_date,
    unix_date,
    weekday,
)

from flapboard.functions.clock import to_local, to_utc
from flapboard.functions.frames import aggregate, scalar_aggregate
from flapboard.sources.tables import Source, open_tables

# Default polling schedule, in local hours and ISO weekdays (Monday = 1).
POLLED_HOURS = (6, 7, 8, 9, 16, 17, 18, 19)
POLLED_WEEKDAYS = (1, 2, 3, 4, 5)

_LONGEST_GAP = """aggregate(
    due,
    (0 AS open, 0 AS longest),
    (gap, slot) -> IF(
        array_contains(loaded, slot),
        (0 AS open, gap.longest AS longest),
        (gap.open + 1 AS open, greatest(gap.longest, gap.open + 1) AS longest)),
    gap -> gap.longest)"""


def poll_schedule_adherence(
    spark: SparkSession,
    source: Source,
    *,
    hours: list[int] | None = None,
    weekdays: list[int] | None = None,
    slot_minutes: int = 15,
) -> DataFrame:
    """Count loaded, failed and missed polling slots per hub and local date.

    The schedule has a slot every ``slot_minutes`` during the given local ``hours`` and
    ``weekdays``: by default 6-9 and 16-19, Monday (1) to Friday. Slots are expected from the first
    timer-triggered run to the last. The longest gap is the maximum number of consecutive expected
    slots without a successful run, and can span the midday break.
    """
    if slot_minutes < 1 or 60 % slot_minutes:
        raise ValueError("slot_minutes must divide an hour")
    tables = open_tables(spark, source)
    runs_df = tables["ingestion_runs"].where("trigger_source = 'timer'")
    # Each slot is identified by its start time in minutes since local midnight.
    slots = [
        slot
        for slot in range(0, 1440, slot_minutes)
        if slot // 60 in (hours or POLLED_HOURS)
    ]

    started_local = to_local("started_utc")
    minute_of_day = hour(started_local) * 60 + minute(started_local)
    run_slots_df = runs_df.withColumn(
        "slot", minute_of_day - minute_of_day % slot_minutes
    )
    actual_df = aggregate(
        run_slots_df.where(col("slot").isin(slots)),
        "station_id",
        to_date(started_local).alias("date_local"),
        tried="size(collect_set(slot))",
        loaded="collect_set(slot) FILTER (WHERE status = 'success')",
    )

    # With at most one row per date, the schedule is small enough to aggregate into an array.
    schedule_df = _expected_slots(
        runs_df, slots, slot_minutes, weekdays or list(POLLED_WEEKDAYS)
    )
    stations_df = tables["stations"].withColumn(
        "dates", scalar_aggregate(schedule_df, "array_agg((date_local, due))")
    )
    expected_df = stations_df.where("is_hub").selectExpr("station_id", "inline(dates)")
    daily_df = expected_df.join(actual_df, ["station_id", "date_local"], "left")
    return daily_df.withColumn("loaded", coalesce("loaded", array())).selectExpr(
        "station_id",
        "date_local",
        "size(due) AS slots_due",
        "size(loaded) AS slots_loaded",
        "nvl(tried, 0) - size(loaded) AS slots_failed",
        "size(due) - nvl(tried, 0) AS slots_missed",
        f"{_LONGEST_GAP} AS longest_gap_slots",
    )


def _expected_slots(
    runs_df: DataFrame, slots: list[int], slot_minutes: int, weekdays: list[int]
) -> DataFrame:
    """Return the sorted slots ``due`` on each ``date_local`` between the first and last run."""
    bounds_df = aggregate(
        runs_df, earliest="min(started_utc)", latest="max(started_utc)"
    )
    first_day, last_day = (
        unix_date(to_date(to_local(column))) for column in bounds_df.columns
    )
    candidates_df = bounds_df.withColumn(
        "day", explode(sequence(first_day, last_day))
    ).select(
        "*",
        date_from_unix_date("day").alias("date_local"),
        explode(lit(slots)).alias("slot"),
    )
    slot_start = to_utc(
        timestamp_add("MINUTE", "slot", col("date_local").cast("timestamp_ntz"))
    )
    slot_end = timestamp_add("MINUTE", lit(slot_minutes), slot_start)
    is_polled_day = (weekday("date_local") + 1).isin(*weekdays)
    expected_df = candidates_df.where(
        is_polled_day & (slot_end > col("earliest")) & (slot_start <= col("latest"))
    )
    return aggregate(expected_df, "date_local", due="sort_array(collect_list(slot))")
