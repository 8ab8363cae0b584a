"""Expand a published timetable into scheduled departures at the hubs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    desc,
    expr,
    isnull,
    lit,
    nullif,
    struct,
    timestamp_add,
)

from flapboard.functions.codes import uic_from_stop_id
from flapboard.functions.frames import aggregate, join_summary
from flapboard.functions.text import clean_text
from flapboard.sources.schemas import SCHEDULED_DEPARTURES

SECONDS_PER_DAY = 86_400


def observed_service_dates(service_dates: DataFrame, records: DataFrame) -> DataFrame:
    """Return the service dates that have observed departures; only those can be compared."""
    observed = records.selectExpr(
        "CAST(scheduled_departure_local AS DATE) AS service_date"
    )
    dates = service_dates.select("service_date").distinct()
    return dates.join(observed.distinct(), "service_date")


def get_active_services(service_dates: DataFrame) -> DataFrame:
    """Return the distinct ``(service_id, service_date)`` pairs on which a service runs."""
    return (
        service_dates.where("exception_type = 1")
        .select("service_id", "service_date")
        .distinct()
    )


def count_departures_per_call(calls: DataFrame, services: DataFrame) -> DataFrame:
    """Count deduplicated ``departures`` per ``call_id`` over its service dates, omitting zeros.

    Among calls with the same stop, time and train number, the last call of the latest service date
    is kept. To avoid exploding calls by date, each call's days are encoded as 64-bit masks, and
    bits set by higher-priority calls are cleared. For the same departure time, a smaller
    ``days_later`` means a later service date.
    """
    timed_calls = calls.withColumn(
        "train_number", clean_text("trip_short_name")
    ).selectExpr(
        "call_id",
        "service_id",
        "gtfs_station_id",
        "train_number",
        f"pmod(departure_secs, {SECONDS_PER_DAY}) AS time_of_day",
        f"floor(departure_secs / {SECONDS_PER_DAY}) AS days_later",
    )
    mask_keys = ["service_id", "days_later"]
    epoch_day = "unix_date(service_date) + days_later"
    day_masks = aggregate(
        timed_calls.select(mask_keys).distinct().join(services, "service_id"),
        *mask_keys,
        expr(f"shiftright({epoch_day}, 6) AS block"),
        days=f"bit_or(shiftleft(1L, int(pmod({epoch_day}, 64))))",
    )
    dedup_window = Window.partitionBy(
        "gtfs_station_id", "train_number", "time_of_day", "block"
    )
    priority_window = dedup_window.orderBy("days_later", desc("call_id"))
    preceding_window = priority_window.rowsBetween(Window.unboundedPreceding, -1)
    call_masks = join_summary(timed_calls, day_masks, mask_keys, "inner")
    call_masks = call_masks.withColumn("taken", bit_or("days").over(preceding_window))
    counts = aggregate(
        call_masks, "call_id", departures="sum(bit_count(days & ~nvl(taken, 0L)))"
    )
    return counts.where("departures > 0")


def resolve_call_stations(calls: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each call's ``uic_code`` and hub ``station_id``, or null where unresolved."""
    hubs = (
        stations.where("is_hub")
        .groupBy("uic_code")
        .agg(F.min("station_id").alias("station_id"))
    )
    calls_with_uic = calls.withColumn("uic_code", uic_from_stop_id("gtfs_station_id"))
    return join_summary(calls_with_uic, hubs, "uic_code")


def count_skipped_calls(resolved_calls: DataFrame, services: DataFrame) -> DataFrame:
    """Count total ``calls`` and those without a UIC code or a hub, per service date.

    Calls are pre-aggregated by service, so skipped calls are never expanded by date.
    """
    count_exprs = {
        "calls": "count(*)",
        "skipped_no_uic": "count(*) - count(uic_code)",
        "skipped_not_a_hub": "count(uic_code) - count(station_id)",
    }
    dated_counts = aggregate(resolved_calls, "service_id", **count_exprs).join(
        services, "service_id"
    )
    return aggregate(
        dated_counts, "service_date", **{name: f"sum({name})" for name in count_exprs}
    )


def expand_hub_calls_by_date(
    resolved_calls: DataFrame, services: DataFrame
) -> DataFrame:
    """Expand hub calls to one row per service date, with the schedule's columns.

    A call after midnight belongs to the previous service day, so its time may exceed 24 hours.
    """
    midnight = col("service_date").cast("timestamp_ntz")
    hub_calls = resolved_calls.where("station_id IS NOT NULL")
    return hub_calls.join(services, "service_id").select(
        "call_id",
        "departure_secs",
        "station_id",
        "gtfs_station_id",
        "service_date",
        timestamp_add("SECOND", "departure_secs", midnight).alias(
            "scheduled_departure_local"
        ),
        clean_text("trip_short_name").alias("train_number"),
        "route_short_name",
        "trip_headsign",
        nullif("platform_code", lit("")).alias("planned_platform"),
        col("trip_id").alias("gtfs_trip_id"),
    )


def deduplicate_departures(dated_calls: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate by station, time and train number, keeping the latest service date's last call.

    ``partition_cols`` must be functionally dependent on that key. Input already partitioned by
    them is not shuffled again.
    """
    key = (*partition_cols, *SCHEDULED_DEPARTURES.key)
    order_cols = ("service_date", "call_id")
    value_cols = [name for name in dated_calls.columns if name not in key + order_cols]
    latest = dated_calls.groupBy(*key).agg(
        F.max(struct(*order_cols, *value_cols)).alias("call")
    )
    return latest.select(*key, "call.*")


def pair_departures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Match two schedules' departures one-to-one as ``old`` and ``new``, null where unmatched.

    Equal times are matched first. A train's remaining calls at the same station and service date
    are matched in time order.
    """
    train_key = ("station_id", "service_date", "train_number")
    call_struct = """struct(scheduled_departure_local AS departure, planned_platform AS platform,
                     gtfs_trip_id AS trip)"""
    calls = old.selectExpr(*train_key, f"{call_struct} AS old").unionByName(
        new.selectExpr(*train_key, f"{call_struct} AS new"), allowMissingColumns=True
    )
    agg_exprs = {"old": "min(old)", "new": "min(new)"}
    by_time = aggregate(
        calls, *train_key, expr("nvl(old, new).departure AS departure"), **agg_exprs
    )
    by_time = by_time.selectExpr(
        "*",
        "IF(old IS NULL OR new IS NULL, NULL, departure) AS shared_time",
        "IF(shared_time IS NULL AND train_number IS NULL, nvl(old, new).trip, NULL) AS trip",
    )
    match_key = (*train_key, "shared_time", "trip")
    row_number = F.row_number().over(
        Window.partitionBy(*match_key, isnull("old")).orderBy("departure")
    )
    return aggregate(
        by_time.withColumn("turn", row_number), *match_key, "turn", **agg_exprs
    )
