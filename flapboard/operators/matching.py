"""Match scheduled departures to observed departures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, hour

from flapboard.functions.frames import aggregate, join_summary

_SLOT_KEY = ["scheduled_departure_local", "station_id"]
_TRAIN_KEY = [*_SLOT_KEY, "train_number"]
_HOUR_KEY = ["station_id", "service_date", "scheduled_hour_local"]

_MIN_RECORD_EXPR = (
    "min(struct(record_id, delay_seconds, is_canceled, "
    "platform_code AS observed_platform, observation_count))"
)


def with_coverage(schedule: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``was_observed``, ``scheduled_hour_local`` and ``hour_was_sampled`` to the schedule.

    Cheaper than :func:`with_best_match` when the matching record is not needed: timestamps that
    differ only in their minute are aggregated into one row with a bitmask of observed minutes.
    """
    minute = "minute(scheduled_departure_local)"
    without_minute = expr(f"timestampadd(MINUTE, -{minute}, scheduled_departure_local)")
    join_key = ["without_minute", "station_id"]
    bitmasks = aggregate(
        records.withColumn("without_minute", without_minute),
        *join_key,
        minutes_seen=f"bit_or(shiftleft(1L, {minute}))",
    )
    joined = join_summary(
        schedule.withColumn("without_minute", without_minute), bitmasks, join_key
    )
    was_observed = f"bit_get(minutes_seen, {minute}) <=> 1 AS was_observed"
    return _with_sampled_hours(
        joined.selectExpr(*schedule.columns, was_observed), records
    )


def with_best_match(
    schedule: DataFrame, records: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Join each scheduled departure to its best-matching record, if any.

    Candidates must match on station and time. A matching train number is preferred, and ties are
    broken by the lowest id. Records are first deduplicated per join key, so trains scheduled for
    the same minute never cause join fan-out.
    """
    train_numbers = vehicles.selectExpr("vehicle_id", "vehicle_number AS train_number")
    by_number = (
        records.join(train_numbers, "vehicle_id")
        .groupBy(*_TRAIN_KEY)
        .agg(expr(f"{_MIN_RECORD_EXPR} AS same_train"))
    )
    by_time = records.groupBy(*_SLOT_KEY).agg(expr(f"{_MIN_RECORD_EXPR} AS same_time"))
    joined = join_summary(
        join_summary(schedule, by_time, _SLOT_KEY), by_number, _TRAIN_KEY
    )
    matched = joined.withColumn("best", coalesce("same_train", "same_time")).selectExpr(
        *schedule.columns,
        "best.*",
        "best IS NOT NULL AS was_observed",
        """CASE WHEN same_train IS NOT NULL THEN 'time + train number'
                WHEN same_time IS NOT NULL THEN 'time only'
                ELSE 'not observed' END AS match_quality""",
        "planned_platform != best.observed_platform AS departed_from_different_platform",
    )
    return _with_sampled_hours(matched, records)


def _with_sampled_hours(schedule: DataFrame, records: DataFrame) -> DataFrame:
    """Flag station-hours with any observation; a missing departure is meaningful only in those."""
    sampled_hours = records.selectExpr(
        "station_id",
        "CAST(scheduled_departure_local AS DATE) AS service_date",
        "hour(scheduled_departure_local) AS scheduled_hour_local",
        "true AS hour_was_sampled",
    ).distinct()
    with_hour = schedule.withColumn(
        "scheduled_hour_local", hour("scheduled_departure_local")
    )
    return join_summary(with_hour, sampled_hours, _HOUR_KEY).fillna(
        False, ["hour_was_sampled"]
    )
