"""Merge observations into a single warehouse record per departure.

The result is equivalent to applying the observations sequentially in ``run_id`` order, but it is
computed with one aggregation per departure and one join with the existing records.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct, when

from flapboard.functions.frames import aggregate, join_summary
from flapboard.operators.derived import UNKNOWN_OCCUPANCY, is_plausible_delay
from flapboard.sources.schemas import DEPARTURE_KEY, DEPARTURE_RECORDS

MERGE_KEY = list(DEPARTURE_KEY)
WAS_CHANGED = "size(applied_runs) > 0"

# Record columns taken from the first and last observation, mapped to their source expressions.
_FIRST_VALUE_EXPRS = {
    "scheduled_departure_local": "scheduled_departure_local",
    "first_seen_utc": "seen_utc",
    "delay_first_seen_s": "CAST(delay_seconds AS INT)",
    "first_seen_run_id": "run_id",
}
_LAST_VALUE_EXPRS = {
    "delay_seconds": "CAST(delay_seconds AS INT)",
    "is_canceled": "is_canceled",
    "is_extra": "is_extra",
    "last_seen_utc": "seen_utc",
    "last_seen_run_id": "run_id",
}

# Columns that a board may stop reporting, mapped to the condition for a value to count as known.
_LAST_KNOWN_CONDITIONS = {
    "destination_station_id": "destination_station_id IS NOT NULL",
    "platform_code": "platform_code IS NOT NULL",
    "platform_is_normal": "platform_is_normal IS NOT NULL",
    "departure_connection": "departure_connection IS NOT NULL",
    "occupancy": f"occupancy != '{UNKNOWN_OCCUPANCY}'",
    "has_left": "has_left",
}
# Defaults for those columns in a new record with no known value yet. The rest default to null.
_FALLBACK_EXPRS = {"occupancy": "first_occupancy", "has_left": "false"}

_STATE_TYPES = {
    name: dtype
    for name, dtype in DEPARTURE_RECORDS.types.items()
    if name not in (*MERGE_KEY, "record_id")
}

# A record changed by a stream keeps its pre-stream state as a baseline, so late-arriving runs can
# be applied in order. All baseline fields are null if the stream inserted the record.
_BASELINE_TYPE = (
    f"struct<{','.join(f'{name}:{dtype}' for name, dtype in _STATE_TYPES.items())}>"
)
RECORDS_WITH_BASELINE = replace(
    DEPARTURE_RECORDS, schema=f"{DEPARTURE_RECORDS.schema}, baseline {_BASELINE_TYPE}"
)


def find_rejected_runs(observations: DataFrame) -> DataFrame:
    """Return the ids of runs with an implausible delay, which invalidates the entire run."""
    return (
        observations.where(~is_plausible_delay(col("delay_seconds")))
        .select("run_id")
        .distinct()
    )


def fold_sightings(existing: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert observations into the ``existing`` records. New records have a null ``record_id``.

    Runs at or below a record's ``last_seen_run_id`` are skipped as replays. Duplicate rows for the
    same run and departure count once. Each record gets an ``is_new`` flag and an ``applied_runs``
    array, bounded by the number of polls of its station while the train was on the board.
    """
    joined = existing.join(
        _aggregate_observations(observations), MERGE_KEY, "full"
    ).selectExpr(
        "*",
        "observation_count IS NULL AS is_new",
        "filter(nvl(runs, array()), run -> (run <= last_seen_run_id) IS NOT TRUE) AS applied_runs",
    )
    merge_exprs = {
        "observation_count": "nvl(observation_count, 0) + size(applied_runs)"
    }
    for name in _FIRST_VALUE_EXPRS:
        merge_exprs[name] = f"IF(is_new, new_{name}, {name})"
    for name in _LAST_VALUE_EXPRS:
        merge_exprs[name] = f"IF({WAS_CHANGED}, new_{name}, {name})"
    for name in _LAST_KNOWN_CONDITIONS:
        merge_exprs[
            name
        ] = f"""CASE WHEN is_new THEN nvl(new_{name}, {_FALLBACK_EXPRS.get(name, "NULL")})
            WHEN {name}_run > last_seen_run_id THEN new_{name} ELSE {name} END"""
    columns = (f"{merge_exprs.get(name, name)} AS {name}" for name in existing.columns)
    return joined.selectExpr(*columns, "is_new", "applied_runs")


def remerge_from_baseline(existing: DataFrame, observations: DataFrame) -> DataFrame:
    """Reset records to their baselines and apply all later observations via :func:`fold_sightings`.

    The result is independent of arrival order, and observations omitted this time are retracted.
    ``first_run_before`` is the record's previous ``first_seen_run_id``, ``is_altered`` marks records
    that differ from the existing ones, and ``is_gone`` marks those with no remaining observations.
    """
    state = f"struct({', '.join(_STATE_TYPES)})"
    baselines = existing.withColumn(
        "baseline", F.expr(f"nvl(baseline, {state})")
    ).selectExpr(
        "record_id", *MERGE_KEY, "baseline.*", "baseline", f"{state} AS before"
    )
    change_columns = {
        "baseline": when(F.expr(WAS_CHANGED), struct("baseline.*")),
        "first_run_before": col("before.first_seen_run_id"),
        "is_altered": F.expr(f"before IS DISTINCT FROM {state}"),
        "is_gone": F.expr(f"is_new AND NOT {WAS_CHANGED}"),
    }
    return (
        fold_sightings(baselines, observations)
        .withColumns(change_columns)
        .drop("before")
    )


def count_changes_per_run(merged: DataFrame) -> DataFrame:
    """Count ``rows_inserted`` and ``rows_updated`` for each run applied in a merge."""
    return aggregate(
        merged.withColumn("run_id", explode("applied_runs")),
        "run_id",
        rows_inserted="count_if(is_new AND run_id = first_seen_run_id)",
        rows_applied=f"count(DISTINCT {', '.join(MERGE_KEY)})",
    ).selectExpr(
        "run_id", "rows_inserted", "rows_applied - rows_inserted AS rows_updated"
    )


def count_merge_actions(existing: DataFrame, observations: DataFrame) -> DataFrame:
    """Count, per run, the distinct observations that a merge would insert, update and skip."""
    high_water_marks = existing.select(*MERGE_KEY, "last_seen_run_id")
    departures = aggregate(
        observations.unionByName(high_water_marks, allowMissingColumns=True),
        *MERGE_KEY,
        first_run="min(run_id)",
        floor="max(last_seen_run_id)",
    )
    return aggregate(
        join_summary(
            observations, departures.where("first_run IS NOT NULL"), MERGE_KEY
        ),
        "run_id",
        rows_staged="count(*)",
        rows_inserted="count_if(floor IS NULL AND run_id = first_run)",
        rows_updated="count_if(run_id > nvl(floor, first_run))",
        rows_replayed="count_if(run_id <= floor)",
    )


def _aggregate_observations(observations: DataFrame) -> DataFrame:
    """Aggregate each departure's runs, first and last values, and last known values with run ids."""
    agg_exprs = {
        "runs": "collect_set(run_id)",
        "first_occupancy": "min_by(occupancy, run_id)",
        **{
            f"new_{name}": f"min_by({expr}, run_id)"
            for name, expr in _FIRST_VALUE_EXPRS.items()
        },
        **{
            f"new_{name}": f"max_by({expr}, run_id)"
            for name, expr in _LAST_VALUE_EXPRS.items()
        },
    }
    for name, is_known in _LAST_KNOWN_CONDITIONS.items():
        agg_exprs[f"new_{name}"] = f"max_by({name}, IF({is_known}, run_id, NULL))"
        agg_exprs[f"{name}_run"] = f"max(IF({is_known}, run_id, NULL))"
    return aggregate(observations, *MERGE_KEY, **agg_exprs)
