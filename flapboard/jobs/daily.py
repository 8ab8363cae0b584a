"""Incrementally maintain a table of punctuality per station and day from the departure records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flapboard.functions.clock import is_on_dates
from flapboard.functions.frames import aggregate, collect_distinct_dates
from flapboard.jobs.backlog import (
    REJECTED_OBSERVATIONS,
    merge_observations,
    classify_backlog,
    plan_records_write,
)
from flapboard.operators.derived import with_derived_columns
from flapboard.operators.merge import WAS_CHANGED
from flapboard.operators.tallies import pct_on_time, aggregate_departures
from flapboard.operators.touched import touched, filter_untouched
from flapboard.sources.changes import Change, Insert, Replace
from flapboard.sources.schemas import DEPARTURE_RECORDS, STAGED_DEPARTURES, Table
from flapboard.sources.tables import Folder, Source, Tables, open_tables
from flapboard.sources.warehouse import open_warehouse

DAILY_PUNCTUALITY = Table(
    "daily_punctuality",
    """station_id string, departure_date_local date, departures_observed bigint,
    cancellations bigint, trains_measured bigint, total_delay_seconds bigint,
    trains_on_time_6min bigint, pct_on_time_6min decimal(5,2), refreshed_in_version bigint""",
    key=("station_id", "departure_date_local"),
    day_column="departure_date_local",
)

# Additive columns of the daily table, as SQL expressions over ``aggregate_departures`` output.
_ADDITIVE_MEASURES = {
    "departures_observed": "departures",
    "cancellations": "cancellations",
    "trains_measured": "trains_measured",
    "total_delay_seconds": "coalesce(running_delay_sum, 0)",
    "trains_on_time_6min": "trains_on_time_6min",
}


def refresh_daily_punctuality(
    spark: SparkSession, source: Source, warehouse: Folder | None = None
) -> DataFrame:
    """Merge the staged backlog and update the daily table for the affected station-days.

    Returns the daily table with ``refreshed`` set to true on those rows. Before the merge, builds
    the table if it is missing, or recomputes days that other jobs changed since its last write.
    """
    store = open_warehouse(spark, source, warehouse)
    backlog = classify_backlog(open_tables(spark, source).read(STAGED_DEPARTURES))

    def plan_backfill(tables: Tables) -> list[Change]:
        if DAILY_PUNCTUALITY.name not in tables:
            return [
                Replace(
                    DAILY_PUNCTUALITY,
                    _combine_daily_sums(
                        _compute_daily_sums(tables.read(DEPARTURE_RECORDS))
                    ),
                )
            ]
        if stale_dates := _find_stale_dates(tables):
            return [
                Replace(
                    DAILY_PUNCTUALITY,
                    _combine_daily_sums(_recompute_daily_sums(tables, stale_dates)),
                    stale_dates,
                )
            ]
        return []

    def plan_merge(tables: Tables) -> list[Change]:
        stored_df = backlog.stored_records(tables)
        merged_df = merge_observations(touched(stored_df), backlog.accepted)
        return [
            Insert(REJECTED_OBSERVATIONS, backlog.rejected),
            plan_records_write(tables, merged_df, filter_untouched(stored_df)),
            _plan_incremental_update(
                tables, touched(stored_df), merged_df.where(WAS_CHANGED)
            ),
        ]

    backfilled_snapshot = store.commit(plan_backfill)
    daily_df = store.commit(plan_merge).read(DAILY_PUNCTUALITY)
    return daily_df.selectExpr(
        "* EXCEPT (trains_on_time_6min, refreshed_in_version)",
        f"refreshed_in_version > {backfilled_snapshot.version} AS refreshed",
    )


def _plan_incremental_update(
    tables: Tables, stored_df: DataFrame, changed_df: DataFrame
) -> Change:
    """Plan an update that subtracts replaced records from the daily sums and adds changed ones."""
    changed_dates = set(collect_distinct_dates(changed_df, "scheduled_departure_local"))
    stale_dates = _find_stale_dates(tables)
    replaced_df = stored_df.join(changed_df, "record_id", "left_semi")
    sums_df = (
        tables.read(DAILY_PUNCTUALITY, changed_dates - stale_dates)
        .drop("pct_on_time_6min")
        .unionByName(_recompute_daily_sums(tables, stale_dates))
        .unionByName(_compute_daily_sums(replaced_df, sign=-1))
        .unionByName(_compute_daily_sums(changed_df, version=tables.version + 1))
    )
    return Replace(
        DAILY_PUNCTUALITY, _combine_daily_sums(sums_df), changed_dates | stale_dates
    )


def _find_stale_dates(tables: Tables) -> set[str]:
    """Return local dates whose departures may have changed since the daily table's last write."""
    latest_daily_load = max(
        filter(None, tables.layouts[DAILY_PUNCTUALITY.name].loads.values()), default=""
    )
    departures_layout = tables.layouts.get(DEPARTURE_RECORDS.name)
    loads = departures_layout.loads if departures_layout else {}
    return _with_adjacent_days(
        {day for day, load in loads.items() if not load or load > latest_daily_load}
    )


def _recompute_daily_sums(tables: Tables, dates: set[str]) -> DataFrame:
    records_df = tables.read(DEPARTURE_RECORDS, _with_adjacent_days(dates))
    return _compute_daily_sums(
        records_df.where(is_on_dates("scheduled_departure_local", dates))
    )


def _with_adjacent_days(days: set[str]) -> set[str]:
    """Expand ``days`` to include the day before and after each date.

    Departures are partitioned by UTC date, which can differ from the local date by one day.
    """
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in days
        for offset in (-1, 0, 1)
    }
    return {
        str(date.fromordinal(n)) for n in ordinals if 1 <= n <= date.max.toordinal()
    }


def _compute_daily_sums(
    records_df: DataFrame, sign: int = 1, version: int = 0
) -> DataFrame:
    return aggregate_departures(
        with_derived_columns(records_df), *DAILY_PUNCTUALITY.key
    ).selectExpr(
        *DAILY_PUNCTUALITY.key,
        *(
            f"{sign} * {expression} AS {name}"
            for name, expression in _ADDITIVE_MEASURES.items()
        ),
        f"{version}L AS refreshed_in_version",
    )


def _combine_daily_sums(sums_df: DataFrame) -> DataFrame:
    return aggregate(
        sums_df,
        *DAILY_PUNCTUALITY.key,
        **{name: f"sum({name})" for name in _ADDITIVE_MEASURES},
        refreshed_in_version="max(refreshed_in_version)",
    ).select("*", pct_on_time(6))
