"""The sixteen measures shared by all report pages, for any grouping and filter."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flapboard.functions.frames import aggregate, scalar_aggregate
from flapboard.operators.tallies import COUNTERS, DISTINCT_DAYS, MEAN_DELAY

# SQL expressions over aggregated counters. Values are unrounded, and shares are fractions of one.
MEASURES = {
    "departures": "coalesce(departures, 0)",
    "cancellations": "coalesce(cancellations, 0)",
    "trains_measured": "coalesce(trains_measured, 0)",
    "on_time_6min": "try_divide(trains_on_time_6min, trains_measured)",
    "on_time_2min": "try_divide(trains_on_time_2min, trains_measured)",
    "mean_delay_s": MEAN_DELAY,
    "mean_delay_min": f"{MEAN_DELAY} / 60",
    "delay_minutes": "running_delay_sum / 60",
    "share_of_delay": "try_divide(running_delay_sum, network_delay_sum)",
    "cancelled_share": "try_divide(cancellations, departures)",
    "platform_changes": "coalesce(platform_changes, 0)",
    "reliability_score": "try_divide(trains_on_time_6min - cancellations, trains_measured)",
    "days_observed": "coalesce(days_observed, 0)",
    "departures_per_day": "try_divide(departures, days_observed)",
    "delay_growth_s": "try_divide(delay_sum - first_delay_sum, departures)",
    "deteriorated_5min": "coalesce(deteriorated_5min, 0)",
}


def measure_columns(*names: str) -> list[Column]:
    """Return the named measures as column expressions over aggregated counters."""
    return [expr(f"{MEASURES[name]} AS {name}") for name in names]


def evaluate_measures(
    departures: DataFrame,
    group_by: Sequence[str] = (),
    where: Column | str | None = None,
    names: Sequence[str] = tuple(MEASURES),
) -> DataFrame:
    """Filter departures with derived columns and compute the named measures per ``group_by``.

    ``share_of_delay`` is always relative to all ``departures``, regardless of the filter. The
    input needs only the columns that the named measures use.
    """
    if unknown := set(names) - set(MEASURES):
        raise ValueError(
            f"unknown measures {sorted(unknown)}; there are {list(MEASURES)}"
        )
    filtered = departures if where is None else departures.where(where)
    referenced = set(re.findall(r"\w+", " ".join(MEASURES[name] for name in names)))
    counters = {**COUNTERS, "days_observed": DISTINCT_DAYS}
    aggregated = aggregate(
        filtered,
        *group_by,
        **{name: counters[name] for name in counters if name in referenced},
    )
    total_delay = scalar_aggregate(departures, COUNTERS["running_delay_sum"])
    return aggregated.withColumn("network_delay_sum", total_delay).select(
        *group_by, *measure_columns(*names)
    )
