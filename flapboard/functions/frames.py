"""Domain-independent DataFrame helpers."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode_outer, expr, lit

# Maximum count of bigint keys that a job will broadcast (tens of megabytes).
MAX_BROADCAST_KEYS = 2_000_000

_UNLIMITED_PARTITIONS = 2**31 - 1


def aggregate(rows: DataFrame, *keys: str | Column, **aggregates: str) -> DataFrame:
    """Group ``rows`` by ``keys`` and compute named SQL aggregates."""
    columns = [
        expr(f"{expression} AS {name}") for name, expression in aggregates.items()
    ]
    return rows.groupBy(*keys).agg(*columns)


def optional_isin(column: str, values: Collection | None) -> Column:
    """Build an ``isin`` predicate that matches every row when ``values`` is None."""
    return lit(True) if values is None else col(column).isin(*values)


def scalar_aggregate(rows: DataFrame, expression: str) -> Column:
    """Return a SQL aggregate over all ``rows`` as a scalar subquery."""
    return rows.selectExpr(expression).scalar()


def explode_non_null(
    rows: DataFrame, array_column: Column | str, alias: str
) -> DataFrame:
    """Explode ``array_column`` into a column named ``alias``, dropping null elements."""
    # For an inner explode, Spark infers a filter on the array size and pushes it down, which would
    # evaluate the array expression twice.
    return rows.withColumn(alias, explode_outer(array_column)).where(
        f"{alias} IS NOT NULL"
    )


def join_summary(
    rows: DataFrame, summary_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` with ``summary_df``, which is already aggregated by the join keys.

    Spark would run this join in the aggregation's stage, where it cannot split a skewed key.
    Coalescing to more partitions than exist moves no data but hides the summary's partitioning.
    """
    return rows.join(summary_df.coalesce(_UNLIMITED_PARTITIONS), on, how)


def can_broadcast(key_count: int) -> bool:
    """Check whether ``key_count`` bigint keys are within the broadcast limit."""
    return key_count <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint to bigint ``keys`` if ``key_count``, an upper bound, is small enough."""
    return broadcast(keys) if can_broadcast(key_count) else keys


def within_range_of(rows: DataFrame, column: str) -> Column:
    """Check whether ``column`` lies between its minimum and maximum in ``rows``.

    The bounds are pushed down to the scan, which skips most of a long history before the join.
    """
    return col(column).between(*rows.agg(F.min(column), F.max(column)).first())


def collect_distinct_dates(rows: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct dates as ISO strings, in ascending order."""
    date_rows = rows.selectExpr(f"CAST({column} AS DATE) AS day").distinct().collect()
    return sorted(row.day.isoformat() for row in date_rows)
