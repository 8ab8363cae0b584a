"""Write operations for a commit. Each one overwrites either day partitions or the whole table."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from flapboard.functions.frames import (
    can_broadcast,
    collect_distinct_dates,
    within_range_of,
)
from flapboard.sources.schemas import Table
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Tables
from flapboard.sources.writing import repartition_by_day

ChangeResult = tuple[DataFrame, Collection[str] | None]


@dataclass(frozen=True, eq=False)
class Change(ABC):
    """Base class for a write operation on one table.

    Attributes:
        is_arranged: whether to write the result as partitioned, without repartitioning by day.
    """

    table: Table
    rows: DataFrame
    is_arranged: bool = field(default=False, kw_only=True)

    @abstractmethod
    def outcome(self, tables: Tables) -> ChangeResult:
        """Return the rows to write and the day partitions to overwrite (``None`` for all)."""


@dataclass(frozen=True, eq=False)
class Replace(Change):
    """Overwrite the whole table, or only the partitions in ``days``."""

    days: Collection[str] | None = None

    def outcome(self, tables: Tables) -> ChangeResult:
        return self.rows, self.days


class Append(Change):
    """Append the rows to the table."""

    def outcome(self, tables: Tables) -> ChangeResult:
        days = collect_distinct_dates(self.rows, self.table.day_column)
        return (
            tables.read(self.table, days).union(self.rows.select(self.table.columns)),
            days,
        )


class Insert(Change):
    """Insert only rows whose key does not exist yet, making the write idempotent."""

    def outcome(self, tables: Tables) -> ChangeResult:
        table = self.table
        incoming = checkpoint_df(self.rows)
        existing = tables.read(
            table, collect_distinct_dates(incoming, table.day_column)
        )
        new_rows = checkpoint_df(incoming.join(existing, list(table.key), "left_anti"))
        return Append(table, new_rows).outcome(tables)


@dataclass(frozen=True, eq=False)
class Upsert(Change):
    """Upsert the rows by key, replacing matching rows in any day partition.

    Attributes:
        keys: the rows' key and day columns, if available without computing the full rows.
    """

    keys: DataFrame | None = None
    is_arranged: bool = field(default=True, kw_only=True)

    def outcome(self, tables: Tables) -> ChangeResult:
        table, incoming, keys_df = self.table, self.rows, self.keys
        if keys_df is None:
            keys_df = incoming = checkpoint_df(incoming)
        key_cols = list(table.key)
        day_col = table.day_column
        matched = (
            tables.read(table)
            .where(within_range_of(keys_df, key_cols[0]))
            .join(keys_df, key_cols, "semi")
        )
        days = collect_distinct_dates(
            matched.select(day_col).union(keys_df.select(day_col)), day_col
        )
        existing, keys_df = tables.read(table, days), keys_df.select(key_cols)
        if [dtype for _, dtype in keys_df.dtypes] == ["bigint"] and can_broadcast(
            keys_df.count()
        ):
            unchanged = existing.join(broadcast(keys_df), key_cols, "left_anti")
            return unchanged.unionByName(repartition_by_day(incoming, table)), days
        return (
            repartition_by_day(
                existing.join(keys_df, key_cols, "left_anti").unionByName(incoming),
                table,
            ),
            days,
        )
