"""Read a consistent snapshot of tables from a warehouse or a plain folder of Parquet tables."""

import json
import os
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flapboard.functions.clock import is_on_dates
from flapboard.sources.files import HadoopFileSystem
from flapboard.sources.literals import empty_df
from flapboard.sources.schemas import DECLARED_TABLES, Table

MANIFEST_FILE = "tables.json"

Folder = str | os.PathLike


@dataclass(frozen=True)
class TableLayout:
    """The storage layout of one table.

    Attributes:
        base: the path of plain Parquet data covering all days that are not in ``loads``.
        loads: maps each ISO date to the load that holds its partition, or None if it is empty.
        highest_id: the high-water mark of the surrogate key, if known.
    """

    schema: str
    base: str | None = None
    loads: Mapping[str, str | None] = field(default_factory=dict)
    highest_id: int | None = None


@dataclass(frozen=True, eq=False)
class Tables:
    """An immutable snapshot of a set of tables; ``tables["stations"]`` returns a DataFrame."""

    spark: SparkSession
    folder: str
    layouts: Mapping[str, TableLayout]
    version: int = 0
    conditions: tuple[tuple[str, Column], ...] = ()
    # New files may keep arriving in a plain folder, so each table's files are listed only once.
    _scans: dict[Table, DataFrame] = field(default_factory=dict)
    _highest_ids: dict[str, int] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.layouts

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(DECLARED_TABLES.get(name) or Table(name))

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read ``table``, optionally filtered to ``days``; empty if it was never written."""
        if table not in self._scans:
            self._scans.setdefault(table, self._scan(table))
        conditions = [
            condition for name, condition in self.conditions if name == table.name
        ]
        if days is not None:
            conditions.append(is_on_dates("day", days))
        return reduce(
            lambda df, cond: df.where(cond), conditions, self._scans[table]
        ).drop("day")

    def where(self, **conditions: Column) -> "Tables":
        """Return this snapshot with per-table filters, which may use partition column ``day``."""
        return replace(self, conditions=(*self.conditions, *conditions.items()))

    def highest_id(self, table: Table) -> int:
        """Return the maximum surrogate key, scanning the table only if it is not recorded."""
        if table.name in self and self.layouts[table.name].highest_id is not None:
            return self.layouts[table.name].highest_id
        if table.name not in self._highest_ids:
            max_id = self.read(table).agg(F.max(table.id_column)).first()[0]
            self._highest_ids[table.name] = max_id or 0
        return self._highest_ids[table.name]

    def _scan(self, table: Table) -> DataFrame:
        if table.name not in self and table.schema is None:
            raise KeyError(f"no table {table.name!r}; there are {sorted(self.layouts)}")
        layout = self.layouts.get(table.name) or TableLayout(table.schema)
        schema = table.schema or layout.schema
        root = f"{self.folder}/{table.name}"
        scans = []
        if layout.base:
            base_df = self.spark.read.schema(schema).parquet(layout.base)
            if table.day_column:
                base_df = with_day(base_df, table).where(
                    ~is_on_dates("day", layout.loads)
                )
            scans.append(base_df)
        if paths := [
            f"{root}/load={load}/day={day}"
            for day, load in layout.loads.items()
            if load
        ]:
            reader = self.spark.read.schema(f"{schema}, load string, day date")
            scans.append(reader.option("basePath", root).parquet(*paths).drop("load"))
        return reduce(
            DataFrame.union, scans or [empty_df(self.spark, f"{schema}, day date")]
        )


Source = Folder | Tables


def with_day(df: DataFrame, table: Table) -> DataFrame:
    """Add the partition column ``day``, derived from the table's ``day_column``."""
    return df.selectExpr("*", f"CAST({table.day_column} AS DATE) AS day")


def version_folder(warehouse: str, version: int) -> str:
    """Return the folder that holds the manifest of the given commit version."""
    return f"{warehouse}/_commits/{version:010d}"


def open_committed_tables(spark: SparkSession, warehouse: str) -> Tables:
    """Open the latest warehouse snapshot, or an empty version 0 if there are no commits."""
    fs = HadoopFileSystem(spark, warehouse)

    def is_uncommitted(version: int) -> bool:
        return not fs.exists(version_folder(warehouse, version))

    # Versions are consecutive, so exponential search finds the latest without listing them.
    upper_bound = 1
    while not is_uncommitted(upper_bound):
        upper_bound *= 2
    version = (
        bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
        )
        - 1
    )
    if version == 0:
        return Tables(spark, warehouse, {})
    manifest = fs.read_text(f"{version_folder(warehouse, version)}/{MANIFEST_FILE}")
    layouts = {
        name: TableLayout(**entry) for name, entry in json.loads(manifest).items()
    }
    return Tables(spark, warehouse, layouts, version)


def open_parquet_tables(spark: SparkSession, folder: Folder) -> Tables:
    """Open a plain folder in which each table is a ``NAME.parquet`` file or directory."""
    layouts = {
        name: TableLayout(table.schema, f"{folder}/{name}.parquet")
        for name, table in DECLARED_TABLES.items()
    }
    return Tables(spark, os.fspath(folder), layouts)


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a warehouse or a plain Parquet folder. A ``Tables`` instance is returned unchanged."""
    if isinstance(source, Tables):
        return source
    committed = open_committed_tables(spark, os.fspath(source))
    return committed if committed.version else open_parquet_tables(spark, source)
