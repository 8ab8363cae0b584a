"""Commit changes to multiple Parquet tables atomically.

A load's departures and log entries must become visible together or not at all. A load therefore
writes new partitions, ``TABLE/load=.../day=...``, and then renames a versioned manifest into place
that maps each day to its load. A job that stops before the rename has no visible effect. If two
jobs try to commit the same version, the second replans against the snapshot of the first.
"""

import json
import logging
import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flapboard.concurrency import run_concurrently
from flapboard.session import unless_set
from flapboard.sources.changes import Change, Replace
from flapboard.sources.files import HadoopFileSystem
from flapboard.sources.schemas import STORED_TABLES, Table
from flapboard.sources.scratch import create_scratch_folder
from flapboard.sources.tables import (
    MANIFEST_FILE,
    Folder,
    TableLayout,
    Source,
    Tables,
    open_committed_tables,
    open_tables,
    version_folder,
)
from flapboard.sources.writing import (
    LOAD_SETTINGS,
    conform_to_schema,
    repartition_by_day,
    write_by_day,
)

COMMIT_ATTEMPTS = 10

logger = logging.getLogger(__name__)


class CommitConflict(RuntimeError):
    """Raised when every commit attempt conflicts with a concurrent commit."""


class Warehouse:
    """A folder of tables that change only through atomic commits.

    If ``folder`` is omitted, the tables are kept in shared scratch space until the application
    exits.
    """

    def __init__(self, spark: SparkSession, folder: Folder | None = None):
        if folder is None:
            folder = create_scratch_folder(spark, "warehouse")
            logger.info(
                "no folder was given, so this is a rehearsal and nothing will be kept"
            )
        folder = os.fspath(folder)
        self.spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self.folder = self._files.qualified(folder)

    def tables(self) -> Tables:
        """Return the latest committed snapshot."""
        return open_committed_tables(self.spark, self.folder)

    def commit(self, plan: Callable[[Tables], Iterable[Change]]) -> Tables:
        """Atomically apply the changes that ``plan`` derives from the current snapshot.

        Changes are written concurrently, each starting as soon as ``plan`` yields it. If another
        job commits first, ``plan`` is called again with the new snapshot.
        """
        for _ in range(COMMIT_ATTEMPTS):
            snapshot = self.tables()
            # The version prefix makes load IDs sort in commit order.
            load_id = f"{snapshot.version + 1:010d}-{uuid.uuid4().hex}"
            with unless_set(self.spark, LOAD_SETTINGS):
                writes = (
                    partial(self._write, snapshot, change, load_id)
                    for change in plan(snapshot)
                )
                layouts = {
                    **snapshot.layouts,
                    **dict(run_concurrently(self.spark, writes)),
                }
            if layouts == snapshot.layouts:
                return snapshot
            if self._switch(layouts, snapshot.version + 1):
                logger.info("committed load %s to %s", load_id, self.folder)
                return Tables(self.spark, self.folder, layouts, snapshot.version + 1)
            logger.info("another job committed first; planning again")
        raise CommitConflict(
            f"no commit to {self.folder} in {COMMIT_ATTEMPTS} attempts"
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the committed rows."""
        return self.commit(lambda _: [Replace(table, df)]).read(table)

    def adopt(self, source: Tables) -> None:
        """Initialize the warehouse from the stored tables of ``source``, unless it has commits.

        Plain Parquet tables are referenced in place. Tables from another warehouse are copied.
        """
        stored_tables = [table for table in STORED_TABLES if table.name in source]
        if source.version:
            copies = (Replace(table, source.read(table)) for table in stored_tables)
            self.commit(lambda tables: [] if tables.version else copies)
        elif not self.tables().version:
            fs = HadoopFileSystem(self.spark, source.folder)
            layouts = {
                table.name: TableLayout(table.schema, fs.qualified(path))
                for table in stored_tables
                if fs.exists(path := source.layouts[table.name].base)
            }
            self._switch(layouts, 1)

    def _write(
        self, snapshot: Tables, change: Change, load_id: str
    ) -> tuple[str, TableLayout]:
        table = change.table
        folder = f"{self.folder}/{change.table.name}/load={load_id}"
        existing_layout = snapshot.layouts.get(table.name)
        df, days = change.outcome(snapshot) if existing_layout else (change.rows, None)
        if days is not None and not days:
            return table.name, existing_layout
        df = conform_to_schema(df, table)
        empty_layout = TableLayout(
            ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        )
        if table.day_column is None:
            df.write.parquet(folder)
            return table.name, replace(empty_layout, base=folder)

        if not change.is_arranged:
            df = repartition_by_day(df, table)
        layout = empty_layout if days is None else existing_layout
        written = dict.fromkeys(write_by_day(df, table, folder), load_id)
        layout = replace(
            layout, loads={**layout.loads, **dict.fromkeys(days or ()), **written}
        )
        if table.id_column:
            ids_df = self.spark.read.schema(f"{table.id_column} bigint").parquet(folder)
            max_id = ids_df.agg(F.max(table.id_column)).first()[0] or 0
            layout = replace(layout, highest_id=max(max_id, snapshot.highest_id(table)))
        return table.name, layout

    def _switch(self, layouts: Mapping[str, TableLayout], version: int) -> bool:
        """Try to publish ``layouts`` as ``version``; return False on a commit conflict."""
        manifest = json.dumps(
            {name: asdict(layout) for name, layout in layouts.items()}, indent=1
        )
        staging_folder = f"{self.folder}/_drafts/{uuid.uuid4().hex}"
        commit_folder = version_folder(self.folder, version)
        self._files.create_text(f"{staging_folder}/{MANIFEST_FILE}", manifest)
        self._files.rename(staging_folder, commit_folder)
        return self._files.read_text(f"{commit_folder}/{MANIFEST_FILE}") == manifest


def open_warehouse(
    spark: SparkSession, source: Source, folder: Folder | None
) -> Warehouse:
    """Open the warehouse in ``folder``, initializing it from ``source`` if it is new."""
    warehouse = Warehouse(spark, folder)
    warehouse.adopt(open_tables(spark, source))
    return warehouse


def read_initial_tables(
    spark: SparkSession, source: Source, folder: Folder | None
) -> Tables:
    """Return the tables that :func:`open_warehouse` would start from, without writing anything."""
    committed = open_committed_tables(spark, os.fspath(folder)) if folder else None
    return committed if committed and committed.version else open_tables(spark, source)
