"""Append-only Parquet tables, partitioned by day, that store the rows received by streams.

Journals are written outside warehouse commits. A batch that Spark replays is appended again
(at-least-once delivery), so downstream consumers must deduplicate.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame

from flapboard.sources.files import HadoopFileSystem
from flapboard.sources.literals import empty_df
from flapboard.sources.schemas import Table
from flapboard.sources.tables import Tables
from flapboard.sources.writing import conform_to_schema, write_by_day


class Journal:
    """An append-only ``table`` stored under the warehouse folder."""

    def __init__(self, warehouse: Tables, table: Table):
        self._spark, self._table = warehouse.spark, table
        self._folder = f"{warehouse.folder}/{table.name}"
        self._files = HadoopFileSystem(self._spark, self._folder)

    def append(self, df: DataFrame) -> list[str]:
        """Append ``df``, atomically per day partition, and return the days written."""
        load_partition = f"load={uuid.uuid4().hex}"
        staging_path = f"{self._folder}/_incoming/{load_partition}"
        self._files.create_transient_folder(staging_path)
        days = write_by_day(
            conform_to_schema(df, self._table), self._table, f"{staging_path}/rows"
        )
        for day in days:
            self._files.rename(
                f"{staging_path}/rows/day={day}",
                f"{self._folder}/day={day}/{load_partition}",
            )
        return days

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the whole journal, or only the partitions in ``days``."""
        patterns = [
            f"{self._folder}/day={day}" for day in (["*"] if days is None else days)
        ]
        paths = [
            f"{self._folder}/{name}"
            for pattern in patterns
            for name in self._files.names(pattern)
        ]
        reader = self._spark.read.schema(self._table.schema).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(*paths)
            if paths
            else empty_df(self._spark, self._table.schema)
        )
