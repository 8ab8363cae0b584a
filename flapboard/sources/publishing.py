"""Publish results as plain folders that any tool can read, replacing the previous versions."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from flapboard.functions.clock import utc_now
from flapboard.sources.files import HadoopFileSystem
from flapboard.sources.schemas import DECLARED_TABLES, Table
from flapboard.sources.scratch import create_scratch_folder
from flapboard.sources.tables import Folder, open_committed_tables
from flapboard.sources.writing import conform_to_schema


class StagedOutput:
    """Output folders that are staged, then moved to ``TARGET/NAME`` once all are complete.

    Previous versions are archived under ``TARGET/_replaced``, which readers ignore. Without a
    ``target``, the output goes to shared scratch space.
    """

    def __init__(self, spark: SparkSession, target: Folder | None):
        self._spark = spark
        self.folder = (
            os.fspath(target) if target else create_scratch_folder(spark, "published")
        )
        self._files = HadoopFileSystem(spark, self.folder)
        self._stamp = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        input_names = {f"{name}.parquet" for name in DECLARED_TABLES}
        if open_committed_tables(
            spark, self.folder
        ).version or input_names.intersection(self.published()):
            raise ValueError(
                f"{target} holds warehouse tables; publish to a folder of its own"
            )

    def published(self) -> list[str]:
        """Return the names of the outputs currently visible in the target folder."""
        return self._files.names(f"{self.folder}/[^_.]*")

    def read(self, table: Table) -> DataFrame:
        """Read a published Parquet table."""
        reader = (
            self._spark.read.schema(table.schema) if table.schema else self._spark.read
        )
        return reader.parquet(f"{self.folder}/{table.name}")

    def staged_path(self, name: str) -> str:
        """Return the staging path for the next version of ``name``."""
        return f"{self.folder}/_staged/{self._stamp}/{name}"

    def stage(self, table: Table, df: DataFrame) -> None:
        """Write the next version of a Parquet table to its staging path."""
        conform_to_schema(df, table).write.parquet(self.staged_path(table.name))

    def switch(self, *to_unpublish: str) -> None:
        """Publish all staged folders and remove the outputs in ``to_unpublish`` from the target."""
        staged = self._files.names(self.staged_path("*"))
        published = self.published()
        for name in sorted({*staged, *to_unpublish}):
            path = f"{self.folder}/{name}"
            if name in published:
                self._files.rename(
                    path, f"{self.folder}/_replaced/{self._stamp}/{name}"
                )
            if name in staged:
                self._files.rename(self.staged_path(name), path)
