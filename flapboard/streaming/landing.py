"""Read a landing folder as a stream, and replay archived data through a landing folder."""

import os
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from flapboard.concurrency import run_concurrently
from flapboard.session import unless_set
from flapboard.sources.changes import Change
from flapboard.sources.files import HadoopFileSystem
from flapboard.sources.schemas import Table
from flapboard.sources.scratch import create_scratch_folder
from flapboard.sources.tables import Folder, Tables
from flapboard.sources.warehouse import Warehouse
from flapboard.sources.writing import LOAD_SETTINGS

DEFAULT_NUM_BATCHES = 3

BatchPlan = Callable[[Tables, DataFrame], Iterable[Change]]


@dataclass(frozen=True)
class Landing:
    """A folder that is scanned recursively for new Parquet files, and its trigger settings.

    Attributes:
        interval: the trigger interval, e.g. ``15 minutes``. If omitted, the stream processes the
            available files and stops, which suits a scheduler; it resumes from its checkpoint.
        files_per_batch: the maximum number of files per batch; the rest go into later batches.
    """

    folder: Folder
    interval: str | None = None
    files_per_batch: int | None = None

    def start(
        self, table: Table, store: Warehouse, plan: BatchPlan, name: str
    ) -> StreamingQuery:
        """Start a stream that commits ``plan`` for each batch and checkpoints under ``name``.

        The stream only discovers new files, whose paths Spark already holds in memory, and ``plan``
        receives them as a regular batch scan. Unlike a streaming micro-batch, that scan has a known
        size and supports column pruning at each step. Spark redelivers a batch if it stops just
        after the commit, so ``plan`` must be idempotent.
        """

        def commit_batch(batch: DataFrame, _batch_id: int) -> None:
            if paths := [
                _escape_glob(row.file_path) for row in batch.distinct().collect()
            ]:
                df = store.spark.read.schema(table.schema).parquet(*paths)
                store.commit(lambda tables: plan(tables, df))

        reader = store.spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        file_paths_df = reader.parquet(os.fspath(self.folder)).select(
            "_metadata.file_path"
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = file_paths_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{store.folder}/_streams/{name}"
        ).start()


def split_into_batches(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` by arrival time into batches of similar size."""
    boundaries = compute_batch_boundaries(df, arrival_column, num_batches)
    assigned_batch = batch_index(arrival_column, boundaries)
    return [df.where(assigned_batch == i) for i in range(len(boundaries) + 1)]


def compute_batch_boundaries(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[str]:
    """Return the start time of each batch after the first, using approximate quantiles."""
    fractions = [i / num_batches for i in range(num_batches)]
    quantiles = percentile_approx(arrival_column, fractions, 100).cast("array<string>")
    return sorted(set(df.agg(quantiles).first()[0] or []))[1:]


def batch_index(arrival_column: str, boundaries: Sequence[str]) -> Column:
    """Return the zero-based index of the batch that each arrival time falls into."""
    reached = (
        col(arrival_column) >= lit(start).cast("timestamp_ntz") for start in boundaries
    )
    return sum((flag.cast("int") for flag in reached), lit(0))


def replay(
    batches: Sequence[DataFrame],
    store: Warehouse,
    start: Callable[[Landing, Warehouse], StreamingQuery],
) -> Tables:
    """Land the batches in order, restarting the stream for each, and return the final snapshot."""
    folder = create_scratch_folder(store.spark, "replay")
    landing = Landing(f"{folder}/landed")
    staging_paths = [f"{folder}/waiting/{i}" for i in range(len(batches))]
    writes = (
        partial(df.write.parquet, path)
        for df, path in zip(batches, staging_paths, strict=True)
    )
    with unless_set(store.spark, LOAD_SETTINGS):
        run_concurrently(store.spark, writes)
    for i, path in enumerate(staging_paths):
        HadoopFileSystem(store.spark, folder).rename(path, f"{landing.folder}/{i}")
        start(landing, store).awaitTermination()
    return store.tables()


def _escape_glob(uri: str) -> str:
    """Decode ``uri`` and escape its glob metacharacters, so it matches only that file."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(uri))
