"""Run vectorized NumPy and Arrow code in Spark tasks, on slices of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline_outer,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flapboard.llm.ragged import run_offsets

# Intermediate arrays are tens of times larger than their input slice and should fit in CPU cache.
SLICE_BYTES = 1 << 18
_VALUE_BYTES = 16

# Spark defaults to 64 MB per batch, and both the executor and its workers hold several times that.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def with_computed_columns(
    rows: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``rows`` by applying ``func`` to ``input_col``.

    Only ``input_col`` is serialized to Python. Existing columns with the same names are replaced.
    """
    spark_schema, arrow_schema = _prepare_python_task(rows.sparkSession, schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch, slice_bytes):
                yield _to_record_batch(func(values), arrow_schema).to_struct_array()

    run.__name__ = _function_name(func)
    # Wrap the UDF in a generator so that filtering on the new columns does not evaluate it twice.
    new_cols = inline_outer(array(arrow_udf(run, spark_schema)(input_col)))
    replaced_cols = [
        rows[name] for name in rows.columns if name.lower() in spark_schema.names
    ]
    return rows.select("*", new_cols).drop(*replaced_cols)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of record batch slices."""
    spark_schema, arrow_schema = _prepare_python_task(rows.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in iter_slices(batch, SLICE_BYTES)
        ):
            yield _to_record_batch(columns, arrow_schema)

    run.__name__ = _function_name(func)
    return rows.mapInArrow(run, spark_schema)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``key``.

    The key must be a bigint, and the caller is responsible for bounding the size of each group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            buffer_bytes += batch.nbytes
            has_new_group = last_group_start > 0 or (
                buffer and buffer[-1][key][-1] != batch[key][0]
            )
            if buffer_bytes >= batch_bytes and has_new_group:
                yield func(pa.concat_batches([*buffer, batch[:last_group_start]]))
                batch = batch[last_group_start:]
                buffer, buffer_bytes = [], batch.nbytes
            buffer.append(batch)
        if buffer:
            yield func(pa.concat_batches(buffer))

    run.__name__ = _function_name(func)
    return map_batches(rows.repartition(key).sortWithinPartitions(key), run, schema)


def iter_slices[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, slice_bytes: int
) -> Iterator[Rows]:
    """Yield consecutive slices of roughly ``slice_bytes`` bytes. Oversized rows are never split."""
    row_sizes = _weights(rows)
    for start, end in pairwise(
        run_offsets((np.cumsum(row_sizes) - row_sizes) // slice_bytes)
    ):
        yield rows.slice(start, end - start)


def _weights(rows: pa.Array | pa.RecordBatch) -> np.ndarray:
    if isinstance(rows, pa.RecordBatch):
        return sum(map(_weights, rows.columns))
    if isinstance(rows, pa.StructArray):
        return sum(map(_weights, rows.flatten()))
    if pa.types.is_primitive(rows.type):
        return np.full(len(rows), _VALUE_BYTES)
    if pa.types.is_nested(rows.type):
        return (
            8 * pc.list_value_length(rows).fill_null(0).to_numpy().astype(int)
            + _VALUE_BYTES
        )
    return pc.binary_length(rows).fill_null(0).to_numpy().astype(int) + _VALUE_BYTES


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _function_name(func: Callable) -> str:
    """Return the name to show in query plans for a function or ``functools.partial``."""
    return getattr(func, "func", func).__name__.lstrip("_")


def _prepare_python_task(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    """Parse a DDL schema and configure the session for Python tasks.

    Sets a small Arrow batch size unless one is already configured, and extends the workers'
    ``PYTHONPATH`` so that they can import this package from a checkout without installing it.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)
