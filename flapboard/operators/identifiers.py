"""Generate surrogate keys without a global sort or a counter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import isnotnull, isnull, lit, pmod, row_number, xxhash64

_NUM_BUCKETS = 1 << 16


def hash_bucket(key_columns: Sequence[str]) -> Column:
    """Hash ``key_columns`` to the bucket used to assign a row's surrogate key."""
    return pmod(xxhash64(*key_columns), lit(_NUM_BUCKETS))


def with_surrogate_ids(
    df: DataFrame,
    id_column: str,
    key_columns: Sequence[str],
    above: int,
    bucket: Column | None = None,
) -> DataFrame:
    """Fill nulls in ``id_column`` with unique ids greater than ``above``.

    Rows without an id are hash-bucketed by their unique ``key_columns``, and ids are interleaved
    across buckets. The ids are deterministic, so a retried task generates the same ones. If the
    rows are already partitioned by a bucket column, pass it as ``bucket`` to avoid a shuffle.
    """
    bucket = hash_bucket(key_columns) if bucket is None else bucket
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*key_columns))
        .cast("bigint")
        - 1
    )
    new_rows = df.where(isnull(id_column)).withColumn(
        id_column, row_index * _NUM_BUCKETS + bucket + (above + 1)
    )
    return df.where(isnotnull(id_column)).union(new_rows)
