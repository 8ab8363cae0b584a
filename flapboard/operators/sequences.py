"""Link each departure to its predecessor and resolve the resulting chains to their roots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lag, lit, pmod, when

from flapboard.sources.scratch import checkpoint_df

_LOOKBACKS_PER_BUCKET = 4
_JUMPS_PER_PASS = 3


def with_previous(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    clock: Column,
    reach: int,
) -> DataFrame:
    """Add ``output_col``: the lag of ``value``, partitioned by ``keys`` and sorted by ``order``.

    ``clock`` is an integer time that must be non-decreasing in the sort order. The result is null
    if the previous row is more than ``reach`` clock units earlier. This bounded lookback lets a hot
    key be split across tasks by time bucket, each with a copy of the previous bucket's last rows.
    """
    bucket_width = _LOOKBACKS_PER_BUCKET * max(reach, 1)
    offset_in_bucket = pmod(clock, lit(bucket_width))
    carry_flags = when(offset_in_bucket >= bucket_width - reach, lit([0, 1])).otherwise(
        lit([0])
    )
    bucket_start = clock - offset_in_bucket + col("is_carried") * bucket_width
    window = Window.partitionBy(*keys, bucket_start).orderBy(*order)
    is_within_lookback = clock - lag(clock).over(window) <= reach
    return (
        df.withColumn("is_carried", explode(carry_flags))
        .withColumn(output_col, when(is_within_lookback, lag(value).over(window)))
        .where("is_carried = 0")
        .drop("is_carried")
    )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest of ``(node, parent)`` rows.

    Uses pointer jumping, so the number of passes is logarithmic in the length of the longest
    chain. Nodes that have reached their root are not advanced in later passes.
    """
    pointers = nodes.selectExpr(
        "node",
        "coalesce(parent, node) AS ancestor",
        "IF(parent IS NULL, 0, 1) AS depth",
        "parent IS NULL AS at_root",
    )
    while not (unresolved := pointers.where("NOT at_root")).isEmpty():
        ancestor_lookup = pointers.toDF(
            "via", "next_ancestor", "extra_depth", "next_at_root"
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = unresolved.join(
                ancestor_lookup, expr("ancestor = via")
            ).selectExpr(
                "node",
                "next_ancestor AS ancestor",
                "depth + extra_depth AS depth",
                "next_at_root AS at_root",
            )
        pointers = checkpoint_df(
            pointers.where("at_root").union(unresolved).hint("rebalance")
        )
    return pointers.selectExpr("node", "ancestor AS root", "depth")
