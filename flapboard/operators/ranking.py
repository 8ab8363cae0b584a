"""Compute ranks and exact percentiles without sorting a whole table or group in one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from flapboard.functions.frames import aggregate, join_summary


def with_rank(
    df: DataFrame, output_col: str, score_col: str, band: Column
) -> DataFrame:
    """Add ``output_col`` with the descending rank of ``score_col``, as in SQL ``RANK``.

    ``band`` must have bounded cardinality and be non-decreasing in the score. Distinct scores
    are sorted within each band, so only the per-band counts are moved to a single partition.
    """
    score_counts = df.groupBy(band.alias("band"), score_col).count()
    preceding_frame = (Window.unboundedPreceding, -1)
    band_window = Window.orderBy(desc("band")).rowsBetween(*preceding_frame)
    score_window = (
        Window.partitionBy("band")
        .orderBy(desc(score_col))
        .rowsBetween(*preceding_frame)
    )
    band_offsets = (
        score_counts.groupBy("band")
        .agg(F.sum("count").alias("count"))
        .select("band", F.sum("count").over(band_window).alias("in_higher_bands"))
    )
    ranks = (
        score_counts.withColumn("higher_in_band", F.sum("count").over(score_window))
        .join(band_offsets, "band")
        .selectExpr(
            score_col,
            f"CAST(1 + nvl(in_higher_bands, 0) + nvl(higher_in_band, 0) AS INT) AS {output_col}",
        )
    )
    return join_summary(df, ranks, score_col)


def with_count_rank(
    df: DataFrame, output_col: str, count_col: str, keys: list[str]
) -> DataFrame:
    """Add ``output_col`` with the descending ``RANK`` of ``count_col``, partitioned by ``keys``.

    The window sorts only a group's distinct counts, of which there are O(sqrt(sum of counts)).
    """
    window = Window.partitionBy(*keys).orderBy(desc(count_col))
    rank = F.sum("ties").over(window) - col("ties") + 1
    ranks = aggregate(df, *keys, count_col, ties="count(*)").withColumn(
        output_col, rank.cast("int")
    )
    return df.join(ranks.drop("ties"), [*keys, count_col])


def with_cumulative_counts(
    histogram: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Add each group's cumulative count ``up_to``, ordered by ``value_col``, and its ``total``."""
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy(value_col)),
            "total": F.sum("count").over(window),
        }
    )


def exact_percentiles(
    histogram: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return linearly interpolated percentiles of integer ``value_col`` per ``key``, as decimals.

    They are computed from each value's ``count``, so cost scales with a group's distinct values.
    """
    histogram = with_cumulative_counts(histogram, [key], value_col)
    agg_exprs = {}
    for name, percentile in percentiles.items():
        # Zero-based position in the sorted values, scaled by 100.
        position = f"{percentile} * (total - 1)"
        lower = f"min(IF(up_to > {position} DIV 100, {value_col}, NULL))"
        upper = f"min(IF(up_to > ({position} + 99) DIV 100, {value_col}, NULL))"
        weight = f"max({position} % 100)"
        agg_exprs[name] = f"0.01 * ({lower} * (100 - {weight}) + {upper} * {weight})"
    return aggregate(histogram, key, **agg_exprs)
