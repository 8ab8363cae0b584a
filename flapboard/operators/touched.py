"""Identify stored departures that new observations may affect, without shuffling the stored rows.

A board covers one station's next few hours, so on most days a load touches few station-hours.
These are recorded in a bounded-size Bloom filter, which has no false negatives. Occasional false
positives only cost extra work: their departures go through the merge and come out unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flapboard.functions.frames import aggregate, broadcast_if_small

# With 64-bit words, the false positive rate is about 10% at six million station-hours.
FILTER_WORDS = 1 << 19

_STATION_HOUR_HASH = "xxhash64(station_id, CAST(scheduled_departure_utc AS DATE), hour(scheduled_departure_utc))"
_BLOOM_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright({_STATION_HOUR_HASH}, {shift}) & 63))"
    for shift in (40, 46, 52)
)


def with_bloom_bits(departures: DataFrame) -> DataFrame:
    """Add the Bloom filter ``word`` index and ``bits`` mask for each row's station-hour."""
    return departures.selectExpr(
        "*",
        f"pmod({_STATION_HOUR_HASH}, {FILTER_WORDS}) AS word",
        f"{_BLOOM_BITS} AS bits",
    )


def build_bloom_filter(bloom_bits: DataFrame) -> DataFrame:
    """Build a Bloom filter by combining the ``bits`` of each ``word`` with a bitwise OR."""
    return aggregate(bloom_bits, "word", noted="bit_or(bits)")


def with_touched_flag(departures: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``is_touched``, true for station-hours in ``bloom_filter`` and for false positives."""
    joined = with_bloom_bits(departures).join(
        broadcast_if_small(bloom_filter, FILTER_WORDS), "word", "left"
    )
    return joined.select(
        *departures.columns, expr("(noted & bits) <=> bits AS is_touched")
    )


def touched(departures: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_touched_flag` to departures that must be merged."""
    return departures.where("is_touched").drop("is_touched")


def filter_untouched(departures: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_touched_flag` to departures guaranteed not to change."""
    return departures.where("NOT is_touched").drop("is_touched")
