"""Forecast a departure's final delay from observations made well before its scheduled time."""

from datetime import datetime
from math import log2

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop

from flapboard.functions.clock import timestamp_ntz_literal
from flapboard.functions.frames import aggregate
from flapboard.models.linear import fit_linear_predictor
from flapboard.operators.derived import (
    EVENING_PEAK,
    MORNING_PEAK,
    is_plausible_delay,
    peak_window_sql,
)
from flapboard.sources.schemas import DEPARTURE_KEY
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Source, open_tables

# The Huber loss is linear beyond this multiple of the residual scale, and delay features grow
# logarithmically beyond an hour. This limits the influence of outliers without dropping them.
_OUTLIER_FACTOR = 5.0
_LINEAR_UP_TO_S = 3_600


def _asinh_scale_sql(seconds: str) -> str:
    return f"asinh(({seconds}) / {_LINEAR_UP_TO_S})"


FEATURES = {
    "known_delay": _asinh_scale_sql("last_known_delay_s"),
    "growth_so_far": _asinh_scale_sql("last_known_delay_s - first_delay_s"),
    "is_delayed": "last_known_delay_s > 0",
    "in_morning_peak": f"{peak_window_sql('hour_local')} = '{MORNING_PEAK}'",
    "in_evening_peak": f"{peak_window_sql('hour_local')} = '{EVENING_PEAK}'",
}


def forecast_final_delay(
    spark: SparkSession,
    source: Source,
    *,
    train_before: datetime = datetime(2027, 1, 11),
    notice_minutes: int = 60,
) -> DataFrame:
    """Return predicted and actual final delays for departures from ``train_before`` (UTC) onward.

    A Huber regression trained on earlier departures predicts the remaining delay growth. Features
    use only observations made at least ``notice_minutes`` before the scheduled departure.
    """
    staged = open_tables(spark, source)["staged_departures"]
    departures = checkpoint_df(_build_delay_trajectories(staged, notice_minutes))
    is_training = col("scheduled_departure_utc") < timestamp_ntz_literal(train_before)
    forecast = col("last_known_delay_s") + _fit_delay_growth(
        departures.where(is_training)
    )
    return departures.where(~is_training).select(
        "station_id",
        "vehicle_id",
        "scheduled_departure_utc",
        "last_known_delay_s",
        "final_delay_s",
        forecast.alias("predicted_delay_s"),
    )


def _build_delay_trajectories(staged: DataFrame, notice_minutes: int) -> DataFrame:
    """Build features for non-cancelled departures observed before and after the notice cutoff."""
    is_early = (
        f"seen_utc <= scheduled_departure_utc - INTERVAL {notice_minutes:d} MINUTES"
    )
    departures = aggregate(
        staged.where(is_plausible_delay(col("delay_seconds"))),
        *DEPARTURE_KEY,
        first_delay_s=f"min_by(delay_seconds, run_id) FILTER (WHERE {is_early})",
        last_known_delay_s=f"max_by(delay_seconds, run_id) FILTER (WHERE {is_early})",
        hour_local=f"max(hour(scheduled_departure_local)) FILTER (WHERE {is_early})",
        final_delay_s="max_by(delay_seconds, run_id)",
        has_outcome=f"max_by(NOT ({is_early} OR is_canceled), run_id)",
    )
    return departures.where(
        "last_known_delay_s IS NOT NULL AND has_outcome"
    ).selectExpr(
        "*", *(f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in FEATURES.items())
    )


def _fit_delay_growth(train_df: DataFrame) -> Column:
    """Fit delay growth and return its prediction column, or a constant if labels do not vary."""
    labelled = train_df.withColumn(
        "label", F.expr("final_delay_s - last_known_delay_s")
    )
    mean, stddev = labelled.agg(avg("label"), stddev_pop("label")).first()
    if not stddev:
        return lit(mean or 0.0)
    # Scale labels to roughly unit variance so the solver converges in fewer iterations.
    label_scale = 2.0 ** round(log2(stddev))
    scaled = labelled.withColumn("label", col("label") / label_scale)
    huber = LinearRegression(loss="huber", epsilon=_OUTLIER_FACTOR, regParam=0.001)
    return fit_linear_predictor(huber, scaled, list(FEATURES)) * label_scale
