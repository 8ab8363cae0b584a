"""Predict from past punctuality alone which departures will be six or more minutes late."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, lit, pmod, unix_date, when

from flapboard.functions.clock import timestamp_ntz_literal
from flapboard.functions.frames import aggregate, join_summary
from flapboard.models.linear import fit_linear_predictor
from flapboard.plans.departures import all_departures
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Source, open_tables

# Features that are available before a departure appears on any board.
CATEGORICAL_FEATURES = (
    "vehicle_id",
    "station_id",
    "destination_station_id",
    "type_code",
    "departure_hour_local",
    "departure_dow_local",
)

_NUM_FOLDS = 5

# Pseudo-count that smooths each category's late rate toward the network-wide rate.
_PRIOR_DEPARTURES = 30


def predict_late_departures(
    spark: SparkSession,
    source: Source,
    *,
    train_before: datetime = datetime(2026, 12, 1),
) -> DataFrame:
    """Predict late probabilities for non-cancelled departures from ``train_before`` (local) onward.

    The ``CATEGORICAL_FEATURES`` are target-encoded using earlier departures and fed to a logistic
    regression. The encodings stay in DataFrames, so the model has six coefficients at any scale.
    """
    tables = open_tables(spark, source)
    is_training = col("scheduled_departure_local") < timestamp_ntz_literal(train_before)
    day_fold = pmod(unix_date("departure_date_local"), lit(_NUM_FOLDS))
    departures = (
        all_departures(tables)
        .where("NOT is_canceled")
        .join(
            tables["vehicles"].select("vehicle_id", "type_code"), "vehicle_id", "left"
        )
        .select(
            "record_id",
            *CATEGORICAL_FEATURES,
            expr("NOT is_on_time_6min AS is_late"),
            when(is_training, day_fold).otherwise(_NUM_FOLDS).alias("fold"),
        )
    )
    label_counts = checkpoint_df(_history(departures.where(col("fold") < _NUM_FOLDS)))
    late_rate = (
        label_counts.selectExpr("sum(late) / sum(late + punctual)").first()[0] or 0.0
    )

    probability = lit(late_rate)
    if 0 < late_rate < 1:
        for feature in CATEGORICAL_FEATURES:
            departures = _with_target_encoding(
                departures, label_counts, feature, late_rate
            )
        departures = checkpoint_df(departures.drop(*CATEGORICAL_FEATURES))
        train_df = departures.where(col("fold") < _NUM_FOLDS).selectExpr(
            "*", "CAST(is_late AS DOUBLE) AS label"
        )
        estimator = LogisticRegression(regParam=1e-4, tol=1e-4)
        log_odds = fit_linear_predictor(
            estimator, train_df, [f"{feature}_risk" for feature in CATEGORICAL_FEATURES]
        )
        probability = 1 / (1 + exp(-log_odds))
    test_df = departures.where(col("fold") == _NUM_FOLDS)
    return test_df.select("record_id", "is_late", probability.alias("late_probability"))


def _history(train_df: DataFrame) -> DataFrame:
    """Count late and on-time departures per fold and category of each feature in a single pass."""
    grouped = train_df.groupingSets(
        [[feature, "fold"] for feature in CATEGORICAL_FEATURES],
        *CATEGORICAL_FEATURES,
        "fold",
    )
    return grouped.agg(
        expr("count_if(is_late) AS late"), expr("count_if(NOT is_late) AS punctual")
    )


def _with_target_encoding(
    df: DataFrame, label_counts: DataFrame, feature: str, late_rate: float
) -> DataFrame:
    """Target-encode ``feature`` as its smoothed log odds of lateness relative to the network.

    Training rows are encoded out of fold, with folds assigned by day. Otherwise a row's own label
    would leak into its encoding, and the regression would overfit rare categories.
    """

    def out_of_fold_sql(fold: int) -> str:
        late = f"sum(IF(fold = {fold}, 0, late)) / {late_rate}D"
        punctual = f"sum(IF(fold = {fold}, 0, punctual)) / {1 - late_rate}D"
        return (
            f"ln(({late} + {_PRIOR_DEPARTURES}) / ({punctual} + {_PRIOR_DEPARTURES}))"
        )

    fold_exprs = ", ".join(out_of_fold_sql(fold) for fold in range(_NUM_FOLDS + 1))
    encodings = aggregate(
        label_counts.dropna(subset=feature), feature, risks=f"array({fold_exprs})"
    )
    joined = join_summary(df, encodings, feature)
    return joined.selectExpr(
        "* EXCEPT (risks)", f"coalesce(risks[fold], 0) AS {feature}_risk"
    )
