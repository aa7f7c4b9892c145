"""Forecasts of a production line's next reading from its recent readings.

Both models are trained on readings loaded before a cutoff and score those loaded at or after it.
A reading's features are computed only from earlier readings in its series.
"""

from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lag,
    least,
    lit,
    when,
)

from beltline.history.series import SERIES_KEY
from beltline.history.state import filter_has_game
from beltline.operators.sequences import compute_segment_id, with_lookback
from beltline.records import TICK_COL
from beltline.sources.storage import materialize

RECENT_READINGS = 8
FEATURES = ["previous", "before_previous", "recent_mean", "recent_stalls"]

# A small ridge penalty keeps the fit stable when features are nearly collinear.
_REG_PARAM = 1e-4


def _clamp_to_unit_interval(value: Column) -> Column:
    return least(greatest(value, lit(0.0)), lit(1.0))


def build_series_features(history: DataFrame) -> DataFrame:
    """Compute utilization (``actual``) and features for valid readings after a series' first."""
    output = F.max("production_actual")
    capacity = F.max("production_theoretical")
    valid_readings = (
        filter_has_game(history)
        .groupBy(*SERIES_KEY, TICK_COL)
        .agg(
            when(capacity > 0, output / capacity).alias("actual"),
            (output == 0).alias("stalled"),
            F.min("event_time").alias("loaded_at"),
        )
        .dropna()
        .withColumn("actual", _clamp_to_unit_interval(col("actual")))
    )

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-RECENT_READINGS, -1)
        previous = lag("actual").over(window)
        return {
            "previous": previous,
            "before_previous": coalesce(lag("actual", 2).over(window), previous),
            "recent_mean": avg("actual").over(lookback_window),
            "recent_stalls": avg(col("stalled").cast("int")).over(lookback_window),
            "features_loaded_at": F.max("loaded_at").over(lookback_window),
        }

    features_df = with_lookback(
        valid_readings,
        SERIES_KEY,
        [TICK_COL],
        compute_segment_id(TICK_COL),
        build_lag_features,
        RECENT_READINGS,
    )
    return features_df.filter(col("previous").isNotNull())


def _train_test_split(
    features_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets by load time.

    With late-arriving data, a row loaded before the cutoff can have features loaded after it.
    Such rows are excluded from both sets to prevent leakage.
    """
    materialized_df = materialize(features_df)
    train_df = materialized_df.filter(
        greatest("loaded_at", "features_loaded_at") < lit(cutoff)
    )
    return train_df, materialized_df.filter(col("loaded_at") >= lit(cutoff))


def _fit_linear_score(
    estimator: Estimator, train_df: DataFrame, label: Column
) -> Column:
    """Fit a linear model and return its score as a column expression over the features."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = estimator.fit(
        assembler.transform(train_df.withColumn("label", label.cast("double")))
    )
    terms = (
        float(weight) * col(name) for name, weight in zip(FEATURES, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def forecast_utilization(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict utilization for readings loaded at or after ``cutoff`` using linear regression.

    If the training set is empty, ``predicted`` falls back to the mean of the recent readings.
    """
    train_df, test_df = _train_test_split(build_series_features(history), cutoff)
    predicted = col("recent_mean")
    if not train_df.isEmpty():
        estimator = LinearRegression(solver="normal", regParam=_REG_PARAM)
        predicted = _fit_linear_score(estimator, train_df, col("actual"))
    forecast = _clamp_to_unit_interval(predicted).alias("predicted")
    return test_df.select(*SERIES_KEY, TICK_COL, "actual", "previous", forecast)


def stall_risk(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that a running line's next output is zero using logistic regression.

    If the training set is empty, ``risk`` falls back to the stall rate of the recent readings.
    """
    train_df, test_df = _train_test_split(
        build_series_features(history).filter(col("previous") > 0), cutoff
    )
    risk = col("recent_stalls")
    if not train_df.isEmpty():
        estimator = LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-4)
        risk = 1 / (1 + exp(-_fit_linear_score(estimator, train_df, col("stalled"))))
    return test_df.select(*SERIES_KEY, TICK_COL, "stalled", risk.alias("risk"))
