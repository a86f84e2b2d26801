"""Forecast a city's daily maximum temperature from the preceding days using linear regression.

The target is the day-over-day change, modeled as reversion to the city's rolling mean plus a seasonal drift.
Windows run over one row per city and date, so their size is bounded by the number of dates.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilake.functions.numbers import finite, or_zero
from agrilake.functions.structs import aliased_columns
from agrilake.operators.reuse import materialize
from agrilake.plans.archive.payloads import DAILY
from agrilake.sources.warehouse import Warehouse

MODEL_FOLDER = "models/next_day_temperature"
LOOKBACK_WINDOWS_DAYS = (2, 7, 30)
RIDGE_PENALTY = 1e-3
MAX_TEMP_DELTA_C = 20.0


def _clip_temp_delta(delta: Column, limit: float) -> Column:
    """Clip a temperature delta to a plausible range so that erroneous values cannot dominate the fit."""
    return F.greatest(F.least(or_zero(delta), F.lit(limit)), F.lit(-limit))


def build_examples(
    payloads: DataFrame, max_swing_c: float = MAX_TEMP_DELTA_C
) -> DataFrame:
    """Build one example per city and date where both that day's and the previous day's maximum are known.

    `features` uses earlier days only. `clipped` counts the features that were clipped to `max_swing_c`.
    """

    def rolling_mean(measure: str, days: int) -> Column:
        return F.avg(measure).over(
            Window.partitionBy("city").orderBy("day").rangeBetween(-days, -1)
        )

    previous_max = rolling_mean("temp_max_c", 1)
    seasonal_phase = F.dayofyear("obs_date") * (2 * math.pi / 365.25)
    deltas = [
        rolling_mean("temp_max_c", days) - previous_max
        for days in LOOKBACK_WINDOWS_DAYS
    ]
    deltas.append(
        rolling_mean("temp_min_c", LOOKBACK_WINDOWS_DAYS[-1])
        - rolling_mean("temp_min_c", 1)
    )
    features = F.array(
        *[_clip_temp_delta(delta, max_swing_c) for delta in deltas],
        F.sin(seasonal_phase),
        F.cos(seasonal_phase)
    )
    clipped_count = sum(
        (F.abs(or_zero(delta)) > max_swing_c).cast("int") for delta in deltas
    )
    daily_temps = DAILY.current_entries(
        payloads, "temp_max_c", "temp_min_c"
    ).withColumn("day", F.unix_date("obs_date"))
    example_columns = aliased_columns(
        actual_max_c=F.col("temp_max_c"),
        previous_max_c=previous_max,
        features=features,
        clipped=clipped_count,
    )
    return daily_temps.select("city", "obs_date", *example_columns).dropna()


def _target_delta() -> Column:
    return F.col("actual_max_c") - F.col("previous_max_c")


def train(
    examples: DataFrame, max_swing_c: float = MAX_TEMP_DELTA_C
) -> LinearRegressionModel | None:
    """Fit the model to the training examples, or return None if there are none."""
    if examples.isEmpty():
        return None
    labelled = examples.select(
        *aliased_columns(
            features=array_to_vector("features"),
            label=_clip_temp_delta(_target_delta(), max_swing_c),
        )
    )
    return LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(labelled)


def predict(examples: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Replace the features with `predicted_max_c`, falling back to the previous day's maximum if there is no model.

    Weights are rounded for reproducibility: their least significant bits depend on training task completion order.
    """
    prediction = F.col("previous_max_c")
    if model is not None:
        terms = [
            F.col("features")[index] * round(float(weight), 8)
            for index, weight in enumerate(model.coefficients)
        ]
        prediction = F.coalesce(
            finite(sum(terms, prediction + round(model.intercept, 8))), prediction
        )
    return examples.withColumn("predicted_max_c", prediction).drop(
        "features", "clipped"
    )


def train_and_score(
    warehouse: Warehouse,
    payloads: DataFrame,
    holdout_from: date,
    max_swing_c: float = MAX_TEMP_DELTA_C,
) -> DataFrame:
    """Train on dates before `holdout_from`, save the model, and return predictions for the holdout set.

    Reports the RMSE of the model and of the previous-day baseline, along with the number of
    feature values and training labels that exceeded `max_swing_c`.
    """
    examples = materialize(build_examples(payloads, max_swing_c), "examples")
    is_training = F.col("obs_date") < holdout_from
    is_clipped_label = is_training & (F.abs(_target_delta()) > max_swing_c)
    clipped_counts = aliased_columns(
        features=or_zero(F.sum("clipped")), labels=F.count_if(is_clipped_label)
    )
    warehouse.report("clip_swings", **examples.agg(*clipped_counts).first().asDict())
    model = train(examples.filter(is_training), max_swing_c)
    if model is not None:
        model.write().overwrite().save(warehouse.path(MODEL_FOLDER))
    predictions = predict(examples.filter(F.col("obs_date") >= holdout_from), model)

    def rmse(prediction_column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_column) - F.col("actual_max_c"), 2)))

    metrics = aliased_columns(
        held_out=F.count("*"),
        model_rmse=rmse("predicted_max_c"),
        previous_day_rmse=rmse("previous_max_c"),
    )
    warehouse.report("train_and_score", **predictions.agg(*metrics).first().asDict())
    return predictions
