"""Detect anomalous readings using per-sensor baselines.

Baselines use the median and interquartile range (IQR), which, unlike the mean, are robust to the outliers being
detected. A reading's anomaly score is its absolute robust z-score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.arrays import names_where
from agrilake.functions.numbers import finite
from agrilake.functions.structs import build_struct
from agrilake.operators.joins import lookup
from agrilake.operators.reuse import materialize
from agrilake.plans.migration.documents import (
    MigrationRun,
    enriched_document_columns,
    merge_readings,
)
from agrilake.plans.migration.register import MEASURES
from agrilake.sources.files import write_parquet
from agrilake.sources.warehouse import Warehouse

BASELINES_FOLDER = "models/sensor_baselines"
DOCUMENTS_FOLDER = "flagged_documents"

SCORE_THRESHOLD = 3.5
# Quartiles of smaller samples are unreliable, so fall back to a broader group where possible.
MIN_BASELINE_READINGS = 8

_IQR_TO_STDDEV_RATIO = 1.349
# Quantize values to this many bits of relative precision to bound the size of the percentile histograms.
_PRECISION_BITS = 10
# Minimum spread as a fraction of the median, so tiny fluctuations in a near-constant sensor are not flagged.
_MIN_RELATIVE_SPREAD = 0.01


def _baseline(measure: str) -> Column:
    """Return an aggregate expression for a measure's median, spread and sample count."""
    value = finite(F.col(measure))
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.abs(value))) - _PRECISION_BITS)
    quartiles = F.percentile(
        F.coalesce(F.rint(F.try_divide(value, step)) * step, value), [0.25, 0.5, 0.75]
    )
    spread = (quartiles[2] - quartiles[0]) / _IQR_TO_STDDEV_RATIO
    return build_struct(center=quartiles[1], spread=spread, readings=F.count(value))


def fit_baselines(
    readings: DataFrame, min_readings: int = MIN_BASELINE_READINGS
) -> DataFrame:
    """Return one row per sensor with a `<measure>_baseline` column for each measure.

    Sensors with too few readings fall back to their model's baseline, then the fleet's, so all readings can be scored.
    The spread is floored at the median per-sensor spread to avoid false positives on unusually stable sensors.
    """
    rollup_stats = readings.rollup("model", "sensor_id").agg(
        F.grouping_id().alias("level"),
        *[_baseline(name).alias(name) for name in MEASURES],
    )
    rollup_stats = materialize(rollup_stats, "baselines")
    sensors, models, fleet = (
        rollup_stats.filter(F.col("level") == level) for level in (0, 1, 3)
    )

    def null_if_undersampled(baseline: Column) -> Column:
        return F.when(baseline["readings"] >= min_readings, baseline)

    median_spreads = sensors.agg(
        *[
            F.percentile_approx(null_if_undersampled(F.col(name))["spread"], 0.5)
            for name in MEASURES
        ]
    ).first()
    fleet_baselines = fleet.agg(
        *[
            F.array(F.max(f"{name}.center"), F.max(f"{name}.spread"))
            for name in MEASURES
        ]
    ).first()
    baselines = []
    for name, median_spread, (fleet_center, fleet_spread) in zip(
        MEASURES, median_spreads, fleet_baselines, strict=True
    ):
        preferred_baseline = F.coalesce(
            null_if_undersampled(F.col(name)),
            null_if_undersampled(F.col("of_model")[name]),
        )
        center = F.coalesce(preferred_baseline["center"], F.lit(fleet_center))
        spread = F.coalesce(preferred_baseline["spread"], F.lit(fleet_spread))
        spread = F.greatest(
            spread,
            F.lit(median_spread),
            F.abs(center) * _MIN_RELATIVE_SPREAD,
            F.lit(1e-9),
        )
        baselines.append(
            build_struct(center=center, spread=spread).alias(f"{name}_baseline")
        )
    model_baselines = models.select("model", build_struct(*MEASURES).alias("of_model"))
    return lookup(sensors, model_baselines, ["model"]).select("sensor_id", *baselines)


def _anomaly_score(measure: str) -> Column:
    baseline = F.col(f"{measure}_baseline")
    return F.abs(F.col(measure) - baseline["center"]) / baseline["spread"]


def with_anomaly(
    readings: DataFrame, baselines: DataFrame, score_limit: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add an `anomaly` struct with a detection flag, the measures scoring above `score_limit` and the maximum score."""
    max_score = F.greatest(*map(_anomaly_score, MEASURES))
    anomaly = build_struct(
        anomaly_detected=F.coalesce(max_score > score_limit, F.lit(False)),
        anomalous_measures=names_where(
            {name: _anomaly_score(name) > score_limit for name in MEASURES}
        ),
        anomaly_score=max_score,
    )
    return lookup(readings, baselines, ["sensor_id"], "left").select(
        *readings.columns, anomaly.alias("anomaly")
    )


def flag_documents(
    warehouse: Warehouse,
    readings: DataFrame,
    sensors: DataFrame,
    run: MigrationRun,
    score_limit: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Fit and save the baselines, then write and return the migrated documents with anomaly flags populated."""
    merged = merge_readings(readings, sensors)
    baselines = write_parquet(fit_baselines(merged), warehouse.path(BASELINES_FOLDER))
    documents = with_anomaly(merged, baselines, score_limit).select(
        *enriched_document_columns(run, ["anomaly.*"])
    )
    return write_parquet(documents, warehouse.path(DOCUMENTS_FOLDER))
