"""Rule-based data quality flags for soil readings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrilake.functions.arrays import names_where
from agrilake.functions.structs import aliased_columns
from agrilake.plans.migration.register import MEASURES


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the data quality checks."""

    low_battery_v: float = 3.6
    healthy_battery_v: float = 3.5
    min_temp_c: float = -10.0
    max_temp_c: float = 60.0
    min_moisture: float = 0.0


DEFAULT_THRESHOLDS = QualityThresholds()


def quality_flags(thresholds: QualityThresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    """Return the quality flag columns. Flags are never null: comparisons with a null measure are treated as false."""
    moisture, temperature, battery = map(F.col, MEASURES)

    def null_to_false(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    return aliased_columns(
        low_battery=null_to_false(battery < thresholds.low_battery_v),
        abnormal_temp=null_to_false(
            ~temperature.between(thresholds.min_temp_c, thresholds.max_temp_c)
        ),
        is_valid=null_to_false(
            (moisture >= thresholds.min_moisture)
            & (temperature <= thresholds.max_temp_c)
        ),
        sensor_health=F.when(battery >= thresholds.healthy_battery_v, "good").otherwise(
            "warning"
        ),
        missing_fields=names_where({name: F.col(name).isNull() for name in MEASURES}),
    )
