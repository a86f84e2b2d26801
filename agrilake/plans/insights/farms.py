"""Compare and cluster farms by growing conditions, and join their soil readings with weather data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.numbers import or_zero
from agrilake.functions.structs import aliased_columns
from agrilake.functions.times import parse_instant, utc_date
from agrilake.operators.clustering import fit_kmeans, nearest_center
from agrilake.operators.joins import lookup
from agrilake.operators.ranking import number_rows
from agrilake.operators.reuse import materialize
from agrilake.operators.spatial import nearest_points
from agrilake.plans.archive.payloads import DAILY
from agrilake.plans.graph.paths import FARM
from agrilake.plans.migration.register import get_latest_sensors, join_sensors
from agrilake.plans.readings.collection import with_measures

FEATURES = {
    "temp_scaled": "temp_c",
    "moisture_scaled": "moisture",
    "humidity_scaled": "humidity",
}
CONVERGENCE_TOLERANCE = 0.01


def build_scaled_features(readings: DataFrame) -> DataFrame:
    """Average the three measures per farm, drop farms missing any of them, and min-max scale each to [0, 1]."""
    by_farm = with_measures(readings).groupBy("farm_id")
    means = materialize(
        by_farm.agg(*[F.avg(m).alias(name) for name, m in FEATURES.items()]).dropna(),
        "farms",
    )
    ranges = means.agg(
        *[F.array(F.min(name), F.max(name)).alias(name) for name in FEATURES]
    ).first()

    def min_max_scale(name: str) -> Column:
        low, high = (bound or 0.0 for bound in ranges[name])
        return or_zero(F.try_divide(F.col(name) - low, F.lit(high - low)))

    return means.withColumns({name: min_max_scale(name) for name in FEATURES})


def find_similar_farms(features: DataFrame, k: int) -> DataFrame:
    """Return the exact `k` nearest neighbors of each farm from `build_scaled_features`, including the farm itself."""
    neighbors = nearest_points(
        features.withColumnRenamed("farm_id", "id"), list(FEATURES), k
    )
    return neighbors.withColumnsRenamed(
        {"id": "farm_id", "neighbor_id": "neighbor_farm_id"}
    )


def assign_clusters(features: DataFrame, num_clusters: int) -> DataFrame:
    """Add each farm's k-means cluster as `cluster_id`.

    Centers are initialized from equal-frequency soil moisture buckets, so no random seed is needed and the
    clusters are at least as compact as those buckets.
    """
    farm_count = features.count()
    if not farm_count:
        return features.withColumn("cluster_id", F.lit(0))
    points = number_rows(features, ["moisture_scaled", "farm_id"], "place")
    bucket_size, remainder = divmod(farm_count, num_clusters)
    bucket_ends = [i * bucket_size + min(i, remainder) for i in range(1, num_clusters)]
    initial_cluster = sum(
        ((F.col("place") > end).cast("int") for end in bucket_ends),
        F.lit(0).cast("int"),
    )
    centers = fit_kmeans(points, list(FEATURES), initial_cluster, CONVERGENCE_TOLERANCE)
    return features.withColumn("cluster_id", nearest_center(list(FEATURES), centers))


def aggregate_daily_conditions(
    readings: DataFrame, sensors: DataFrame, nodes: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return mean soil moisture per farm and UTC day, with the farm's city and daily rainfall where available.

    Readings are pre-aggregated per sensor and day, and every lookup table is unique on its join key.
    """
    obs_date = utc_date(parse_instant(F.col("ts_utc"))).alias("obs_date")
    sensor_daily = (
        readings.dropna(subset="soil_moisture")
        .groupBy("sensor_id", obs_date)
        .agg(*aliased_columns(count=F.count("*"), total=F.sum("soil_moisture")))
    )
    farm_daily = (
        join_sensors(
            sensor_daily.dropna(subset="obs_date"),
            get_latest_sensors(sensors, "farm_id").dropna(),
        )
        .groupBy("farm_id", "obs_date")
        .agg(
            *aliased_columns(
                reading_count=F.sum("count"),
                avg_moisture=F.sum("total") / F.sum("count"),
            )
        )
    )
    farms_with_location = nodes.filter(
        (F.col("node_label") == FARM) & F.col("props.location").isNotNull()
    )
    last_location = F.max_by("props.location", "node_id").alias("city")
    cities = farms_with_location.groupBy(F.col("props.id").alias("farm_id")).agg(
        last_location
    )
    rain = DAILY.current_entries(payloads, "precip_mm").select(
        "city", "obs_date", F.col("precip_mm").alias("rain_mm")
    )
    return lookup(
        lookup(farm_daily, cities, ["farm_id"], "left"),
        rain,
        ["city", "obs_date"],
        "left",
    )
