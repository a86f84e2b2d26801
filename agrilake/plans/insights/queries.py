"""Entry points for similarity search, approximate aggregations and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.vectors import is_valid_vector
from agrilake.operators.approximate_neighbors import approximate_neighbors
from agrilake.operators.neighbors import exact_neighbors
from agrilake.plans.insights import farms, forecast, sketches
from agrilake.sources.files import read_table
from agrilake.sources.warehouse import Warehouse


def _read_vectors(spark: SparkSession, data_dir: str, dimensions: int) -> DataFrame:
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector(F.col("embedding"), dimensions)
    )
    return valid_embeddings.withColumnsRenamed({"vec_id": "id", "embedding": "vector"})


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 3, dimensions: int = 64
) -> DataFrame:
    """Find the exact nearest neighbors of each label's lowest-id vector among all vectors, including itself."""
    vectors = _read_vectors(spark, data_dir, dimensions)
    by_label = vectors.dropna(subset="label").groupBy("label")
    query_vectors = by_label.agg(
        F.min("id").alias("id"), F.min_by("vector", "id").alias("vector")
    )
    return exact_neighbors(query_vectors, vectors, k)


def approximate_nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    dimensions: int = 64,
    recall: float = 0.75,
) -> DataFrame:
    """Find each vector's approximate nearest neighbors for a target `recall`, without comparing all pairs."""
    vectors = _read_vectors(spark, data_dir, dimensions).select("id", "vector")
    return approximate_neighbors(vectors, k, recall).withColumnRenamed(
        "query_id", "vec_id"
    )


def similar_farms(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Find each farm's exact nearest neighbors by growing conditions."""
    return farms.find_similar_farms(
        farms.build_scaled_features(read_table(spark, data_dir, "farm_readings")), k
    )


def farm_condition_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 5
) -> DataFrame:
    """Cluster farms by growing conditions using k-means."""
    return farms.assign_clusters(
        farms.build_scaled_features(read_table(spark, data_dir, "farm_readings")),
        clusters,
    )


def farm_daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each farm's daily soil moisture with its city's rainfall to help detect dry soil on days without rain."""
    table_names = ("soil_readings", "sensors", "graph_nodes", "weather_payloads")
    return farms.aggregate_daily_conditions(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def approximate_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct devices and farms reported per day, week and month."""
    return sketches.active_devices(read_table(spark, data_dir, "farm_readings"))


def approximate_moisture_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of soil moisture per farm."""
    return sketches.estimate_moisture_percentiles(
        *[read_table(spark, data_dir, name) for name in ("soil_readings", "sensors")]
    )


def next_day_temperature_model(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    holdout_from: date = date(2026, 5, 1),
    max_swing_c: float = forecast.MAX_TEMP_DELTA_C,
) -> DataFrame:
    """Train and save a model of a city's next-day maximum temperature, and return its holdout predictions."""
    payloads = read_table(spark, data_dir, "weather_payloads")
    return forecast.train_and_score(
        Warehouse(spark, root), payloads, holdout_from, max_swing_c
    )
