"""Tests that compare approximations with exact results and evaluate models on held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.plans.insights import forecast, queries, sketches, sql
from tests.support import collect_dicts, run_sql, collect_sorted_tuples
from tests.tables import NAN, make_daily_series, make_df, make_payload, write_tables

DATA_DIR_FIXTURES = ["awkward_dir", "large_dir", "empty_dir"]


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_distinct_counts_are_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(
        tuple(row.values()) for row in run_sql(sql.EXACT_ACTIVE_DEVICES, data_dir)
    )
    estimated = collect_sorted_tuples(
        queries.approximate_active_devices(spark, data_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3:] for row in estimated] == [
        pytest.approx(row[3:], rel=0.05) for row in exact
    ]


def test_distinct_counts_above_sketch_size_ignore_duplicates_and_blank_ids(spark):
    def estimate_per_period(copies: int) -> list[tuple]:
        device_number = F.col("id") % 100_000
        ingested_at = F.timestamp_seconds(F.col("id") % 2 * 86_400)
        columns = aliased_columns(
            device_id=device_number.cast("string"), farm_id="", ingested_at=ingested_at
        )
        estimates_df = sketches.active_devices(
            spark.range(100_000 * copies, numPartitions=copies).select(*columns)
        )
        return collect_sorted_tuples(
            estimates_df, "grain", "active_devices", "active_farms"
        )

    baseline = estimate_per_period(1)
    assert [devices for _, devices, _ in baseline] == pytest.approx(
        [50_000, 50_000, 100_000, 100_000], rel=0.05
    )
    assert {farms for _, _, farms in baseline} == {0}
    assert estimate_per_period(3) == baseline


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_percentiles_are_observed_values_within_one_percent_rank_error(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    values_by_farm = {
        row["farm_id"]: row["moisture_values"]
        for row in run_sql(sql.MOISTURE_VALUES_PER_FARM, data_dir)
    }
    estimated = collect_sorted_tuples(
        queries.approximate_moisture_percentiles(spark, data_dir)
    )
    assert [row[:2] for row in estimated] == sorted(
        (farm, len(values)) for farm, values in values_by_farm.items()
    )
    for farm, count, *estimates in estimated:
        values = np.array(values_by_farm[farm])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_approximate_neighbors_meet_recall_threshold_and_are_deterministic(
    spark, large_dir
):
    embeddings = run_sql("FROM embeddings ORDER BY vec_id", large_dir)
    index_by_id = {row["vec_id"]: index for index, row in enumerate(embeddings)}
    vectors = np.array([row["embedding"] for row in embeddings])
    distances = np.array([((vectors - vector) ** 2).sum(axis=1) for vector in vectors])
    exact_distances = np.sort(distances)[:, 1:3]

    neighbors = collect_sorted_tuples(
        queries.approximate_nearest_vectors(spark, large_dir)
    )

    assert [row[:2] for row in neighbors] == [
        (vec_id, rank) for vec_id in index_by_id for rank in (1, 2, 3)
    ]
    assert len(
        {(vec_id, neighbor_id) for vec_id, _, neighbor_id, _ in neighbors}
    ) == len(neighbors)
    assert [row[3] for row in neighbors] == pytest.approx(
        [distances[index_by_id[row[0]], index_by_id[row[2]]] for row in neighbors]
    )
    approx_distances = np.array([row[3] for row in neighbors]).reshape(-1, 3)[:, 1:]
    assert (approx_distances <= exact_distances[:, 1:] + 1e-9).mean() >= 0.6
    assert approx_distances.sum() <= 1.05 * exact_distances.sum()
    assert (
        collect_sorted_tuples(queries.approximate_nearest_vectors(spark, large_dir))
        == neighbors
    )


def test_approximate_neighbors_skip_invalid_vectors(spark, awkward_dir, empty_dir):
    neighbors = collect_sorted_tuples(
        queries.approximate_nearest_vectors(spark, awkward_dir),
        "vec_id",
        "neighbor_rank",
        "neighbor_id",
    )
    assert [neighbor_id for _, _, neighbor_id in neighbors] == [
        7,
        8,
        9,
        8,
        7,
        9,
        9,
        7,
        8,
        10,
        7,
        8,
        11,
        7,
        8,
        12,
        11,
        7,
    ]
    assert queries.approximate_nearest_vectors(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_farm_clusters_converge_with_inertia_no_worse_than_moisture_bands(
    request, spark, tables
):
    farms = collect_sorted_tuples(
        queries.farm_condition_clusters(spark, request.getfixturevalue(tables))
    )
    points = np.array([farm[1:4] for farm in farms])
    clusters = np.array([farm[4] for farm in farms])

    centroid_distances = {
        c: ((points - points[clusters == c].mean(axis=0)) ** 2).sum(axis=1)
        for c in set(clusters)
    }
    assigned_distances = np.array(
        [centroid_distances[cluster][index] for index, cluster in enumerate(clusters)]
    )
    bands = np.array_split(points[points[:, 1].argsort(stable=True)], 5)
    assert set(clusters) <= set(range(5))
    assert (
        assigned_distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-12
    ).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= sum(((band - band.mean(axis=0)) ** 2).sum() for band in bands) + 1e-12
    )


def test_clustering_recovers_five_synthetic_farm_clusters(spark, tmp_path):
    rng = np.random.default_rng(6)
    centroids = [(5, 10, 90), (30, 25, 20), (15, 40, 55), (35, 55, 85), (0, 70, 30)]
    farms = [
        (f"{cluster}-{farm}", centroids[cluster] + rng.normal(size=3))
        for cluster in range(5)
        for farm in range(10 + cluster)
    ]
    invalid_farms = [("no humidity", (1.0, 1.0, NAN)), (None, (1.0, 1.0, 1.0))]
    readings = [
        (index, "D", farm, tuple(measurements))
        for index, (farm, measurements) in enumerate(farms + invalid_farms)
    ]

    clusters_df = queries.farm_condition_clusters(
        spark, write_tables(tmp_path, farm_readings=readings)
    )

    assert collect_sorted_tuples(clusters_df, "farm_id", "cluster_id") == sorted(
        (farm, int(farm[0])) for farm, _ in farms
    )


def test_clustering_returns_no_rows_for_empty_input(spark, empty_dir):
    assert queries.farm_condition_clusters(spark, empty_dir).isEmpty()


def test_saved_temperature_model_beats_previous_day_baseline_on_holdout(
    spark, large_dir, warehouse
):
    rows = collect_dicts(
        queries.next_day_temperature_model(spark, large_dir, root=warehouse.root.path)
    )

    def rmse(prediction_col: str) -> float:
        return float(
            np.sqrt(
                np.mean(
                    [(row[prediction_col] - row["actual_max_c"]) ** 2 for row in rows]
                )
            )
        )

    metrics = {
        "model_rmse": rmse("predicted_max_c"),
        "previous_day_rmse": rmse("previous_max_c"),
    }
    examples = sorted(
        tuple(row.values()) for row in run_sql(sql.HELD_OUT_TEMPERATURES, large_dir)
    )
    assert sorted(tuple(row.values())[:4] for row in rows) == examples
    assert metrics["model_rmse"] < metrics["previous_day_rmse"]
    assert warehouse.reports("train_and_score") == [
        pytest.approx({"held_out": len(rows), **metrics})
    ]
    assert (
        LinearRegressionModel.load(warehouse.path(forecast.MODEL_FOLDER)).numFeatures
        > 0
    )


def make_daily_highs_df(start: date, highs: list[float]):
    dates = [(start + timedelta(offset)).isoformat() for offset in range(len(highs))]
    return make_df(
        "weather_payloads",
        [
            make_payload(
                1, "Ames", "2026-06-01", daily=make_daily_series(dates, highs, highs)
            )
        ],
    )


def test_model_learns_mean_reversion_despite_missing_values_and_outliers(warehouse):
    rng = np.random.default_rng(7)
    deviation = 0.0
    highs = []
    for day in range(500):
        deviation = 0.5 * deviation + rng.normal(scale=3)
        highs.append(None if day % 41 == 0 else 15 + 10 * np.sin(day / 58) + deviation)
    highs[100] = 9999.0

    forecast.train_and_score(
        warehouse,
        make_daily_highs_df(date(2025, 1, 1), highs),
        holdout_from=date(2026, 1, 1),
    )

    (metrics,), (clipped_counts,) = map(
        warehouse.reports, ["train_and_score", "clip_swings"]
    )
    assert clipped_counts["labels"] == 2 and clipped_counts["features"] > 0
    assert metrics["model_rmse"] < metrics["previous_day_rmse"]


def test_features_do_not_leak_same_day_or_future_values():
    def collect_features(highs: list[float]) -> list[tuple]:
        return collect_sorted_tuples(
            forecast.build_examples(make_daily_highs_df(date(2026, 5, 1), highs)),
            "obs_date",
            "features",
        )

    assert (
        collect_features([10.0, 14.0, 11.0, 12.0])[:2]
        == collect_features([10.0, 14.0, 40.0, -5.0])[:2]
    )


@pytest.mark.parametrize(
    ("holdout_day", "expected"), [(1, [10.0, 14.0]), (3, [18.0])], ids=["none", "one"]
)
def test_model_predicts_with_zero_or_one_training_example(
    warehouse, holdout_day, expected
):
    payloads_df = make_daily_highs_df(date(2026, 5, 1), [10.0, 14.0, 11.0])
    predictions_df = forecast.train_and_score(
        warehouse, payloads_df, date(2026, 5, holdout_day)
    )
    assert [
        predicted
        for _, predicted in collect_sorted_tuples(
            predictions_df, "obs_date", "predicted_max_c"
        )
    ] == expected
