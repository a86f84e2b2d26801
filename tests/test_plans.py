"""Test the query plan properties that determine whether a job scales on a cluster."""

import pytest
from agrilake.plans.cache.queries import cache_prefix_scan
from agrilake.plans.migration.queries import orphan_readings
from agrilake.plans.readings.queries import posted_measure_stats
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def whole_scan_descriptions(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (cache_prefix_scan, "StringStartsWith(cache_key,agri:)"),
    ],
)
def test_filters_are_pushed_down(spark, awkward_dir, job, pushed):
    assert pushed in physical_plan(job(spark, awkward_dir))


def test_unused_columns_are_pruned(spark, awkward_dir):
    assert "soil_moisture" not in physical_plan(orphan_readings(spark, awkward_dir))


def test_json_body_is_parsed_once(spark, awkward_dir):
    optimized_plan = (
        posted_measure_stats(spark, awkward_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert optimized_plan.count("parseJson") == 1
