"""Edge-case tests for column expressions. Malformed strings are synthetic test data."""

import re
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrilake.functions import (
    arrays,
    json_values,
    numbers,
    text,
    times,
    vectors,
    weather,
)
from tests.support import parse_utc, physical_plan, collect_dicts, collect_sorted_tuples
from tests.tables import INVALID_TIMESTAMPS, INFINITY, NAN, make_df


def assert_function_outputs(function, data_type: str, cases: list[tuple]) -> None:
    """Assert that the column function returns the expected value for each (input, expected) pair."""
    input_df = make_df(f"value {data_type}", [(value,) for value, _ in cases])
    results = collect_dicts(input_df.select(function(F.col("value")).alias("result")))
    assert [row["result"] for row in results] == [expected for _, expected in cases]


def test_parse_instant_requires_seconds_and_timezone():
    valid_cases = [
        ("2026-06-30T10:00:00Z", parse_utc("2026-06-30T10:00")),
        ("2026-06-30T23:30:00-07:00", parse_utc("2026-07-01T06:30")),
        ("2026-06-29T00:30:00.5-23:59", parse_utc("2026-06-30T00:29:00.5")),
        ("2026-06-30T10:00:00+19:00", parse_utc("2026-06-29T15:00")),
        ("2024-02-29T00:00:00.9999999+05:30", parse_utc("2024-02-28T18:30:00.999999")),
    ]
    assert_function_outputs(
        times.parse_instant,
        "string",
        valid_cases + [(value, None) for value in INVALID_TIMESTAMPS],
    )


def test_iso_formatting_truncates_fractions_and_ignores_session_timezone():
    cases = [
        (parse_utc("2026-03-08T02:30:00"), "2026-03-08T02:30:00.000Z"),
        (parse_utc("2026-06-30T10:00:01.001999"), "2026-06-30T10:00:01.001Z"),
        (parse_utc("2026-06-30T10:00:00.5"), "2026-06-30T10:00:00.500Z"),
        (parse_utc("1969-12-31T23:59:59.999999"), "1969-12-31T23:59:59.999Z"),
    ]
    assert_function_outputs(times.iso_millis, "timestamp", [*cases, (None, None)])
    assert_function_outputs(
        times.iso_seconds,
        "timestamp",
        [(instant, f"{iso[:19]}Z") for instant, iso in cases],
    )


def test_utc_hour_and_date_handle_pre_epoch_timestamps():
    assert_function_outputs(
        times.utc_hour,
        "timestamp",
        [(parse_utc("1969-12-31T23:59:59.5"), parse_utc("1969-12-31T23:00"))],
    )
    date_cases = [
        (parse_utc("1969-12-31T23:59:59.5"), date(1969, 12, 31)),
        (parse_utc("2026-07-01"), date(2026, 7, 1)),
    ]
    assert_function_outputs(times.utc_date, "timestamp", date_cases)


def test_seconds_between_rounds_down_for_short_and_long_intervals():
    cases = [
        (parse_utc("1970-01-01T00:00:00.999999"), 0),
        (parse_utc("9999-12-30T23:59:59.999999"), 253_402_214_399),
    ]
    assert_function_outputs(
        lambda end: times.seconds_between(F.lit(parse_utc("1970-01-01")), end),
        "timestamp",
        cases,
    )


def test_year_before_maps_leap_day_to_march_first():
    assert_function_outputs(
        times.year_before,
        "date",
        [(date(2024, 2, 29), date(2023, 3, 1)), (date(2025, 2, 28), date(2024, 2, 28))],
    )


def test_timestamp_prefilter_allows_for_large_negative_utc_offsets():
    cases = [("2026-06-29T00:01:00-23:59", True), ("2026-06-28T23:59:59Z", False)]
    assert_function_outputs(
        lambda value: times.may_be_since(value, parse_utc("2026-06-30")),
        "string",
        cases,
    )


@pytest.mark.parametrize("value", ["yesterday", "2026-06-30T10:00:00"])
def test_as_instant_requires_iso_timestamp_with_timezone(value):
    with pytest.raises(ValueError):
        times.as_instant(value)


def test_finite_replaces_only_nan_and_infinity_with_null():
    unchanged_cases = [(value, value) for value in (0.0, -1.5, 1.7e308, 5e-324, None)]
    assert_function_outputs(
        numbers.finite,
        "double",
        [*unchanged_cases, (NAN, None), (INFINITY, None), (-INFINITY, None)],
    )


def test_format_fixed_point_rounds_decimal_representation_half_up():
    cases = [
        (1.005, "1.01"),
        (-1.005, "-1.01"),
        (-0.001, "0.00"),
        (30.0, "30.00"),
        (1e40, f"{10**40}.00"),
    ]
    assert_function_outputs(
        lambda value: numbers.format_fixed_point(value, 2),
        "double",
        [*cases, (None, None)],
    )


def test_rounded_mean_rounds_half_to_even():
    df = make_df(
        "key int, value double",
        [(1, 0.12), (1, 0.13), (2, 0.13), (2, 0.14), (2, None), (3, None)],
    )
    means_df = df.groupBy("key").agg(numbers.rounded_mean(F.col("value"), 2))
    assert collect_sorted_tuples(means_df) == [(1, 0.12), (2, 0.14), (3, None)]


def test_aggregates_include_values_that_overflow_decimal():
    groups = [[3.4e38, 10.0], [2e18, 1.0], [1e30, 9.0, -1e30], [1.5e308, 1.5e308]]
    df = make_df(
        "key int, value double",
        [(key, value) for key, values in enumerate(groups) for value in values],
    )
    value = F.col("value")
    aggregates = (
        numbers.rounded_mean(value, 2),
        numbers.rounded_sum(value, 2),
        numbers.round_half_even(F.max(value), 2),
    )
    assert collect_sorted_tuples(df.groupBy("key").agg(*aggregates)) == [
        (0, 1.7e38, 3.4e38, 3.4e38),
        (1, 1e18, 2e18, 2e18),
        (2, 3.0, 9.0, 1e30),
        (3, 1.5e308, float("inf"), 1.5e308),
    ]


def test_exact_mean_ignores_null_array_elements():
    cases = [
        ([0.1, 0.2, None, 0.3], Decimal("0.2")),
        ([None], None),
        ([], None),
        (None, None),
    ]
    assert_function_outputs(arrays.exact_mean, "array<double>", cases)


def test_code_unit_sum_includes_both_halves_of_surrogate_pair():
    assert_function_outputs(
        text.code_unit_sum,
        "string",
        [("AB", 131), ("é", 233), ("🌱", 0xD83C + 0xDF31), ("", 0)],
    )


def test_zero_padding_does_not_truncate():
    assert_function_outputs(
        lambda value: text.zero_padded(value, 4),
        "bigint",
        [(7, "0007"), (123456, "123456")],
    )


def test_safe_name_replaces_each_unsafe_character_with_one_underscore():
    assert_function_outputs(text.safe_name, "string", [("a/b c.d-e_🌱", "a_b_c.d-e__")])


def test_safe_name_replaces_leading_and_trailing_unsafe_characters():
    names = [
        name
        for code_point in range(0x180)
        for name in (f"{chr(code_point)}a", f"a{chr(code_point)}")
    ] + ["", "x" * 50_000 + "/"]
    cases = [(name, re.sub("[^A-Za-z0-9._-]", "_", name)) for name in names]
    assert_function_outputs(text.safe_name, "string", [*cases, (None, None)])


def test_safe_name_applies_regexp_replace_only_to_unsafe_names(spark):
    plan = physical_plan(
        spark.range(1).select(text.safe_name(F.col("id").cast("string")).alias("name"))
    )
    assert re.search("CASE WHEN RLIKE.* ELSE regexp_replace", plan)


def test_daily_mean_temperature_falls_back_to_min_max_midpoint():
    cases = [
        ((20.0, 10.0, 13.0), 13.0),
        ((20.0, 10.0, None), 15.0),
        ((20.0, None, None), None),
    ]
    day_type = "struct<high: double, low: double, mean: double>"
    assert_function_outputs(
        lambda day: weather.daily_mean_temperature(
            day["high"], day["low"], day["mean"]
        ),
        day_type,
        cases,
    )


def test_weather_functions_at_threshold_boundaries():
    assert_function_outputs(
        weather.repair_temperature,
        "double",
        [(100.0, 100.0), (273.15, 0.0), (None, None)],
    )
    assert_function_outputs(
        weather.repair_rainfall, "double", [(0.5, 500.0), (1.0, 1.0)]
    )
    rain_cases = [
        (None, "unknown"),
        (0.0, "dry"),
        (1.9, "light"),
        (2.0, "moderate"),
        (10.0, "heavy"),
    ]
    assert_function_outputs(weather.rain_category, "double", rain_cases)
    sky_cases = [
        (75.1, "Sunny"),
        (75.0, "Partly Cloudy"),
        (60.0, "Cloudy"),
        (45.0, "Cool"),
    ]
    assert_function_outputs(weather.sky_description, "double", sky_cases)


@pytest.mark.parametrize(
    ("read", "accepted"),
    [
        (
            json_values.as_string,
            {
                '"7.50"': "7.50",
                '"2"': "2",
                '"1e3"': "1e3",
                '" 5"': " 5",
                '"NaN"': "NaN",
            },
        ),
        (json_values.as_number, {"2.0": 2.0, "-2.5": -2.5, "1e3": 1000.0}),
        (
            json_values.as_numeric,
            {"2.0": 2.0, "-2.5": -2.5, "1e3": 1000.0, '"7.50"': 7.5, '"2"': 2.0},
        ),
        (json_values.as_whole, {"2.0": 2, "1e3": 1000, '"2"': 2}),
    ],
)
def test_json_accessors_return_null_on_type_mismatch(read, accepted):
    json_strings = [
        "2.0",
        "-2.5",
        "1e3",
        "1e999",
        '"7.50"',
        '"2"',
        '"1e3"',
        '" 5"',
        '"NaN"',
        "true",
        "null",
        "[1]",
        "{}",
    ]
    assert_function_outputs(
        lambda value: read(F.parse_json(value)),
        "string",
        [(raw, accepted.get(raw)) for raw in json_strings],
    )


@pytest.mark.parametrize("rows", [1, 2, 13, 500])
def test_nearest_rows_matches_brute_force_with_ties_and_large_offset(rows):
    rng = np.random.default_rng(rows)
    queries, candidates = (rng.integers(0, 3, (count, 4)) + 1e6 for count in (40, rows))
    pairwise_distances = ((queries[:, None] - candidates) ** 2).sum(axis=2)

    query_indices, candidate_indices, nearest_distances = vectors.nearest_rows(
        queries, candidates, 3
    )

    assert (
        candidate_indices.tolist()
        == pairwise_distances.argsort(axis=1, stable=True)[:, :3].ravel().tolist()
    )
    assert (
        nearest_distances.tolist()
        == pairwise_distances[query_indices, candidate_indices].tolist()
    )
