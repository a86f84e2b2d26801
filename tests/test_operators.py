"""Test DataFrame operators against brute-force results, covering skewed keys, ties and nulls."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrilake.operators import (
    components,
    documents,
    joins,
    neighbors,
    nesting,
    ranking,
    spatial,
)
from agrilake.operators.approximate_neighbors import (
    approximate_neighbors,
    cell_members,
    leader_count,
)
from agrilake.operators.patches import FieldMerge
from agrilake.operators.validation import CollectionSchema, failed_rules
from tests.support import physical_plan, collect_sorted_tuples
from tests.tables import make_df


@pytest.fixture
def like_a_cluster(spark):
    """Lower Spark's thresholds so a few thousand rows trigger shuffle joins and AQE skew handling."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(num_rows, numPartitions=8).select(
        "id", key.alias("key"), F.xxhash64("id").alias("payload")
    )


def test_lookup_and_anti_join_are_null_safe():
    fact_df = make_df("key string, value int", [("a", 1), (None, 2), ("", 3)])
    dim_df = make_df("key string, name string", [("a", "A"), (None, "none")])
    assert collect_sorted_tuples(joins.lookup(fact_df, dim_df, ["key"])) == [
        (None, 2, "none"),
        ("a", 1, "A"),
    ]
    assert collect_sorted_tuples(joins.anti_join(fact_df, dim_df, ["key"])) == [("", 3)]


def test_lookup_uses_skew_join_with_aggregated_dimension(spark, like_a_cluster):
    fact_df = make_skewed_df(spark, 40_000)
    dim_df = ranking.latest_per_key(
        fact_df.select("key", F.col("id").alias("last_id")), ["key"], ["last_id"]
    )
    totals_df = joins.lookup(fact_df, dim_df, ["key"]).agg(
        F.count("*"), F.max("payload"), F.max("last_id")
    )
    assert totals_df.collect()[0][0] == 40_000
    assert "skew=true" in physical_plan(totals_df)


def test_latest_per_key_preserves_nulls_in_latest_row():
    df = make_df(
        "key int, version int, value string",
        [(1, 1, "old"), (1, 2, None), (2, None, "only")],
    )
    assert collect_sorted_tuples(ranking.latest_per_key(df, ["key"], ["version"])) == [
        (1, 2, None),
        (2, None, "only"),
    ]


def test_top_per_key_limits_before_shuffle(spark):
    top_df = ranking.top_per_key(
        make_skewed_df(spark, 1000), ["key"], [F.desc("id")], 2, "rank"
    )
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert collect_sorted_tuples(top_df.filter("key = 0"), "rank", "id") == [
        (1, 998),
        (2, 996),
    ]


def test_row_numbers_are_contiguous_across_range_partitions(spark, like_a_cluster):
    salted_df = ranking.with_duplicate_salt(
        make_skewed_df(spark, 3000).select("key"), "copy"
    )
    numbered = collect_sorted_tuples(
        ranking.number_rows(salted_df, ["key", "copy"], "number"), "number", "key"
    )
    assert numbered == list(
        enumerate(sorted(index % 1000 if index % 2 else 0 for index in range(3000)), 1)
    )


def test_pagination_respects_page_size_and_preserves_all_rows(spark, like_a_cluster):
    paged_df = nesting.with_page(
        make_skewed_df(spark, 1000), ["key"], ["id"], page_size=200
    )
    nested_df = nesting.nest(paged_df, ["key", "page"], ["id"], "members")
    hot_key_pages = [
        ids
        for _, ids in collect_sorted_tuples(
            nested_df.filter("key = 0"), "page", "members.id"
        )
    ]
    assert hot_key_pages == [
        list(range(start, min(start + 400, 1000), 2)) for start in (0, 400, 800)
    ]


def test_embedded_lists_are_built_after_last_shuffle(spark, like_a_cluster):
    parents_df = spark.range(3).toDF("parent")
    embedded_df = nesting.embed(
        parents_df, "parent", make_skewed_df(spark, 6), "key", ["id"], "children"
    )
    assert collect_sorted_tuples(embedded_df, "parent", "children.id") == [
        (0, [0, 2, 4]),
        (1, [1]),
        (2, []),
    ]
    assert "Exchange" not in physical_plan(embedded_df).partition("collect_list")[0]


def test_field_merge_is_independent_of_batch_order():
    merge = FieldMerge(["key"], ["a", "b"], {"updates": F.sum})
    updates = [
        (1, 1, "a1", "b1"),
        (1, 3, "a3", None),
        (1, 2, None, "b2"),
        (2, 1, None, None),
    ]

    def make_patches(rows: list):
        df = make_df("key int, version int, a string, b string", rows)
        return df.select("*", merge.set_at(F.col("version")), F.lit(1).alias("updates"))

    for first, second in [(updates[:2], updates[2:]), (updates[1:], updates[:1])]:
        merged_df = merge.reduce(
            merge.reduce(make_patches(first)).unionByName(
                make_patches(second).drop("version")
            )
        )
        assert collect_sorted_tuples(merged_df, "key", "a", "b", "updates") == [
            (1, "a3", "b2", 3),
            (2, None, None, 1),
        ]


def test_document_must_be_a_single_json_object():
    # Synthetic payloads, most of them deliberately malformed.
    bodies = [
        '{"a":1}',
        ' {"a":0,"a":1}\n',
        '{"a":1} x',
        '{"a":1},2',
        '{"a":1}]',
        '{"a":1',
        '[{"a":1}]',
        "1",
        "",
        None,
    ]
    df = make_df("place int, body string", list(enumerate(bodies)))
    parsed_df = documents.with_json_fields(df, F.col("body"), {"a": "a"}).filter(
        "document IS NOT NULL"
    )
    assert collect_sorted_tuples(
        parsed_df.select("place", F.col("document.a").cast("int"))
    ) == [(0, 1), (1, 1)]


def test_missing_struct_fails_required_rule_and_skips_range_rules():
    schema = CollectionSchema(
        required=["code"], patterns={"code": "[a-z]+"}, ranges={"gps.lat": (-1, 1)}
    )
    df = make_df(
        "id int, code string, gps struct<lat: double>",
        [(1, "ok", (1.0,)), (2,), (3, "ok!", (None,))],
    )
    assert collect_sorted_tuples(
        df.select("id", failed_rules(schema.rules()).alias("broken"))
    ) == [
        (1, []),
        (2, ["code_required", "gps_required"]),
        (3, ["code_pattern", "lat_invalid"]),
    ]


def test_connected_components_match_brute_force():
    ids = random.Random(1).sample(range(-500, 500), 120)
    chain = ids[:60]
    star = ids[60:90]
    pairs = ids[90:110]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(leaf, star[0]) for leaf in star],
        (chain[1], chain[0]),
    ]
    edges += zip(pairs[::2], pairs[1::2], strict=True)
    expected = {node: frozenset([node]) for node in ids}
    for src, dst in edges:
        merged = expected[src] | expected[dst]
        expected |= dict.fromkeys(merged, merged)

    nodes_df = make_df("node_id bigint", [(node,) for node in ids])
    labelled_df = components.with_component(
        nodes_df, make_df("src_id bigint, dst_id bigint", edges)
    )

    groups_df = labelled_df.groupBy("component").agg(
        F.collect_list("node_id").alias("members")
    )
    assert Counter(
        frozenset(members) for _, members in collect_sorted_tuples(groups_df)
    ) == Counter(set(expected.values()))


def brute_force_neighbors(
    points: np.ndarray, k: int, rank_self_first: bool
) -> list[tuple]:
    results = []
    for query, point in enumerate(points):
        distances = sum(
            (points[:, axis] - value) ** 2 for axis, value in enumerate(point)
        )
        order = distances.argsort(stable=True).tolist()
        if rank_self_first:
            order = [query, *[neighbor for neighbor in order if neighbor != query]]
        results += [
            (query, rank, neighbor, distances[neighbor])
            for rank, neighbor in enumerate(order[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_broadcast_queries": 10, "tile_rows": 40}],
    ids=["broadcast", "tiles"],
)
def test_exact_neighbors_match_brute_force(limits):
    points = np.random.default_rng(1).normal(size=(90, 5))
    points[::3] = points[0]
    df = make_df(
        "id bigint, vector array<double>", list(enumerate(points.tolist()))
    ).repartition(3)
    assert collect_sorted_tuples(
        neighbors.exact_neighbors(df, df, 3, **limits)
    ) == brute_force_neighbors(points, 3, False)


def test_approximate_neighbors_meet_recall_with_duplicate_vectors_and_split_cells():
    points = np.random.default_rng(2).normal(size=(900, 8))
    points[::3] = points[0]
    df = make_df("id bigint, vector array<double>", list(enumerate(points.tolist())))
    exact = brute_force_neighbors(points, 3, True)

    approximate = collect_sorted_tuples(
        approximate_neighbors(df, 3, recall=0.9, tile_rows=60)
    )

    assert [row[:2] for row in approximate] == [row[:2] for row in exact]
    assert {row for row in exact if row[0] % 3 == 0} <= set(approximate)
    assert len(set(approximate) & set(exact)) >= 0.9 * len(exact)


def test_distance_computations_scale_subquadratically():
    def count_distance_computations(count: int) -> int:
        points = np.random.default_rng(count).normal(size=(count, 64))
        members_df = cell_members(
            make_df(
                "id bigint, vector array<double>", list(enumerate(points.tolist()))
            ),
            3,
            0.75,
        )
        return count * leader_count(count) + sum(
            size**2 for _, size in members_df.groupBy("cell").count().collect()
        )

    assert count_distance_computations(20_000) < 11 * count_distance_computations(5000)


@pytest.mark.parametrize("count", [2, 600])
def test_nearest_points_match_brute_force_in_dense_and_sparse_regions(count):
    points = np.random.default_rng(3).random((count, 3))
    points[1::3] = 0.5 + points[1::3] * 1e-7
    points[2::3] = 1.0
    df = make_df(
        "id bigint, x double, y double, z double",
        [(index, *point) for index, point in enumerate(points)],
    )
    assert collect_sorted_tuples(
        spatial.nearest_points(df, ["x", "y", "z"], 3)
    ) == brute_force_neighbors(points, 3, True)
