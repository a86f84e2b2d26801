"""Tests for graph loads, exports and connected components."""

import json

import pytest

from agrilake.plans.graph import maintenance, queries, sql
from tests.support import (
    assert_same_rows,
    read_json_lines,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.tables import make_df, write_tables

NODES = [
    (1, "Farm", {"id": "F", "name": "old", "location": "Ames"}),
    (2, "Farm", {"id": "F", "name": "new"}),
    (3, "Device", {"id": "D"}),
    (4, "Device", {"id": ""}),
]
EDGES = [
    (1, 1, 3, "HAS_DEVICE"),
    (2, 2, 3, "HAS_DEVICE"),
    (3, 1, 4, "HAS_DEVICE"),
    (4, 3, 9, "GENERATES"),
]


def test_merge_nodes_deduplicates_overlapping_out_of_order_loads(warehouse):
    first_report = maintenance.merge_nodes(warehouse, make_df("graph_nodes", NODES[1:]))
    maintenance.merge_nodes(warehouse, make_df("graph_nodes", NODES[:2]))

    entities_df = warehouse.table(maintenance.ENTITIES).read()
    assert collect_sorted_tuples(
        entities_df, "business_id", "node_id", "merged_nodes", "name", "location"
    ) == [
        ("D", 3, 1, None, None),
        ("F", 1, 2, "new", "Ames"),
    ]
    assert first_report["skipped"] == 1


def test_merge_edges_deduplicates_overlapping_loads(warehouse):
    nodes_df = make_df("graph_nodes", NODES)
    first_report = maintenance.merge_edges(
        warehouse, nodes_df, make_df("graph_edges", EDGES[1:])
    )
    maintenance.merge_edges(warehouse, nodes_df, make_df("graph_edges", EDGES[:2]))

    relationships = collect_sorted_tuples(
        warehouse.table(maintenance.RELATIONSHIPS).read()
    )
    assert relationships == [("Farm", "F", "HAS_DEVICE", "Device", "D", 1, 2)]
    assert first_report["skipped"] == 2


def test_upsert_merges_new_input_with_same_row_count_and_id_range(
    spark, warehouse, tmp_path
):
    for ids in ([1, 3, 10], [1, 5, 10]):
        data_dir = write_tables(
            tmp_path / str(ids[1]),
            graph_nodes=[(node_id, "Farm", {"id": f"F{node_id}"}) for node_id in ids],
            graph_edges=[(node_id, 1, node_id, "NEAR") for node_id in ids],
        )
        nodes_df = queries.graph_node_upsert(spark, data_dir, root=warehouse.root.path)
        edges_df = queries.graph_edge_upsert(spark, data_dir, root=warehouse.root.path)
    expected = [(1, 1), (3, 1), (5, 1), (10, 1)]
    assert (
        collect_sorted_tuples(nodes_df, "node_id", "merged_nodes")
        == collect_sorted_tuples(edges_df, "first_edge_id", "edge_count")
        == expected
    )


def test_detach_delete_writes_remaining_graph(spark, warehouse):
    maintenance.detach_delete(
        warehouse, make_df("graph_nodes", NODES), make_df("graph_edges", EDGES), "Farm"
    )

    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path(maintenance.REMAINING_NODES)), "node_id"
    ) == [(3,), (4,)]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(warehouse.path(maintenance.REMAINING_EDGES))
        )
        == EDGES[3:]
    )
    assert warehouse.reports("detach_delete") == [
        {"nodes_deleted": 2, "edges_deleted": 3}
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_triples_include_non_null_properties_of_both_endpoints(
    request, spark, warehouse, tables
):
    data_dir = request.getfixturevalue(tables)
    props_by_node = {
        row["node_id"]: row["props"] or {}
        for row in run_sql("FROM graph_nodes", data_dir)
    }

    triples = collect_dicts(
        queries.graph_triples(spark, data_dir, root=warehouse.root.path)
    )

    for triple in triples:
        for endpoint in ("src", "dst"):
            expected = {
                name: value
                for name, value in props_by_node[triple[f"{endpoint}_id"]].items()
                if value is not None
            }
            actual = json.loads(triple.pop(f"{endpoint}_props"))
            assert actual.keys() == expected.keys()
            assert actual | {"ts": None} == expected | {"ts": None}
    assert_same_rows(triples, run_sql(sql.TRIPLE_ENDPOINTS, data_dir))
    assert len(read_json_lines(warehouse.path("graph_export/triples"))) == len(triples)
    assert len(read_json_lines(warehouse.path("graph_export/nodes"))) == len(
        props_by_node
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_connected_components_match_union_find_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    labels = {
        row["node_id"]: row["node_label"]
        for row in run_sql("FROM graph_nodes", data_dir)
    }
    components = {node: {node} for node in labels}
    for edge in run_sql("FROM graph_edges", data_dir):
        if edge["src_id"] in components and edge["dst_id"] in components:
            smaller, larger = sorted(
                [components[edge["src_id"]], components[edge["dst_id"]]], key=len
            )
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    farm_nodes = {node for node, label in labels.items() if label == "Farm"}

    expected = sorted(
        (node, min(component), len(component), len(component & farm_nodes))
        for node, component in components.items()
    )
    assert collect_sorted_tuples(queries.graph_components(spark, data_dir)) == expected
