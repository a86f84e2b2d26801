"""Entry points for the graph jobs."""

from pyspark.sql import DataFrame, SparkSession

from agrilake.operators.reuse import materialize
from agrilake.plans.graph import groups, maintenance, paths
from agrilake.sources import replay
from agrilake.sources.files import read_table, write_json
from agrilake.sources.warehouse import Warehouse


def _read_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "graph_nodes"), read_table(
        spark, data_dir, "graph_edges"
    )


def graph_node_upsert(
    spark: SparkSession, data_dir: str, *, root: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert nodes by label and business id, keeping each property's latest value, and return the entities."""
    warehouse = Warehouse(spark, root)
    for batch in replay.split_into_batches(
        read_table(spark, data_dir, "graph_nodes"), "node_id", loads
    ):
        maintenance.merge_nodes(warehouse, batch)
    return warehouse.table(maintenance.ENTITIES).read().drop("set_at")


def graph_edge_upsert(
    spark: SparkSession, data_dir: str, *, root: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert edges between existing entities and return the deduplicated relationships."""
    warehouse = Warehouse(spark, root)
    nodes, edges = _read_graph(spark, data_dir)
    for batch in replay.split_into_batches(edges, "edge_id", loads):
        maintenance.merge_edges(warehouse, nodes, batch)
    return warehouse.table(maintenance.RELATIONSHIPS).read()


def graph_detach_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    label: str = paths.FARM
) -> DataFrame:
    """Delete the nodes with `label` and their edges, write the remaining graph, and return edge counts per node."""
    return maintenance.detach_delete(
        Warehouse(spark, root), *_read_graph(spark, data_dir), label
    )


def graph_path_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all farm -> device -> reading paths as flat rows with a global sequence number."""
    return paths.build_numbered_paths(*_read_graph(spark, data_dir))


def graph_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each farm's devices, paths and distinct readings to verify a graph load."""
    return paths.count_paths_per_farm(*_read_graph(spark, data_dir))


def graph_triples(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Export all nodes and (node, relationship, node) triples as JSON for browsing, and return the triples."""
    warehouse = Warehouse(spark, root)
    nodes, edges = _read_graph(spark, data_dir)
    triples = materialize(paths.build_triples(nodes, edges), "triples")
    write_json(triples, warehouse.path("graph_export/triples"))
    write_json(nodes, warehouse.path("graph_export/nodes"))
    return triples


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each node to a connected component, to find farms linked by shared devices and nodes with no farm."""
    return groups.find_connected_components(*_read_graph(spark, data_dir))
