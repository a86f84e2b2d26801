"""Graph maintenance: upsert nodes and edges by business id, and delete nodes along with their edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.text import is_non_empty
from agrilake.operators.patches import FieldMerge
from agrilake.operators.reuse import materialize, persisted
from agrilake.plans.graph.paths import join_endpoint_nodes
from agrilake.sources.changes import ChangeTableSpec, totals
from agrilake.sources.files import write_parquet
from agrilake.sources.warehouse import Warehouse

_PROPERTY_TYPES = {
    **dict.fromkeys(
        ("name", "location", "device_type", "model", "metric", "unit"), "string"
    ),
    **dict.fromkeys(("reading_value", "temp_c", "moisture", "humidity"), "double"),
    "ts": "timestamp",
}
_RENAMED_PROPERTIES = {
    "id": "business_id",
    "type": "device_type",
    "value": "reading_value",
}

NODE_MERGE = FieldMerge(
    ["node_label", "business_id"],
    list(_PROPERTY_TYPES),
    {"node_id": F.min, "merged_nodes": F.sum},
)
ENTITIES = ChangeTableSpec(
    "graph_entities",
    f"""node_label string, business_id string, node_id bigint, merged_nodes bigint,
    {", ".join(f"{name} {data_type}" for name, data_type in _PROPERTY_TYPES.items())},
    set_at {NODE_MERGE.set_at_type("bigint")}""",
    NODE_MERGE.keys,
    aggregates=NODE_MERGE.aggregates,
)
RELATIONSHIPS = ChangeTableSpec(
    "graph_relationships",
    """src_label string, src_key string, rel_type string, dst_label string, dst_key string,
    first_edge_id bigint, edge_count bigint""",
    ["src_label", "src_key", "rel_type", "dst_label", "dst_key"],
    aggregates=totals(first_edge_id=F.min, edge_count=F.sum),
)
REMAINING_NODES = "remaining_graph/nodes"
REMAINING_EDGES = "remaining_graph/edges"


def _has_entity_key() -> Column:
    return F.col("node_label").isNotNull() & is_non_empty(F.col("props.id"))


def merge_nodes(warehouse: Warehouse, nodes: DataFrame) -> dict:
    """Merge nodes into one entity per label and business id.

    Each property comes from the highest node id that sets it. Nodes merged by an earlier load are not counted again.
    """
    table = warehouse.table(ENTITIES)
    with persisted(
        table.unseen(nodes.filter(_has_entity_key()), "node_id")
    ) as new_nodes:
        flattened = new_nodes.select(
            "node_id", "node_label", "props.*"
        ).withColumnsRenamed(_RENAMED_PROPERTIES)
        patches = flattened.select(
            "*", NODE_MERGE.set_at(F.col("node_id")), *aliased_columns(merged_nodes=1)
        )
        table.upsert(table.merged(patches), sources=new_nodes.select("node_id"))
    return warehouse.report(
        "merge_nodes", skipped=nodes.filter(~_has_entity_key()).count()
    )


def merge_edges(warehouse: Warehouse, nodes: DataFrame, edges: DataFrame) -> dict:
    """Merge edges into one relationship per type and entity pair.

    Edges are skipped unless both endpoints are entities. Edges merged by an earlier load are not counted again.
    """
    table = warehouse.table(RELATIONSHIPS)
    entities = nodes.filter(_has_entity_key())
    with persisted(
        join_endpoint_nodes(
            edges, entities, label=F.col("node_label"), key=F.col("props.id")
        )
    ) as valid_edges:
        skipped_count = edges.count() - valid_edges.count()
        new_edges = table.unseen(valid_edges, "edge_id")
        updates = new_edges.select(
            *RELATIONSHIPS.keys,
            *aliased_columns(first_edge_id=F.col("edge_id"), edge_count=1),
        )
        table.upsert(table.merged(updates), sources=new_edges.select("edge_id"))
    return warehouse.report("merge_edges", skipped=skipped_count)


def detach_delete(
    warehouse: Warehouse, nodes: DataFrame, edges: DataFrame, label: str
) -> DataFrame:
    """Delete the nodes with `label` and their edges, write the remaining graph, and report the deletion counts.

    Returns each remaining node with its out-degree, in-degree and number of deleted edges.
    """
    should_delete = F.col("node_label").eqNullSafe(label)
    joined = join_endpoint_nodes(
        edges, nodes.filter(should_delete), "left", deleted=F.lit(True)
    )
    has_deleted_endpoint = F.coalesce("src_deleted", "dst_deleted", F.lit(False)).alias(
        "lost"
    )
    flagged_edges = materialize(
        joined.select(*edges.columns, has_deleted_endpoint), "edges"
    )
    remaining_nodes = write_parquet(
        nodes.filter(~should_delete), warehouse.path(REMAINING_NODES)
    )
    write_parquet(
        flagged_edges.filter(~F.col("lost")).drop("lost"),
        warehouse.path(REMAINING_EDGES),
    )
    metrics = {
        "nodes_deleted": nodes.filter(should_delete).count(),
        "edges_deleted": flagged_edges.filter("lost").count(),
    }
    warehouse.report("detach_delete", **metrics)

    endpoints = F.array(
        build_struct(node_id=F.col("src_id"), outgoing=True),
        build_struct(node_id=F.col("dst_id"), outgoing=False),
    )
    degrees = (
        flagged_edges.select("lost", F.inline(endpoints))
        .groupBy("node_id")
        .agg(
            *aliased_columns(
                out_edges=F.count_if(~F.col("lost") & F.col("outgoing")),
                in_edges=F.count_if(~F.col("lost") & ~F.col("outgoing")),
                lost_edges=F.count_if("lost"),
            )
        )
    )
    return (
        remaining_nodes.select("node_id", "node_label")
        .join(degrees, "node_id", "left")
        .fillna(0)
    )
