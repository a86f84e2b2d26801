"""Connected components of the farm graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.operators.components import with_component
from agrilake.operators.joins import lookup
from agrilake.plans.graph.paths import FARM, join_endpoint_nodes


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with its component's id (minimum node id), size and farm count. Dangling edges are ignored."""
    node_components = with_component(
        nodes.select("node_id", "node_label"), join_endpoint_nodes(edges, nodes)
    )
    component_stats = node_components.groupBy("component").agg(
        F.min("node_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.count_if(F.col("node_label") == FARM).alias("farm_count"),
    )
    return lookup(node_components, component_stats, ["component"]).drop(
        "component", "node_label"
    )
