"""Connected components by randomized contraction.

Each iteration labels every node with the id that has the lowest hash among itself and its neighbors, then contracts
each label group into one node of a smaller graph. A constant fraction of nodes is expected to be eliminated per
iteration, so the iteration count is logarithmic regardless of graph diameter (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Label selection is a plain aggregation, so high-degree nodes
cost no more per edge than other nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.operators.joins import lookup
from agrilake.operators.reuse import intermediate_tables, materialize


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`, the id of each node's connected component, treating edges as undirected.

    `nodes` must have a `node_id` column, and `edges` must have `src_id` and `dst_id`.
    """
    with intermediate_tables(nodes.sparkSession, "contraction") as materialize_temp:
        remaining_edges = materialize_temp(
            edges.select("src_id", "dst_id")
            .toDF("a", "b")
            .filter(F.col("a") != F.col("b"))
        )
        mappings = []
        while not remaining_edges.isEmpty():
            mappings.append(
                materialize_temp(_choose_groups(remaining_edges, len(mappings)))
            )
            remaining_edges = materialize_temp(
                _contract_edges(remaining_edges, mappings[-1])
            )

        labeled = nodes.withColumn("component", F.col("node_id"))
        if mappings:
            components = mappings.pop()
            for mapping in reversed(mappings):
                components = _relabel_nodes(mapping, "group", components)
            labeled = _relabel_nodes(labeled, "component", components)
        return materialize(labeled, "components")


def _choose_groups(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node in `edges` to a group. In even iterations, leaves take their neighbor's id to collapse stars.

    Two leaves connected only to each other would just swap labels, so odd iterations merge them.
    """
    bidirectional = F.array(
        build_struct(node=F.col("a"), neighbor=F.col("b")),
        build_struct(node=F.col("b"), neighbor=F.col("a")),
    )
    node, neighbor = F.col("node"), F.col("neighbor")
    min_hash_neighbor = F.min_by(neighbor, F.xxhash64(neighbor, F.lit(iteration)))
    use_neighbor = F.xxhash64(min_hash_neighbor, F.lit(iteration)) < F.xxhash64(
        node, F.lit(iteration)
    )
    if iteration % 2 == 0:
        use_neighbor |= F.min(neighbor) == F.max(neighbor)
    label = F.when(use_neighbor, min_hash_neighbor).otherwise(node)
    return edges.select(F.inline(bidirectional)).groupBy(node).agg(label.alias("group"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node id in `node_col` with its group id, leaving unmapped nodes unchanged."""
    joined = lookup(df, mapping.toDF(node_col, "_group"), [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_group", node_col)).drop("_group")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabeled = _relabel_nodes(
        _relabel_nodes(edges, "b", mapping), "a", mapping
    ).filter(F.col("a") != F.col("b"))
    return relabeled.select(
        *aliased_columns(a=F.least("a", "b"), b=F.greatest("a", "b"))
    ).distinct()
