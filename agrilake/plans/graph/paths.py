"""Graph pattern matching with equi-joins: farm -HAS_DEVICE-> device -GENERATES-> reading paths, and triples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.operators.joins import lookup
from agrilake.operators.ranking import number_rows
from agrilake.sources.files import JSON_OPTIONS

FARM = "Farm"
DEVICE = "Device"
READING = "Reading"
HAS_DEVICE, GENERATES = "HAS_DEVICE", "GENERATES"


def _select_nodes(nodes: DataFrame, label: str) -> DataFrame:
    alias = label.lower()
    matching_nodes = nodes.filter(F.col("node_label") == label)
    return matching_nodes.select(
        F.col("node_id").alias(f"{alias}_node_id"), F.col("props").alias(alias)
    )


def _select_edges(
    edges: DataFrame, rel_type: str, edge_alias: str, src_alias: str, dst_alias: str
) -> DataFrame:
    return (
        edges.filter(F.col("rel_type") == rel_type)
        .select("edge_id", "src_id", "dst_id")
        .toDF(edge_alias, src_alias, dst_alias)
    )


def _select_measurement_edges(edges: DataFrame) -> DataFrame:
    return _select_edges(
        edges, GENERATES, "measurement_edge_id", "device_node_id", "reading_node_id"
    )


def get_farm_device_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per farm-to-device edge (the first hop of a path), with the properties of both nodes."""
    ownership_edges = _select_edges(
        edges, HAS_DEVICE, "ownership_edge_id", "farm_node_id", "device_node_id"
    )
    return lookup(
        lookup(ownership_edges, _select_nodes(nodes, DEVICE), ["device_node_id"]),
        _select_nodes(nodes, FARM),
        ["farm_node_id"],
    )


def get_device_reading_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per GENERATES edge to a reading (the second hop of a path), with the reading's properties."""
    return lookup(
        _select_measurement_edges(edges),
        _select_nodes(nodes, READING),
        ["reading_node_id"],
    )


def build_numbered_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one flat row per path, numbered in order of farm name, device id and timestamp, nulls last."""
    paths = lookup(
        get_device_reading_edges(nodes, edges),
        get_farm_device_edges(nodes, edges),
        ["device_node_id"],
    )
    output_columns = {
        "farm_id": F.col("farm.id"),
        "farm_name": F.col("farm.name"),
        "device_id": F.col("device.id"),
        "device_type": F.col("device.type"),
        "reading_key": F.col("reading.id"),
        "metric": F.col("reading.metric"),
        "reading_value": F.coalesce(
            "reading.value", "reading.temp_c", "reading.moisture", "reading.humidity"
        ),
        "unit": F.col("reading.unit"),
        "ts": F.col("reading.ts"),
    }
    edge_ids = ["measurement_edge_id", "ownership_edge_id"]
    sort_order = [
        F.asc_nulls_last(name) for name in ("farm_name", "device_id", "ts", *edge_ids)
    ]
    return number_rows(
        paths.select(*aliased_columns(**output_columns), *edge_ids),
        sort_order,
        "seq_no",
    ).select("seq_no", *output_columns)


def count_paths_per_farm(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count devices, paths and distinct readings per farm without enumerating the paths.

    A reading with a single device cannot be double-counted within a farm, so these readings are pre-aggregated
    per device. Only readings shared by multiple devices are joined to their farms individually.
    """
    farm_devices = (
        get_farm_device_edges(nodes, edges)
        .groupBy("farm_node_id", "device_node_id")
        .agg(F.count("*").alias("owning_edges"))
    )
    measurement_edges = _select_measurement_edges(edges)
    readings = (
        measurement_edges.groupBy("reading_node_id")
        .agg(
            F.count("*").alias("edges"),
            F.min("device_node_id").alias("device_node_id"),
            (F.min("device_node_id") != F.max("device_node_id")).alias("is_shared"),
        )
        .join(_select_nodes(nodes, READING), "reading_node_id", "left_semi")
    )

    unshared_readings = readings.filter(~F.col("is_shared")).groupBy("device_node_id")
    counts_per_device = unshared_readings.agg(
        *aliased_columns(edges=F.sum("edges"), reading_count=F.count("*"))
    )
    unshared_counts = lookup(
        farm_devices, counts_per_device, ["device_node_id"], "left"
    ).select(
        "farm_node_id",
        "reading_count",
        *aliased_columns(
            device_count=1, path_count=F.col("owning_edges") * F.col("edges")
        ),
    )

    shared_edges = lookup(
        measurement_edges,
        readings.filter("is_shared"),
        ["reading_node_id"],
        "left_semi",
    )
    shared_readings = shared_edges.groupBy("device_node_id", "reading_node_id").agg(
        F.count("*").alias("edges")
    )
    shared_counts = (
        lookup(shared_readings, farm_devices, ["device_node_id"])
        .groupBy("farm_node_id", "reading_node_id")
        .agg(
            *aliased_columns(
                reading_count=1,
                path_count=F.sum(F.col("owning_edges") * F.col("edges")),
            )
        )
    )

    count_columns = ["device_count", "path_count", "reading_count"]
    partial_counts = unshared_counts.unionByName(
        shared_counts, allowMissingColumns=True
    )
    totals = partial_counts.groupBy("farm_node_id").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    farms = _select_nodes(nodes, FARM).select(
        "farm_node_id", F.col("farm.id").alias("farm_id")
    )
    return farms.join(totals, "farm_node_id", "left").fillna(0, count_columns)


def join_endpoint_nodes(
    edges: DataFrame, nodes: DataFrame, how: str = "inner", **columns: Column
) -> DataFrame:
    """Join each edge to its source and destination nodes, adding `columns` as `src_<name>` and `dst_<name>`.

    An inner join drops dangling edges, where either endpoint is missing.
    """
    for endpoint in ("dst", "src"):
        prefixed_columns = {
            f"{endpoint}_{name}": column
            for name, column in {"id": F.col("node_id"), **columns}.items()
        }
        edges = lookup(
            edges,
            nodes.select(*aliased_columns(**prefixed_columns)),
            [f"{endpoint}_id"],
            how,
        )
    return edges


def build_triples(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per non-dangling edge, with each endpoint's label, business id and JSON-encoded properties."""
    node_columns = {"label": F.col("node_label"), "key": F.col("props.id")}
    node_columns["props"] = F.coalesce(F.to_json("props", JSON_OPTIONS), F.lit("{}"))
    endpoint_columns = [
        f"{endpoint}_{name}"
        for endpoint in ("src", "dst")
        for name in ("id", *node_columns)
    ]
    return join_endpoint_nodes(edges, nodes, **node_columns).select(
        "edge_id", "rel_type", *endpoint_columns
    )
