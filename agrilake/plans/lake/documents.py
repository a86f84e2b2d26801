"""Load graph paths and handheld records as lake documents, using deterministic ids so that reruns are idempotent."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.numbers import or_zero
from agrilake.functions.structs import aliased_columns, select_fields, build_struct
from agrilake.functions.text import first_non_empty, is_non_empty
from agrilake.functions.times import iso_millis, iso_seconds
from agrilake.operators.joins import lookup
from agrilake.operators.ranking import latest_per_key
from agrilake.plans.graph import paths
from agrilake.plans.handhelds.envelopes import (
    RECORD_ORDER,
    explode_records,
    filter_with_author,
)
from agrilake.sources.changes import ChangeTableSpec
from agrilake.sources.warehouse import Warehouse

# Names and id prefixes that downstream consumers use to identify the two source databases.
GRAPH_SOURCE, GRAPH_ID_PREFIX = "Neo4j", "neo4j_"
HANDHELD_SOURCE = "IndexedDB"
HANDHELD_ID_PREFIX = "idx_"
GRAPH_TAGS = ["graph"]
DEFAULT_HANDHELD_TAGS = ["tablet"]

_LINEAGE_COLUMNS = (
    "lake_id string, source_db string, tags array<string>, ingested_at timestamp"
)

DOCUMENTS = ChangeTableSpec(
    "lake_documents",
    f"""{_LINEAGE_COLUMNS}, author string,
    record struct<record_id: bigint, sensor_code: string, reading: double, ts: string, notes: string>,
    farm struct<id: string, name: string, location: string>,
    device struct<id: string, type: string, model: string>,
    reading struct<
        id: string, metric: string, unit: string,
        value: double, temp_c: double, moisture: double, humidity: double, ts: timestamp
    >""",
    ["source_db", "author", "lake_id"],
)
COMBINED = ChangeTableSpec(
    "lake_combined_readings",
    f"""{_LINEAGE_COLUMNS}, farm_name string, device_type string, unit string,
    author string, sensor_code string, reading_value double, origin string""",
    ["source_db", "lake_id", "origin"],
)


def _handheld_tags() -> Column:
    author_tag = F.array_compact(F.array(F.concat(F.lit("author:"), "author")))
    return F.concat(F.coalesce("tags", F.lit(DEFAULT_HANDHELD_TAGS)), author_tag)


def build_handheld_documents(envelopes: DataFrame, as_of: datetime) -> DataFrame:
    """Build one document from the latest record for each author and derived `lake_id`."""
    record_id = F.when(F.col("record_id") != 0, F.col("record_id").cast("string"))
    natural_key = first_non_empty(
        record_id, F.col("sensor_code"), F.col("ts"), iso_millis(F.lit(as_of))
    )
    candidates = explode_records(filter_with_author(envelopes)).select(
        "author",
        "tags",
        *RECORD_ORDER,
        *aliased_columns(
            lake_id=F.concat(F.lit(HANDHELD_ID_PREFIX), natural_key),
            record=build_struct("record_id", "sensor_code", "reading", "ts", "notes"),
        ),
    )
    lineage_columns = aliased_columns(
        source_db=HANDHELD_SOURCE, tags=_handheld_tags(), ingested_at=as_of
    )
    latest_records = latest_per_key(candidates, ["author", "lake_id"], RECORD_ORDER)
    return latest_records.select("author", "lake_id", "record", *lineage_columns)


def _get_candidate_paths(
    measurement_edges: DataFrame, ownership_edges: DataFrame, order_column: str
) -> DataFrame:
    """Join measurement and ownership edges into the candidate paths for lake documents.

    All paths to a reading with an id deduplicate to one document, so that reading is joined only with its device's
    ownership edge with the highest `order_column`. A reading without an id is joined with all of those edges.
    """
    top_edges = latest_per_key(ownership_edges, ["device_node_id"], [order_column])
    owners = top_edges.withColumn("has_id", F.lit(True)).unionByName(
        ownership_edges.withColumn("has_id", F.lit(False))
    )
    return lookup(
        measurement_edges.withColumn("has_id", is_non_empty(F.col("reading.id"))),
        owners,
        ["device_node_id", "has_id"],
    )


def build_graph_documents(
    nodes: DataFrame, edges: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one document per derived `lake_id` from the farm-device-reading path with the highest node ids."""
    ownership_edges = paths.get_farm_device_edges(nodes, edges).select(
        "farm_node_id",
        "device_node_id",
        *aliased_columns(
            farm=select_fields("farm", "id", "name", "location"),
            device=select_fields("device", "id", "type", "model"),
        ),
    )
    composite_key = F.concat_ws(
        "_",
        first_non_empty(F.col("farm.id"), F.col("farm.name"), default="farm"),
        first_non_empty(F.col("device.id"), F.col("device.type"), default="device"),
        iso_seconds(F.coalesce("reading.ts", F.lit(as_of))),
    )
    order_columns = ["reading_node_id", "device_node_id", "farm_node_id"]
    candidates = _get_candidate_paths(
        paths.get_device_reading_edges(nodes, edges),
        ownership_edges.distinct(),
        "farm_node_id",
    ).select(
        "farm",
        "device",
        *order_columns,
        *aliased_columns(
            lake_id=F.concat(
                F.lit(GRAPH_ID_PREFIX),
                first_non_empty(F.col("reading.id"), composite_key),
            ),
            reading=select_fields(
                "reading",
                "id",
                "metric",
                "unit",
                "value",
                "temp_c",
                "moisture",
                "humidity",
                "ts",
            ),
        ),
    )
    lineage_columns = aliased_columns(
        source_db=GRAPH_SOURCE, tags=GRAPH_TAGS, ingested_at=as_of
    )
    return latest_per_key(candidates, ["lake_id"], order_columns).select(
        "lake_id", "farm", "device", "reading", *lineage_columns
    )


def upsert_documents(warehouse: Warehouse, documents: DataFrame) -> dict:
    """Upsert one source's documents by key, leaving all other documents unchanged."""
    table = warehouse.table(DOCUMENTS)
    with_all_columns = (
        table.read().limit(0).unionByName(documents, allowMissingColumns=True)
    )
    return warehouse.report("upsert_documents", upserted=table.upsert(with_all_columns))


def read_documents_by_source(warehouse: Warehouse, source_db: str) -> DataFrame:
    """Read the lake documents ingested from `source_db`."""
    return warehouse.table(DOCUMENTS).read().filter(F.col("source_db") == source_db)


def _deduplicate_by_id(
    documents: DataFrame, order_columns: Sequence[str], source_keys: Sequence[str]
) -> DataFrame:
    """Keep the latest document per `lake_id` by `order_columns`, deduplicating on `source_keys` if the id is null."""
    keyed = documents.withColumn(
        "origin", F.when(F.col("lake_id").isNull(), F.concat_ws("/", *source_keys))
    )
    return latest_per_key(keyed, ["lake_id", "origin"], order_columns).drop(
        *order_columns
    )


def build_combined_documents(
    nodes: DataFrame, edges: DataFrame, envelopes: DataFrame, as_of: datetime
) -> DataFrame:
    """Union flattened documents from both sources, filling missing columns with nulls. `lake_id` may be null."""
    edge_order = ["measurement_edge_id", "ownership_edge_id"]
    ownership_edges = paths.get_farm_device_edges(nodes, edges).select(
        "ownership_edge_id",
        "device_node_id",
        *aliased_columns(
            farm_name=first_non_empty(F.col("farm.name"), default="Unknown Farm"),
            device_type=first_non_empty(F.col("device.type"), default="Unknown Device"),
        ),
    )
    graph_candidates = _get_candidate_paths(
        paths.get_device_reading_edges(nodes, edges),
        ownership_edges,
        "ownership_edge_id",
    ).select(
        "farm_name",
        "device_type",
        *edge_order,
        *aliased_columns(
            lake_id=F.concat(
                F.lit(GRAPH_ID_PREFIX), first_non_empty(F.col("reading.id"))
            ),
            unit=first_non_empty(F.col("reading.unit"), default="unknown"),
            reading_value=or_zero("reading.value"),
        ),
    )
    handheld_candidates = explode_records(envelopes).select(
        "author",
        "sensor_code",
        "tags",
        *RECORD_ORDER,
        *aliased_columns(
            lake_id=F.concat(
                F.lit(HANDHELD_ID_PREFIX),
                "author",
                F.lit("_"),
                F.col("record_id").cast("string"),
            ),
            reading_value=F.col("reading"),
        ),
    )
    graph_documents = _deduplicate_by_id(
        graph_candidates, edge_order, edge_order
    ).select("*", *aliased_columns(source_db=GRAPH_SOURCE, tags=GRAPH_TAGS))
    handheld_documents = _deduplicate_by_id(
        handheld_candidates, RECORD_ORDER, ["envelope_id", "list_index"]
    ).withColumns({"source_db": F.lit(HANDHELD_SOURCE), "tags": _handheld_tags()})
    return graph_documents.unionByName(
        handheld_documents, allowMissingColumns=True
    ).withColumn("ingested_at", F.lit(as_of))


def load_combined(warehouse: Warehouse, documents: DataFrame) -> dict:
    """Upsert documents into the combined table by `lake_id`, or by `origin` if they have no id."""
    table = warehouse.table(COMBINED)
    table.upsert(documents)
    counts_by_source = dict(table.read().groupBy("source_db").count().collect())
    return warehouse.report("load_combined", documents_per_source=counts_by_source)
