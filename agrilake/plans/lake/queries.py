"""Entry points for the data lake loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.operators.joins import anti_join
from agrilake.plans import DEFAULT_AS_OF
from agrilake.plans.lake import documents, weather
from agrilake.sources.files import read_table
from agrilake.sources.warehouse import Warehouse


def synced_records_to_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert handheld records into the lake using stable ids, and return the lake's handheld documents."""
    warehouse = Warehouse(spark, root)
    envelopes = read_table(spark, data_dir, "sync_envelopes")
    documents.upsert_documents(
        warehouse, documents.build_handheld_documents(envelopes, as_of)
    )
    handheld_documents = documents.read_documents_by_source(
        warehouse, documents.HANDHELD_SOURCE
    )
    return handheld_documents.select(
        "author", "lake_id", "record.*", "tags", "source_db", "ingested_at"
    )


def graph_to_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert graph paths into the lake using stable ids, and return the lake's graph documents."""
    warehouse = Warehouse(spark, root)
    nodes, edges = (
        read_table(spark, data_dir, name) for name in ("graph_nodes", "graph_edges")
    )
    documents.upsert_documents(
        warehouse, documents.build_graph_documents(nodes, edges, as_of)
    )
    graph_documents = documents.read_documents_by_source(
        warehouse, documents.GRAPH_SOURCE
    )
    return graph_documents.select(
        "lake_id", "farm", "device", "reading", "source_db", "tags", "ingested_at"
    )


def lake_combined_load(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load deduplicated graph paths and handheld records into one flat lake table, and return it."""
    warehouse = Warehouse(spark, root)
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("graph_nodes", "graph_edges", "sync_envelopes")
    ]
    documents.load_combined(
        warehouse, documents.build_combined_documents(*inputs, as_of)
    )
    return (
        warehouse.table(documents.COMBINED).read().drop("tags", "ingested_at", "origin")
    )


def weather_lake_export(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    team: str = "field_ops",
    author: str = "export_job",
) -> DataFrame:
    """Export raw daily payloads and enriched per-day documents to the lake with owner metadata, and list them."""
    warehouse = Warehouse(spark, root)
    weather.export_daily_payloads(
        warehouse, read_table(spark, data_dir, "weather_payloads"), team, author, as_of
    )
    raw_defaults = aliased_columns(
        collection=weather.RAW.name, list_index=-1, obs_date=F.lit(None).cast("date")
    )
    raw = warehouse.table(weather.RAW).read().select("*", *raw_defaults)
    enriched = (
        warehouse.table(weather.ENRICHED)
        .read()
        .select("*", *aliased_columns(collection=weather.ENRICHED.name))
    )
    metadata_columns = [
        f"metadata.{name}"
        for name in ("team", "author", "source_database", "etl_batch_id")
    ]
    output_columns = [
        "collection",
        "payload_id",
        "list_index",
        "city",
        "obs_date",
        *metadata_columns,
    ]
    return raw.select(*output_columns).unionByName(enriched.select(*output_columns))


def mark_payloads_loaded(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    team: str = "irrigation",
) -> DataFrame:
    """Mark one team's documents as loaded in the warehouse copy of the payloads, and return that copy."""
    warehouse = Warehouse(spark, root)
    table = warehouse.table(weather.SOURCE_PAYLOADS)
    table.upsert(
        anti_join(
            read_table(spark, data_dir, "weather_payloads"),
            table.read(),
            ["payload_id"],
        )
    )
    weather.mark_loaded(warehouse, team, as_of)
    return table.read().select(
        "payload_id", "city", weather.belongs_to_team(team).alias("marked"), "metadata"
    )
