"""Tests for loading into a lake that already contains documents."""

from agrilake.plans.lake import documents, queries, weather
from agrilake.sources.files import read_table
from tests.support import (
    assert_same_rows,
    parse_utc,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.tables import make_envelope, make_df, make_sync_record

AS_OF = parse_utc("2026-07-01")


def test_load_preserves_documents_from_other_sources(spark, awkward_dir, warehouse):
    root = warehouse.root.path
    handheld_count = queries.synced_records_to_lake(
        spark, awkward_dir, root=root
    ).count()
    rows_before = collect_dicts(
        documents.read_documents_by_source(warehouse, documents.HANDHELD_SOURCE)
    )

    graph_count = queries.graph_to_lake(
        spark, awkward_dir, root=root, as_of=parse_utc("2026-07-02")
    ).count()

    assert_same_rows(
        collect_dicts(
            documents.read_documents_by_source(warehouse, documents.HANDHELD_SOURCE)
        ),
        rows_before,
    )
    assert warehouse.reports("upsert_documents") == [
        {"upserted": handheld_count},
        {"upserted": graph_count},
    ]


def test_load_upserts_documents_with_id_and_appends_those_without(warehouse):
    def load_envelope(envelope_id: int, value: float) -> dict:
        records = [make_sync_record(1, value), make_sync_record(None, value)]
        envelopes_df = make_df(
            "sync_envelopes", [make_envelope(envelope_id, "ann", "2026-05-01", records)]
        )
        combined_df = documents.build_combined_documents(
            make_df("graph_nodes", []), make_df("graph_edges", []), envelopes_df, AS_OF
        )
        return documents.load_combined(warehouse, combined_df)

    load_envelope(1, 1.0)
    load_envelope(2, 2.0)
    assert load_envelope(2, 2.0) == {
        "documents_per_source": {documents.HANDHELD_SOURCE: 3}
    }
    stored_rows = collect_sorted_tuples(
        warehouse.table(documents.COMBINED).read(), "lake_id", "reading_value"
    )
    assert stored_rows == [(None, 1.0), (None, 2.0), ("idx_ann_1", 2.0)]


def test_payload_export_changes_only_team_and_author(spark, awkward_dir, warehouse):
    payloads_df = read_table(spark, awkward_dir, "weather_payloads")
    weather.export_daily_payloads(warehouse, payloads_df, "crew", "job", AS_OF)

    exported_df = warehouse.table(weather.RAW).read()
    unchanged_cols = [*payloads_df.drop("metadata").columns, "metadata.etl_batch_id"]
    assert_same_rows(
        collect_dicts(exported_df.select(*unchanged_cols)),
        collect_dicts(payloads_df.filter("daily IS NOT NULL").select(*unchanged_cols)),
    )
    assert set(
        collect_sorted_tuples(exported_df, "metadata.team", "metadata.author")
    ) == {("crew", "job")}


def test_mark_payloads_loaded_preserves_non_metadata_columns(
    spark, awkward_dir, warehouse
):
    queries.mark_payloads_loaded(spark, awkward_dir, root=warehouse.root.path)

    stored_df = warehouse.table(weather.SOURCE_PAYLOADS).read()
    source_df = read_table(spark, awkward_dir, "weather_payloads")
    assert_same_rows(
        collect_dicts(stored_df.drop("metadata")),
        collect_dicts(source_df.drop("metadata")),
    )
    assert warehouse.reports("mark_loaded") == [{"marked": 2}]
