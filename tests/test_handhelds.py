"""Tests for syncing handheld envelopes across multiple loads."""

from agrilake.plans.handhelds import envelopes, queries, sync
from agrilake.sources.changes import ChangeTable
from tests.support import physical_plan, stopped_at, collect_sorted_tuples
from tests.tables import make_envelope, make_df, make_sync_record, write_tables


def make_envelopes_df(*rows: tuple):
    return make_df("sync_envelopes", list(rows))


def test_replace_records_deletes_out_of_range_ids_for_sender_only(warehouse):
    first_batch_df = make_envelopes_df(
        make_envelope(
            1,
            "ann",
            "2026-05-01",
            [
                make_sync_record(1, notes="old"),
                make_sync_record(2),
                make_sync_record(11),
            ],
        ),
        make_envelope(2, "bo", "2026-05-01", [make_sync_record(11)]),
        make_envelope(3, "cy", "2026-05-01", [make_sync_record(12)]),
    )
    second_batch_df = make_envelopes_df(
        make_envelope(4, "ann", "2026-05-02", [make_sync_record(1, 5.0)]),
        make_envelope(
            5, "bo", "2026-05-02", [make_sync_record(1), make_sync_record(2, ts="noon")]
        ),
        make_envelope(6, "cy", "2026-05-02", None),
    )

    reports = [
        sync.replace_records(warehouse, batch_df)
        for batch_df in (first_batch_df, second_batch_df, first_batch_df)
    ]

    assert collect_sorted_tuples(sync.count_rows_per_author(warehouse)) == [
        ("ann", 2),
        ("bo", 1),
        ("cy", 0),
    ]
    records_df = (
        warehouse.table(sync.REPLACED_RECORDS)
        .read()
        .filter("author = 'ann' AND record_id IN (1, 11)")
    )
    assert collect_sorted_tuples(records_df, "record_id", "reading", "notes") == [
        (1, 5.0, None)
    ]
    assert [report["refused_envelopes"] for report in reports] == [0, 1, 0]
    assert collect_sorted_tuples(
        warehouse.table(sync.REJECTED_ENVELOPES).read(), "envelope_id", "refusal"
    ) == [(5, "invalid_time")]


def test_merge_records_is_idempotent_across_failures_and_redeliveries(warehouse):
    first_envelope = make_envelope(
        1, "ann", "2026-05-01", [make_sync_record(1, 1.0, notes="kept")]
    )
    second_envelope = make_envelope(
        2, "ann", "2026-05-02", [make_sync_record(1, 0.0), make_sync_record(2, None)]
    )

    reports = [sync.merge_records(warehouse, make_envelopes_df(first_envelope))]
    with stopped_at(ChangeTable, "upsert"):
        sync.merge_records(
            warehouse, make_envelopes_df(first_envelope, second_envelope)
        )
    reports += [
        sync.merge_records(
            warehouse, make_envelopes_df(first_envelope, second_envelope)
        )
        for _ in range(2)
    ]

    assert [(report["inserted"], report["updated"]) for report in reports] == [
        (1, 0),
        (1, 1),
        (0, 0),
    ]
    merged = collect_sorted_tuples(
        warehouse.table(sync.MERGED_RECORDS).read(),
        "record_id",
        "reading",
        "notes",
        "update_count",
    )
    assert merged == [(1, 0.0, "kept", 2), (2, None, None, 1)]


def test_ingest_rejects_entire_envelope_with_invalid_record(warehouse):
    valid_records = [make_sync_record(record_id) for record_id in range(1, 11)]
    valid_envelope = make_envelope(1, "ann", "2026-05-01", valid_records)
    invalid_envelope = make_envelope(
        2, "bo", "2026-05-01", [*valid_records[:9], make_sync_record(10, ts=None)]
    )

    envelopes.ingest_valid_batches(
        warehouse, make_envelopes_df(valid_envelope, valid_envelope, invalid_envelope)
    )

    records = collect_sorted_tuples(
        warehouse.table(envelopes.ACCEPTED_RECORDS).read(), "envelope_id", "record_id"
    )
    assert records == [(1, record_id) for record_id in range(1, 11)]
    assert collect_sorted_tuples(
        warehouse.table(envelopes.ACCEPTED_BATCHES).read(), "author", "inserted_docs"
    ) == [("ann", 10)]


def test_upsert_merges_new_input_with_same_row_count_and_timestamp(
    spark, warehouse, tmp_path
):
    for envelope_id, author in enumerate(["ann", "bo"]):
        data_dir = write_tables(
            tmp_path / author,
            sync_envelopes=[
                make_envelope(envelope_id, author, "2026-05-01", [make_sync_record(1)])
            ],
        )
        merged_df = queries.sync_merge_upsert(spark, data_dir, root=warehouse.root.path)
    assert collect_sorted_tuples(merged_df, "author", "update_count") == [
        ("ann", 1),
        ("bo", 1),
    ]


def test_reload_keeps_latest_upload_per_author_and_supports_id_lookup(
    spark, warehouse, tmp_path
):
    uploads = [
        make_envelope(
            1, "ann", "2026-05-01", [make_sync_record(1), make_sync_record(2)]
        ),
        make_envelope(
            2,
            "ann",
            "2026-05-03",
            [
                make_sync_record(12),
                make_sync_record(None),
                make_sync_record(2),
                make_sync_record(2),
            ],
        ),
        make_envelope(3, "bo", "2026-05-01", [make_sync_record(2)]),
        make_envelope(5, "cy", "2026-05-03", None),
        make_envelope(4, "cy", "2026-05-03", [make_sync_record(2)]),
    ]
    data_dir = write_tables(tmp_path / "input", sync_envelopes=uploads)
    root = warehouse.root.path
    columns = "author", "list_index", "record_id", "verified_count"

    result_df = queries.author_records_reload(spark, data_dir, root=root)
    assert collect_sorted_tuples(result_df, *columns) == [
        ("ann", 2, 2, 2),
        ("ann", 3, 2, 2),
        ("bo", 0, 2, 1),
    ]

    lookup_options = {"reload": False, "record_ids": [12, 12, 1], "author": "ann"}
    result_df = queries.author_records_reload(
        spark, "unread", root=root, **lookup_options
    )
    assert collect_sorted_tuples(result_df, *columns) == [("ann", 0, 12, 1)]
    assert "EqualTo(author,ann)" in physical_plan(result_df)


def test_soil_alerts_handle_samples_that_overflow_decimal(spark, tmp_path):
    samples = [[-1e19, 1.0], [3.4e38, 10.0], [1e30, 9.0, -1e30], [1.7e308, 1.7e308]]
    records = [(index, "A", "oats", values) for index, values in enumerate(samples)]
    data_dir = write_tables(tmp_path, field_records=records)
    assert collect_sorted_tuples(
        queries.soil_alerts(spark, data_dir), "record_id", "avg_moisture"
    ) == [(0, None), (2, 3)]
