"""Test ingestion, snapshots and parameters of the farm readings jobs."""

import csv

import pytest
from agrilake.plans.readings import posts
from tests.support import parse_utc, collect_sorted_tuples
from tests.tables import make_df, make_post_body, write_tables

AS_OF = parse_utc("2026-07-01")


def make_reading(
    doc_id: int, ts: str, device: str = "D1", note: str | None = None
) -> tuple:
    return doc_id, device, "F1", None, None, note, ts, AS_OF


def test_each_post_is_accepted_or_quarantined_exactly_once(warehouse):
    # Synthetic payloads: one valid, one with two invalid fields and one truncated.
    bodies = [
        make_post_body(note="fine"),
        make_post_body(deviceId=" ", timestamp="noon"),
        '{"deviceId"',
    ]
    rows = [(index, AS_OF, body) for index, body in enumerate(bodies)]

    first_metrics = posts.ingest(warehouse, make_df("reading_posts", rows * 2))
    second_metrics = posts.ingest(
        warehouse, make_df("reading_posts", [*rows, (3, AS_OF, make_post_body())])
    )

    failures = {"body": 1, "deviceId": 1, "timestamp": 1}
    assert first_metrics == {
        "accepted": 1,
        "rejected": 2,
        "already_stored": 0,
        "failures": failures,
    }
    assert second_metrics["already_stored"] == 3
    accepted_df = warehouse.table(posts.ACCEPTED).read()
    assert collect_sorted_tuples(accepted_df, "post_id", "note", "ingested_at") == [
        (0, "fine", AS_OF),
        (3, None, AS_OF),
    ]
    assert collect_sorted_tuples(
        warehouse.table(posts.QUARANTINE).read(), "post_id", "body", "errors"
    ) == [
        (1, bodies[1], ["deviceId", "timestamp"]),
        (2, bodies[2], ["body"]),
    ]


@pytest.fixture
def two_clocks_dir(tmp_path) -> str:
    """Write a dataset in which device A's readings were ingested in reverse event-time order."""
    rows = [
        (1, "A", "F1", "2026-06-30T12:00:00Z", "2026-06-30T13:00"),
        (2, "A", "F1", "2026-06-30T13:00:00+02:00", "2026-06-30T14:00"),
        (3, "A", None, "junk", "2026-06-30T15:00"),
        (4, None, "F1", "2026-06-30T12:00:00Z", "2026-06-30T16:00"),
    ]
    return write_tables(
        tmp_path,
        farm_readings=[
            (*ids, None, None, None, ts, parse_utc(ingested_at))
            for *ids, ts, ingested_at in rows
        ],
    )
