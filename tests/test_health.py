"""Tests for the table health report."""

import json

from agrilake.plans.health.queries import table_health_report
from tests.support import collect_dicts, run_sql, collect_sorted_tuples
from tests.tables import write_tables


def test_unhealthy_tables_do_not_block_other_checks(spark, tmp_path):
    data_dir = write_tables(tmp_path, soil_readings=[(1, None, "time")] * 2)
    # Simulate a corrupt table with a text file that has a .parquet extension.
    (tmp_path / "corrupt.parquet").write_text("this is no Parquet file")
    (tmp_path / "hollow.parquet").mkdir()

    report_df = table_health_report(
        spark,
        data_dir,
        tables=["corrupt", "hollow", "missing", "sensors", "soil_readings"],
    )

    assert collect_sorted_tuples(
        report_df, "table_name", "table_exists", "row_count", "status"
    ) == [
        ("corrupt", True, None, "warning"),
        ("hollow", True, 0, "warning"),
        ("missing", False, None, "warning"),
        ("sensors", True, 0, "warning"),
        ("soil_readings", True, 2, "success"),
    ]
    (sample,) = [
        json.loads(row["sample_row"])
        for row in collect_dicts(report_df)
        if row["sample_row"]
    ]
    assert (sample["reading_id"], sample["sensor_id"], sample["ts_utc"]) == (
        1,
        None,
        "time",
    )


def test_reports_exact_row_counts_for_default_tables(spark, sample_dir):
    counts = dict(
        collect_sorted_tuples(
            table_health_report(spark, sample_dir), "table_name", "row_count"
        )
    )
    assert counts.pop("monthly_agg") is None
    assert len(counts) == 4
    assert counts == {
        name: run_sql(f"SELECT count(*) AS n FROM {name}", sample_dir)[0]["n"]
        for name in counts
    }
