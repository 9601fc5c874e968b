"""Rejected rows keep their raw content, and are as many as the report says."""

from __future__ import annotations

from collections import Counter

from lodestar.plans.quality import quarantine_report, rejected_rows


def test_rejected_rows_match_report_and_source(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = rejected_rows(spark, data_dir).collect()
    report = {r.source: r.rejected for r in quarantine_report(spark, data_dir).collect()}
    assert Counter(r.source for r in rows) == Counter(report)
    assert all(r.reason for r in rows)
    lines = {r.line_id: r.line for r in spark.read.parquet(f"{data_dir}/play_lines.parquet").collect()}
    trips = {r.row_id: r for r in spark.read.parquet(f"{data_dir}/trip_rows.parquet").collect()}
    for r in rows:
        if r.source == "ingest_plays":
            assert r.raw == {"line": lines[r.row_id]}
        if r.source == "ingest_trips":
            assert len(r.raw) == 7 and all(trips[r.row_id][k] == v for k, v in r.raw.items())
