"""Test that loads and restatements are idempotent, order-independent and safe to interrupt."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from aislestats.plain_sql import load_job_queries
from aislestats.plans.ingest.export import (
    ExportStore,
    export_channels_report,
    export_ingest,
)
from aislestats.plans.ingest.schema_drift import export_schema_drift
from aislestats.plans.quality.events import event_quality_audit
from aislestats.streaming.ingest import stream_export_ingest
from tests import odd_shop, shop
from tests.shop import item, restated_event, view
from tests.support import assert_matches_sql, collect_rows, stop_at_write

NOW = "2026-09-07 10:00"


def test_ingest_is_idempotent_after_interrupted_write(spark, odd_dir, tmp_path):
    with stop_at_write(2, "during"):
        export_ingest(spark, odd_dir, output_dir=str(tmp_path))
    for _ in range(2):
        ingested_df = export_ingest(spark, odd_dir, output_dir=str(tmp_path))
        assert_matches_sql(ingested_df, odd_dir, load_job_queries()["export_ingest"])

    store = ExportStore(spark, str(tmp_path))
    assert store.events.partitions() == [
        "20260831",
        "20260906",
        "20260907",
        "20260913",
        "20260914",
    ]
    assert collect_rows(store.quarantine.read(), "line") == sorted(
        zip(odd_shop.MALFORMED_LINES[:-1])
    )


def test_ingest_requires_strict_json_and_valid_date_string(spark, tmp_path):
    # Synthetic lines, deliberately malformed for this test.
    expected_statuses = {
        "{'event_date':'20260907','event_name':'x'}": "bad_json",
        '{"event_date":"20260907","event_name":"x",}': "bad_json",
        '{"event_date":"20260907","event_name":"x","other":NaN}': "bad_json",
        '{"event_date":"20260907","event_name":"x"},{}': "bad_json",
        '{"event_date":"20260907","event_name":"x"}]}': "bad_json",
        '{"event_date":"20260907","event_name":"x"}],"closed":true} junk': "bad_json",
        '{"event_date":"20260907","event_name":"x"}],"z":[1': "bad_json",
        '{}],"objects":[{},{"event_date":"20260907","event_name":"x"}': "bad_json",
        '{"event_date":20260907,"event_name":"x"}': "bad_date",
        '{"event_date":"20260907\\n","event_name":"x"}': "bad_date",
        '{"event_date":" 2026097","event_name":"x"}': "bad_date",
        '{"event_date":"20240229","event_name":" "}': "ok",
    }
    lines = shop.export_file("20260907", 1, list(expected_statuses))
    data_dir = shop.write_tables(tmp_path, export_lines=lines)
    actual = collect_rows(export_ingest(spark, data_dir), "line_no", "status")
    assert actual == list(enumerate(expected_statuses.values(), start=1))


def test_export_readers_reject_lines_that_close_json_array_wrapper(spark, tmp_path):
    # Synthetic lines, deliberately malformed for this test.
    purchase_json = '{"event_date":"20260907","event_name":"purchase"}'
    lines = shop.export_file(
        "20260907",
        1,
        [purchase_json + '],"closed":true} junk', purchase_json + '],"z":[1'],
    )
    data_dir = shop.write_tables(tmp_path, export_lines=lines)
    assert collect_rows(stream_export_ingest(spark, data_dir), "status", "lines") == [
        ("bad_json", 2)
    ]
    assert collect_rows(export_channels_report(spark, data_dir)) == []
    assert collect_rows(export_schema_drift(spark, data_dir)) == []


def test_ingest_parses_integers_in_decimal_and_scientific_notation(spark, tmp_path):
    expected_by_literal = {
        "17.0": 17,
        "1.7e15": 17 * 10**14,
        '"017"': 17,
        str(2**63 - 1): 2**63 - 1,
    }
    template = (
        '{"event_date":"20260907","event_name":"x","event_timestamp":N,'
        '"event_params":[{"key":"ga_session_id","value":{"int_value":N}}]}'
    )
    lines = shop.export_file(
        "20260907",
        1,
        [template.replace("N", literal) for literal in expected_by_literal],
    )
    ingested_df = export_ingest(spark, shop.write_tables(tmp_path, export_lines=lines))
    assert collect_rows(ingested_df, "event_timestamp", "session_id") == sorted(
        (n, n) for n in expected_by_literal.values()
    )


def test_channel_report_reads_existing_landing_files(spark, empty_dir, tmp_path):
    line = '{"event_date":"20260101","event_name":"purchase","ecommerce":{"purchase_revenue":2}}\n'
    for shard in ("20260830", "20260913", "intraday_20260913"):
        (tmp_path / f"table_suffix={shard}").mkdir()
        (tmp_path / f"table_suffix={shard}" / "0.json").write_text(line * 2)
    report_df = export_channels_report(spark, empty_dir, files_dir=str(tmp_path))
    assert collect_rows(report_df) == [("2026-01-01", "Unassigned", 0, 0, 4.0)]


def test_strict_audit_fails_on_duplicate_session_id_param(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="ga_session_id is sent twice"):
        event_quality_audit(spark, odd_dir, strict=True)
    clean_dir = shop.write_tables(tmp_path, [view()])
    assert event_quality_audit(spark, clean_dir, strict=True).count() == 1


def test_audit_reports_schema_mismatches(spark, tmp_path):
    table = pa.table({"event_date": [20260907], "items": [[{"item_id": "K1"}]]})
    pq.write_table(table, tmp_path / "web_events.parquet")
    with pytest.raises(
        ValueError, match="event_date is bigint, not string.*items.price is missing"
    ):
        event_quality_audit(spark, str(tmp_path))
