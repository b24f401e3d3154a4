"""Tests for incremental loads and failure recovery in the backfill and the item dimension."""

from __future__ import annotations

from datetime import date

from aislestats.plain_sql import load_job_queries
from aislestats.plans.warehouse.backfill import history_backfill
from aislestats.plans.warehouse.base_tables import item_facts_table
from aislestats.plans.warehouse.item_dimension import item_attribute_history
from tests import shop
from tests.support import assert_matches_sql, collect_rows, stop_at_write


def test_resumed_backfill_skips_completed_months_and_extends_partial_month(
    spark, tmp_path
):
    days = ["2026-06-09", "2026-06-10", "2026-07-15", "2026-08-05", "2026-08-25"]
    data_dir = shop.write_tables(tmp_path, [shop.view(f"{day} 10:00") for day in days])

    def run_backfill(end_date):
        backfill_df = history_backfill(
            spark,
            data_dir,
            history_start=date(2026, 6, 10),
            history_end=end_date,
            months_at_once=1,
            output_dir=str(tmp_path),
        )
        return {
            str(day): sessions
            for day, sessions in collect_rows(backfill_df, "day", "sessions")
        }

    with stop_at_write(2, "after"):
        run_backfill(date(2026, 8, 10))
    # Add a second session to each day to detect which months are computed after the restart.
    shop.add_file(
        data_dir, "web_events", [shop.view(f"{day} 11:00", session=2) for day in days]
    )
    expected = {"2026-06-10": 1, "2026-07-15": 2, "2026-08-05": 2}
    assert run_backfill(date(2026, 8, 10)) == expected
    assert run_backfill(date(2026, 8, 31)) == {**expected, "2026-08-25": 2}


def test_incremental_weekly_merge_matches_full_rebuild(spark, tmp_path):
    def make_views(day, name, count=1):
        return [shop.view(f"2026-{day} 10:00", shop.item(name, item_id="K1"))] * count

    batches = [
        make_views("08-03", "Bed") + make_views("08-10", "Bed"),
        make_views("08-17", "Typo"),
        make_views("08-18", "Bed", count=2),
        make_views("08-31", "Divan") + make_views("09-07", "Bed"),
        [],
    ]
    data_dir = shop.write_tables(tmp_path)
    for events in batches:
        shop.add_file(data_dir, "web_events", events)
        versions_df = item_attribute_history(spark, data_dir, output_dir=str(tmp_path))
        assert_matches_sql(
            versions_df, data_dir, load_job_queries()["item_attribute_history"]
        )
    assert collect_rows(versions_df, "version", "item_name", "valid_to") == [
        (1, "Bed", date(2026, 8, 30)),
        (2, "Divan", date(2026, 9, 6)),
        (3, "Bed", None),
    ]


def test_dimension_matches_full_rebuild_after_late_shard_and_interrupted_write(
    spark, tmp_path
):
    def make_views(day, name):
        return [shop.view(f"2026-{day} 10:00", shop.item(name, item_id="K1"))]

    def update_dimension():
        return item_attribute_history(spark, data_dir, output_dir=str(tmp_path))

    data_dir = shop.write_tables(
        tmp_path, make_views("08-03", "Bed") + make_views("09-07", "Divan")
    )
    before = collect_rows(update_dimension())
    shop.add_file(data_dir, "web_events", make_views("09-06", "Divan"))
    with stop_at_write(1, "before"):
        update_dimension()
    assert (
        collect_rows(spark.read.parquet(str(tmp_path / "item_versions")).drop("bucket"))
        == before
    )
    with stop_at_write(1, "during"):
        update_dimension()
    assert collect_rows(update_dimension(), "item_name", "valid_from") == [
        ("Bed", date(2026, 8, 3)),
        ("Divan", date(2026, 8, 31)),
    ]


def test_unordered_input_files_produce_one_file_per_month(spark, tmp_path):
    data_dir = shop.write_tables(tmp_path)
    for _ in range(4):
        shop.add_file(
            data_dir,
            "web_events",
            [shop.view(f"2026-0{n}-01 10:00") for n in (6, 7, 8)],
        )
    assert len(item_facts_table(spark, data_dir).inputFiles()) == 3


def test_rerun_overwrites_only_target_table(spark, odd_dir, tmp_path):
    item_facts_table(spark, odd_dir, output_dir=str(tmp_path))
    data_dir = shop.write_tables(tmp_path, [shop.view()])
    item_facts_table(spark, data_dir, output_dir=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "item_facts")).count() == 1
    assert sorted(path.name for path in tmp_path.iterdir()) == ["item_facts", "tables"]
