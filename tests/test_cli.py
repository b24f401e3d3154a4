"""Tests for the command-line interface."""

from __future__ import annotations

import json

from aislestats.catalog import JOBS
from aislestats.cli import build_parser, main
from tests import shop


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_streaming_job_runs_and_prints_rows(spark, tmp_path, capsys):
    data_dir = shop.write_tables(
        tmp_path, intraday_events=[shop.live_event(shop.purchase(order="T77"))]
    )
    assert main(["stream_unique_purchases", data_dir, "--files-per-batch", "1"]) == 0
    assert "T77" in capsys.readouterr().out
