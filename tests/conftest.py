"""Shared fixtures: a local SparkSession and input table directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from aislestats.operators.skew import ROWS_PER_TASK_SETTING
from aislestats.session import build_session
from tests import odd_shop, shop


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to catch results that depend on it. Cross joins are disabled.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the medium sample dataset."""
    return _samples("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of the largest sample dataset, for tests of statistical quality."""
    return _samples("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small synthetic tables with ties, nulls, duplicates and hot keys."""
    return shop.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_shop.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of tables with no events."""
    return shop.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given synthetic events."""

    def run_job(job, events, **options):
        return job(spark, shop.write_tables(tmp_path, events), **options)

    return run_job


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(setting):
    """Force large-input code paths on small inputs: salted keys, many blocks, no broadcast joins."""
    setting(ROWS_PER_TASK_SETTING, 5)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


def _samples(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
