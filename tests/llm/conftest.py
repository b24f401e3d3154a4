"""Fixtures for building the small synthetic corpora used in this package's tests."""

from __future__ import annotations

import pytest

from aislestats.operators.bounded import create_small_dataframe


@pytest.fixture
def documents(spark):
    """Return a factory for ``(doc_id, text)`` DataFrames with optional extra columns."""

    def create_documents(records, *extra_columns):
        df = create_small_dataframe(
            spark, list(records), "doc_id bigint, text string"
        ).coalesce(3)
        return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in extra_columns])

    return create_documents


@pytest.fixture
def tiny_batches(setting):
    """Use small Arrow batches so that runs of rows cross batch boundaries."""
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
