"""Physical plan tests for scans and work distribution, which small outputs alone can't verify."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from aislestats.operators.ranking import top_per_group


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_fields(plan: str) -> set[str]:
    """Return the names of the leaf fields read by the plan's only scan."""
    (schema,) = re.findall("ReadSchema: (.*)", plan)
    return set(re.findall(r"(\w+):(?!struct|array)", schema))


def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(top_per_group(df, ["key"], ["id"], 3))
    )
