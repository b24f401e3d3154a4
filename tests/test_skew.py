"""Test that salted joins match unsalted joins and distribute hot keys across partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id
from aislestats.operators.skew import HotKeys, salted_join
from aislestats.storage.workspace import materialize
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lopsided(spark):
    key_expr = "CASE WHEN id % 10 < 8 THEN 0 WHEN id % 10 = 8 THEN id END AS key"
    return spark.range(1_000).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(1_000).selectExpr("id DIV 2 AS key", "id AS found")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, lookup, how):
    joined_df = salted_join(lopsided, lookup, ["key"], how)
    assert collect_rows(joined_df) == collect_rows(lopsided.join(lookup, "key", how))


def test_hot_key_is_distributed_across_partitions(lopsided, lookup):
    joined_df = salted_join(lopsided, lookup, ["key"]).select(spark_partition_id())
    partition_sizes = Counter(joined_df.collect())
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_duplicate_rows_are_distributed_across_partitions(spark, lookup):
    duplicates_df = spark.range(0, 1_000, numPartitions=50).selectExpr(
        "id DIV 1000 AS key"
    )
    joined_df = salted_join(duplicates_df, lookup, ["key"]).select(spark_partition_id())
    partition_sizes = Counter(joined_df.collect())
    assert (
        partition_sizes.total() == 2_000 and max(partition_sizes.values()) < 2_000 / 3
    )


def test_hot_key_is_salted_regardless_of_compression_ratio(spark):
    skewed_df = materialize(spark.range(2_000_000).selectExpr("7L AS key"))
    assert (
        HotKeys(skewed_df, ["key"], limit=200_000).replicate(skewed_df.limit(1)).count()
        >= 30
    )


def test_salting_handles_many_hot_keys(spark):
    keys_df = spark.range(12_000).selectExpr("id AS key")
    hot_keys = HotKeys(
        keys_df.selectExpr("key", "explode(sequence(1, 6))"),
        ["key"],
        3,
        parts_per_limit=1,
    )
    assert hot_keys.replicate(keys_df).count() == 24_000
