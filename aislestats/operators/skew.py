"""Salted joins that stay balanced when the join keys are skewed.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and nothing downstream relies on its partitioning. The joins in this library often violate both
conditions, so they detect and salt their hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from aislestats.storage.workspace import materialize

ROWS_PER_TASK_SETTING = "spark.aislestats.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000
SAMPLED_ROWS_PER_TASK = 1_000

SALT_COLUMN = "_salt"
_SPLITS_COLUMN = "_splits"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task should receive for a single key."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


class HotKeys:
    """The keys with more than ``limit`` rows, and the number of salt buckets for each.

    Row counts are estimated from a sample. They affect only partitioning, never the join result.
    Buckets are hash-partitioned and can collide; a higher ``parts_per_limit`` evens out the load.

    Hot keys are kept in a table regardless of their number. Spark broadcasts it if its files are
    small enough, and otherwise uses a plain shuffle join, which AQE can split.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        limit: int | None = None,
        parts_per_limit: int = 4,
    ) -> None:
        limit = limit or rows_per_task(df.sparkSession)
        self._keys = list(keys)
        self._key_hash = xxhash64(*keys)
        sample_fraction = min(1.0, SAMPLED_ROWS_PER_TASK / limit)
        load_ratio = col("count") / (sample_fraction * limit)
        self._splits = materialize(
            df.select(self._key_hash.alias("_key"))
            .sample(sample_fraction, seed=0)
            .groupBy("_key")
            .count()
            .filter(load_ratio > 1)
            .select(
                "_key",
                ceil(load_ratio * parts_per_limit).cast("int").alias(_SPLITS_COLUMN),
            )
        )
        self._all_cold = self._splits.isEmpty()

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the keys, salting the hot ones. Use a plain join if there are no hot keys."""
        if self._all_cold:
            return df.join(lookup, self._keys, how)
        return (
            self.spread(df)
            .join(self.replicate(lookup), [*self._keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values, deterministically across task retries.

        The hash includes the partition ID, so even identical rows are spread across buckets.
        """
        hashed = df.withColumn(SALT_COLUMN, xxhash64(spark_partition_id(), *df.columns))
        salt = pmod(SALT_COLUMN, _SPLITS_COLUMN).cast("int")
        return (
            self._with_splits(hashed).withColumn(SALT_COLUMN, salt).drop(_SPLITS_COLUMN)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = explode(sequence(lit(0), col(_SPLITS_COLUMN) - 1))
        return self._with_splits(df).withColumn(SALT_COLUMN, salts).drop(_SPLITS_COLUMN)

    def _with_splits(self, df: DataFrame) -> DataFrame:
        if self._all_cold:
            return df.withColumn(_SPLITS_COLUMN, lit(1))
        joined = df.join(self._splits, self._key_hash == col("_key"), "left")
        return joined.drop("_key").fillna({_SPLITS_COLUMN: 1})


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` with few rows per key, salting hot keys.

    ``how`` must be ``inner`` or a left join type. ``df`` is read twice, so it should be cheap to
    compute.
    """
    return HotKeys(df, keys).join(df, lookup, how)
