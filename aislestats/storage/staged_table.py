"""A partitioned table with crash-safe overwrites, for data that cannot be recomputed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from aislestats.storage.partitioned_table import PartitionedTable
from aislestats.storage.progress import ProgressCheckpoint

_STAGED = "staged"


class StagedTable(PartitionedTable):
    """A table that stages writes in ``<path>_staged`` and checkpoints them before applying them.

    A crash before the checkpoint leaves the table unchanged. After it, ``finish`` completes the
    commit, and ``with_staged_changes`` gives readers a consistent view in the meantime. Between
    commits the table is plain Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str,
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.progress = ProgressCheckpoint(spark, path)

    def commit(
        self, df: DataFrame, partitions: Iterable[str], metadata: Mapping[str, Any]
    ) -> None:
        """Overwrite ``partitions`` with ``df``, without a shuffle, and checkpoint ``metadata``."""
        self.finish()
        self._typed(df).write.mode("overwrite").parquet(_staging_path(self.path))
        self.progress.record({**metadata, _STAGED: sorted(partitions)})
        self.finish()

    def finish(self) -> None:
        """Complete any pending commit by copying the staged rows into the table."""
        if partitions := self.progress.get(_STAGED):
            staged_df = self._spark.read.schema(self._schema).parquet(
                _staging_path(self.path)
            )
            self.write(staged_df, partitions)
            self.progress.record({_STAGED: None})


def with_staged_changes(table_df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overlay ``table_df`` with any staged partitions pending for the table at ``path``."""
    spark = table_df.sparkSession
    if not (partitions := ProgressCheckpoint(spark, path).get(_STAGED)):
        return table_df
    staged_df = spark.read.schema(table_df.schema).parquet(_staging_path(path))
    return table_df.filter(~col(partition_by).isin(partitions)).unionByName(staged_df)


def _staging_path(path: str) -> str:
    return f"{path}_{_STAGED}"
