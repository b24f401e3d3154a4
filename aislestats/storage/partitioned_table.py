"""Plain Parquet tables that are updated incrementally by overwriting partitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from aislestats.operators.bounded import collect_distinct_values, create_small_dataframe
from aislestats.storage import files
from aislestats.storage.workspace import materialize

# The folder name Spark uses for an empty-string partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A table partitioned by a non-null, low-cardinality string column, such as a day or month.

    ``then_by`` adds a subpartition column, such as a load ID or revision. Writing a new value
    appends a subpartition, and repeating the write is idempotent.

    Writes use dynamic partition overwrite, which stages each folder and then moves it into place.
    A crash during the move can lose the partition being replaced, so jobs must only write data
    that they can recompute without that partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str,
        then_by: str | None = None,
    ) -> None:
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._column = partition_by
        self._levels = [partition_by, then_by] if then_by else [partition_by]

    def partitions(self) -> list[str]:
        """Return the sorted partition values."""
        return sorted(self._folders())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        if partitions is None:
            return self._read(
                [self.path] if files.exists(self._spark, self.path) else []
            )
        folders = self._folders()
        return self._read(
            [folders[value] for value in folders.keys() & set(partitions)]
        )

    def read_parts(self, subpartitions: Mapping[str, Iterable]) -> DataFrame:
        """Read subpartitions, given as a mapping of partition value to ``then_by`` values."""
        folders, column = self._folders(), self._levels[1]
        return self._read(
            [
                files.join(folders[name], f"{column}={value}")
                for name in subpartitions
                for value in subpartitions[name]
            ]
        )

    def replace(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite the partitions in ``df`` and truncate any of ``partitions`` absent from it."""
        requested = set(partitions)
        if requested and not requested.isdisjoint(self.partitions()):
            df = materialize(df)
        self.write(self.spread(self._typed(df)), requested)

    def write(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Like ``replace``, but without a shuffle. May evaluate ``df`` twice if given ``partitions``."""
        df, requested = self._typed(df), set(partitions)
        existing_folders = self._folders() if requested else {}
        to_truncate = requested & existing_folders.keys()
        if to_truncate:
            to_truncate -= set(collect_distinct_values(df, self._column))

        writer = df.write.partitionBy(*self._levels)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        for value in to_truncate:
            self._read([]).drop(*self._levels).write.mode("overwrite").parquet(
                existing_folders[value]
            )

    def spread(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file each and large ones span several tasks."""
        return df.hint("rebalance", self._column)

    def _typed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        typed_columns = [col(field.name).cast(field.dataType) for field in self._schema]
        return df.select(*typed_columns, *extra_columns)

    def _folders(self) -> dict[str, str]:
        """Map each partition value to its folder."""
        folders = {}
        for name in files.list_names(self._spark, self.path):
            column, _, value = name.partition("=")
            if column == self._column:
                value = "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
                folders[value] = files.join(self.path, name)
        return folders

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self.path)
        return (
            reader.parquet(*paths)
            .fillna({self._column: ""})
            .select(*self._schema.names)
        )


class SummaryTable(PartitionedTable):
    """An aggregate table whose partitions stay small regardless of event volume."""

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition across all cores; rebalancing by size would write every file in one task."""
        return df.repartition(self._spark.sparkContext.defaultParallelism, self._column)
