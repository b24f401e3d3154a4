"""Working directories and materialized intermediate results on the cluster's shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from aislestats.storage import files

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="aislestats-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path on shared storage."""
    if output_dir is not None:
        return str(output_dir)
    return files.join(get_checkpoint_folder(spark), files.unique_name("output"))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, deleted when the scratch scope or application ends."""
    folder = _scope_folder.get() or _application_folder(get_checkpoint_folder(spark))
    return files.join(folder, files.unique_name("step"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch paths on exit, so long-running jobs do not accumulate them."""
    with files.temporary_folder(spark, get_checkpoint_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once by writing it to a scratch table and reading it back.

    Unlike a cache, the table survives executor loss. It also truncates the lineage and gives the
    optimizer the actual data size instead of an estimate.
    """
    return _read_back(df, new_scratch_path(df.sparkSession))


def materialize_scoped(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _read_back(compute(), path)


def overwrite_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Fully overwrite the Parquet table ``name`` in ``folder`` with ``df`` and read it back."""
    path = files.join(folder, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _application_folder(shared: str) -> str:
    return files.application_folder(SparkSession.active(), shared)
