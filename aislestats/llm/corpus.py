"""Corpus table reader and the holdout split used for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from aislestats.sources.tables import table_path

FOLDS = 4
HELD_OUT_FOLD = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the full ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 25% held out from training. Null IDs are not held out."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
