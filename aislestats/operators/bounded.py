"""Transfer small datasets, such as settings and model parameters, between Spark and Python."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Enough for over two centuries of daily values or a decade of hourly values.
MAX_CALENDAR_VALUES = 100_000


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def collect_distinct_values(
    df: DataFrame, column: str, limit: int = MAX_CALENDAR_VALUES
) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, e.g. event dates."""
    values = df.select(column).distinct().dropna()
    return sorted(
        value for (value,) in collect_at_most(values, limit, f"values of {column}")
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
