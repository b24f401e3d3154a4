"""Exact modes (most frequent values). Unlike Spark's ``mode``, these count null as a value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when


def most_frequent(value_column: str, count_column: str = "hits") -> Column:
    """Aggregate pre-counted values to their mode. Ties go to the smallest value, nulls last."""
    return min_by(
        value_column,
        struct(-col(count_column), col(value_column).isNull(), value_column),
    )


def compute_attribute_modes(
    df: DataFrame, keys: Sequence[str], attributes: Mapping[str, str]
) -> DataFrame:
    """Return one row per group and ``attribute`` with its most frequent ``value``.

    ``attributes`` maps each attribute name to a string column. ``hits`` is the mode's frequency,
    ``entries`` the group's row count and ``variants`` its number of distinct values. Value
    combinations are counted first, so the input is shuffled once rather than once per attribute.
    """
    attribute_columns = [col(column).alias(name) for name, column in attributes.items()]
    return (
        df.groupBy(*keys, *attribute_columns)
        .agg(count("*").alias("hits"))
        .unpivot([*keys, "hits"], list(attributes), "attribute", "value")
        .groupBy(*keys, "attribute", "value")
        .agg(F.sum("hits").alias("hits"))
        .groupBy(*keys, "attribute")
        .agg(
            most_frequent("value").alias("value"),
            F.max("hits").alias("hits"),
            F.sum("hits").alias("entries"),
            count("*").alias("variants"),
        )
    )


def pivot_attribute_modes(
    df: DataFrame, keys: Sequence[str], attributes: Mapping[str, str]
) -> DataFrame:
    """Return one row per group, with a column for the most frequent value of each attribute."""
    columns = [
        F.max(when(col("attribute") == name, col("value"))).alias(name)
        for name in attributes
    ]
    return compute_attribute_modes(df, keys, attributes).groupBy(*keys).agg(*columns)
