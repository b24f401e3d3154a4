"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import pickle
import string
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    split,
    transform,
    translate,
    xxhash64,
)

ASCII_SPACE = " \t\n\x0b\x0c\r"


def null_to_empty(text: Column | str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace and drop empty tokens."""
    return array_remove(split(text, r"[\x20\x09-\x0D]"), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression used inside a lambda for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing columns with the same names."""
    temp_col = fields[0]
    return df.withColumn(temp_col, struct_col).withColumns(
        {f: col(temp_col)[f] for f in fields}
    )


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Hash the id and text to distinguish documents with duplicate or null ids."""
    return xxhash64(col(id_col).cast("bigint"), null_to_empty(text_col))


def join_document_results(
    docs_df: DataFrame, results_df: DataFrame, result_col: str
) -> DataFrame:
    """Left join ``result_col`` from ``results_df`` onto the documents. Unmatched rows get null.

    The join key is ``doc_id``. If ``results_df`` has a ``doc_key`` column, that must match too, and
    the ``doc_id`` comparison is null-safe.
    """
    condition = col("docs.doc_id") == col("found.doc_id")
    if "doc_key" in results_df.columns:
        doc_key_matches = document_key("docs.doc_id", "docs.text") == col(
            "found.doc_key"
        )
        condition = col("docs.doc_id").eqNullSafe(col("found.doc_id")) & doc_key_matches
    joined_df = (
        docs_df.drop(result_col)
        .alias("docs")
        .join(results_df.alias("found"), condition, "left")
    )
    return joined_df.select("docs.*", f"found.{result_col}")


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object along with its class. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
