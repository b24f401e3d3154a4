"""Detect schema drift between the raw export and the loader's expected schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    from_json,
    map_filter,
    map_keys,
    transform,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from aislestats.sources.export import deduplicate_lines, with_json_object
from aislestats.sources.schema import ECOMMERCE_SCHEMA, EVENT_SCHEMA, ITEM_SCHEMA
from aislestats.sources.tables import read_table

_EXPECTED_SCHEMAS = {
    "event": EVENT_SCHEMA,
    "ecommerce": ECOMMERCE_SCHEMA,
    "items": ITEM_SCHEMA,
}

# Parse only an object's top level: nested values remain JSON strings, and JSON null becomes NULL.
_JSON_OBJECT_TYPE = MapType(StringType(), StringType())


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event, ecommerce and item key: frequency, shard range and whether it's declared.

    ``lines`` counts the lines containing the key and ``null_lines`` those where its value is null.
    Lines with the same keys are pre-aggregated to avoid exploding to one row per line and key.
    """
    lines = deduplicate_lines(read_table(spark, data_dir, "export_lines"))
    events = with_json_object(lines, _JSON_OBJECT_TYPE).filter("object IS NOT NULL")
    event = col("object")
    objects_by_section = {
        "event": array(event),
        "ecommerce": array(from_json(event["ecommerce"], _JSON_OBJECT_TYPE)),
        "items": from_json(event["items"], ArrayType(_JSON_OBJECT_TYPE)),
    }
    objects = array_compact("objects")
    null_fields = transform(
        objects, lambda obj: map_filter(obj, lambda _, value: value.isNull())
    )
    key_set_counts = (
        events.withColumns(objects_by_section)
        .unpivot("table_suffix", list(objects_by_section), "place", "objects")
        .groupBy(
            "table_suffix",
            "place",
            _keys(objects).alias("keys"),
            _keys(null_fields).alias("nulls"),
        )
        .count()
    )
    declared_fields = [
        f"{section}.{name}"
        for section, schema in _EXPECTED_SCHEMAS.items()
        for name in schema.names
    ]
    return (
        key_set_counts.withColumn("field", explode("keys"))
        .groupBy("place", "field")
        .agg(
            F.sum("count").alias("lines"),
            expr("sum(if(array_contains(nulls, field), count, 0)) AS null_lines"),
            F.min("table_suffix").alias("first_suffix"),
            F.max("table_suffix").alias("last_suffix"),
        )
        .withColumn("declared", concat_ws(".", "place", "field").isin(declared_fields))
    )


def _keys(objects: Column) -> Column:
    """Return the distinct keys across an array of maps."""
    return array_distinct(flatten(transform(objects, map_keys)))
