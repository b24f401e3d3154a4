"""Read, parse and write the raw export: newline-delimited JSON, one folder per shard."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    inline_outer,
    lit,
    md5,
    schema_of_variant,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from aislestats.functions.dates import try_parse_shard_date
from aislestats.periods import Period, shard_name
from aislestats.sources.schema import EVENT_SCHEMA, record
from aislestats.storage import files

LINE_KEY = ["file_name", "line_no"]

STATUS_OK = "ok"
STATUS_BAD_JSON = "bad_json"
STATUS_BAD_DATE = "bad_date"
STATUS_NO_NAME = "no_name"

# Exported numbers may be quoted or unquoted, and integers may appear as 17.0 or 1.7e15.
_RAW_TYPE_OVERRIDES = {LongType(): StringType(), DoubleType(): StringType()}
_NUMERIC_TYPE_OVERRIDES = {LongType(): DecimalType(38, 0)}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by file name and line number, since a file may be redelivered."""
    return lines.dropDuplicates(LINE_KEY)


def with_json_object(lines: DataFrame, schema: DataType) -> DataFrame:
    """Parse each line into an ``object`` column, null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    line is wrapped in an array between two sentinel objects. Each sentinel contains the line's
    hash, so a line cannot close the array early or forge a matching one. The result goes through a
    generator so that predicate pushdown does not duplicate the parsing in each downstream filter.
    """
    envelope_schema = record(objects=ArrayType(schema), damage=StringType())
    sentinel = concat(lit('{"event_name":"'), "digest", lit('"}'))
    wrapped = concat(
        lit('{"objects":['), concat_ws(",", sentinel, "line", sentinel), lit("]}")
    )
    content = from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    parsed = lines.withColumn("digest", md5("line")).select(
        "*", inline_outer(array(content))
    )
    is_single_object = expr(
        "damage IS NULL AND size(objects) = 3 "
        "AND get(objects, 0).event_name = digest AND get(objects, 2).event_name = digest"
    )
    return parsed.select(
        *lines.columns, when(is_single_object, get("objects", 1)).alias("object")
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse each line into typed event columns and add a validation ``status``.

    The status is the first failed check (``bad_json``, ``bad_date``, ``no_name``), or ``ok`` if
    all pass. Fields that are not in the schema are ignored.
    """
    raw_types = {
        field.name: _replace_types(field.dataType, _RAW_TYPE_OVERRIDES)
        for field in EVENT_SCHEMA
    }
    parsed = with_json_object(
        lines, record(**{**raw_types, "event_date": VariantType()})
    )
    event = col("object")
    typed_columns = {
        field.name: _cast_numeric_fields(event[field.name], field.dataType)
        for field in EVENT_SCHEMA
    }
    typed_columns["event_date"] = _extract_json_string(event["event_date"])
    status = (
        when(event.isNull(), STATUS_BAD_JSON)
        .when(try_parse_shard_date(col("event_date")).isNull(), STATUS_BAD_DATE)
        .when(coalesce("event_name", lit("")) == "", STATUS_NO_NAME)
        .otherwise(STATUS_OK)
    )
    return parsed.withColumns(typed_columns).withColumn("status", status).drop("object")


def write_shard_files(lines: DataFrame, folder: str) -> None:
    """Deduplicate lines and write them to a new folder as JSON files, partitioned by shard."""
    shards = (
        deduplicate_lines(lines)
        .select("table_suffix", "line")
        .hint("rebalance", "table_suffix")
    )
    shards.write.partitionBy("table_suffix").text(folder)


def read_shard_files(spark: SparkSession, folder: str, period: Period) -> DataFrame:
    """Read and parse the shards in ``period`` without listing the files of other shards.

    Shards are selected by name, which excludes ``intraday_`` shards as they sort after all dates.
    """
    first, last = (
        f"table_suffix={shard_name(day)}" for day in (period.first, period.last)
    )
    shards = [name for name in files.list_names(spark, folder) if first <= name <= last]
    paths = [files.join(folder, shard) for shard in shards]
    return parse_events(spark.read.schema("line string").text(paths, lineSep="\n"))


def _replace_types(
    data_type: DataType, overrides: Mapping[DataType, DataType]
) -> DataType:
    """Recursively replace the leaf types of ``data_type`` according to ``overrides``."""
    if isinstance(data_type, StructType):
        return record(
            **{
                field.name: _replace_types(field.dataType, overrides)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_types(data_type.elementType, overrides))
    return overrides.get(data_type, data_type)


def _cast_numeric_fields(raw_value: Column, target_type: DataType) -> Column:
    return raw_value.try_cast(
        _replace_types(target_type, _NUMERIC_TYPE_OVERRIDES)
    ).try_cast(target_type)


def _extract_json_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
