"""Readers for the input tables.

Each table is stored at ``<data_dir>/<name>.parquet`` as a single Parquet file or a folder. Event
folders should be partitioned by ``event_date``. Reading with an explicit schema avoids a schema
inference job and keeps numeric-looking partition values as strings.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, xxhash64
from pyspark.sql.types import StringType, StructType

from aislestats.functions.dates import shard_in_period
from aislestats.functions.focus import FocusRule
from aislestats.operators.bounded import MAX_CALENDAR_VALUES, collect_at_most
from aislestats.periods import Period
from aislestats.sources.schema import (
    EVENT_SCHEMA,
    TABLE_SCHEMAS,
    record,
    find_schema_mismatches,
)
from aislestats.storage import files
from aislestats.storage.progress import ProgressCheckpoint
from aislestats.storage.staged_table import with_staged_changes

MAX_FOCUS_RULES = 10_000

# Events loaded from the raw export include their shard name. For other events it is null.
_SHARDED_EVENT_SCHEMA = StructType([*EVENT_SCHEMA, *record(table_suffix=StringType())])


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return files.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_events(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read events from closed daily shards, optionally filtered to ``period``.

    ``data_dir`` may also be the output folder of a load job. Intraday rows are excluded, and a
    partition that is being replaced is read from its staged data.
    """
    path = table_path(data_dir, "web_events")
    events = with_staged_changes(
        spark.read.schema(_SHARDED_EVENT_SCHEMA).parquet(path), path, "event_date"
    )
    if "revision" in events.columns:
        raise ValueError(
            f"{path} has several deliveries of a day; merge them into a new folder"
        )
    return _filter_closed_shards(
        events if period is None else events.filter(shard_in_period(period))
    )


def compute_shard_fingerprints(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> dict[str, int]:
    """Return a fingerprint per shard that changes when its files are added, removed or modified.

    Reads only ``event_date``, or only the Parquet footers if the table is partitioned by it.
    """
    events = read_table(spark, data_dir, "web_events")
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    fingerprints = (
        (events if period is None else events.filter(shard_in_period(period)))
        .select("event_date", xxhash64(*metadata_columns).alias("file"))
        .distinct()
        .groupBy("event_date")
        .agg(bit_xor("file"))
    )
    return dict(collect_at_most(fingerprints, MAX_CALENDAR_VALUES, "days"))


def get_latest_revisions(deliveries: DataFrame) -> dict[str, int]:
    """Return the latest ``revision`` per restated day, omitting days with only revision 0."""
    latest_revisions = (
        deliveries.filter("revision > 0").groupBy("event_date").agg(F.max("revision"))
    )
    return dict(collect_at_most(latest_revisions, MAX_CALENDAR_VALUES, "restated days"))


def filter_to_revisions(
    deliveries: DataFrame, revisions: Mapping[str, int]
) -> DataFrame:
    """Filter to each day's given revision, if above 0. Other days are pruned from the scan."""
    revision_keys = {
        day: f"{day}/{revision}" for day, revision in revisions.items() if revision > 0
    }
    candidates = deliveries.filter(col("event_date").isin(*revision_keys))
    return candidates.filter(
        concat_ws("/", "event_date", "revision").isin(*revision_keys.values())
    )


def read_focus_rules(spark: SparkSession, data_dir: str) -> list[FocusRule]:
    """Read the focus rules, sorted in evaluation order."""
    rows = collect_at_most(
        read_table(spark, data_dir, "focus_rules"), MAX_FOCUS_RULES, "rules"
    )
    return sorted(FocusRule(**row.asDict()) for row in rows)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a streaming file source.

    Tables whose partitions are overwritten in place are rejected, as those would be ingested twice.
    """
    path = table_path(data_dir, table)
    if not ProgressCheckpoint(spark, path).is_empty():
        raise ValueError(
            f"days of {path} are replaced in place, so it can't be read as a stream"
        )
    if not files.is_folder(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = files.join(data_dir, f"{{{table}}}.parquet")
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if table == "web_events":
        return _filter_closed_shards(reader.schema(_SHARDED_EVENT_SCHEMA).parquet(path))
    return reader.schema(TABLE_SCHEMAS[table]).parquet(path)


def validate_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise on type mismatches and on missing fields, which readers would fill with nulls."""
    df = spark.read.parquet(table_path(data_dir, table))
    # Partition values are untyped, so Spark would infer event_date as a number.
    if any(
        "/event_date=" in path for (path,) in df.select("_metadata.file_path").take(1)
    ):
        df = df.withColumn("event_date", col("event_date").cast("string"))
    mismatches = list(find_schema_mismatches(df.schema, TABLE_SCHEMAS[table]))
    if mismatches:
        raise ValueError(
            f"{table} departs from its declared schema: {'; '.join(mismatches)}"
        )


def get_covered_period(events: DataFrame) -> Period | None:
    """Return the date range covered by ``events``, or ``None`` if there are no events."""
    first, last = events.agg(F.min("event_date"), F.max("event_date")).first()
    return (
        None
        if first is None
        else Period(date.fromisoformat(first), date.fromisoformat(last))
    )


def _filter_closed_shards(events: DataFrame) -> DataFrame:
    closed = events.filter(
        "table_suffix IS NULL OR NOT startswith(table_suffix, 'intraday_')"
    )
    return closed.select(*EVENT_SCHEMA.names)
