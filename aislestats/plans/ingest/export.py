"""Ingest the raw JSON export, or build reports directly from its files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, get, lit, when
from pyspark.sql.types import LongType, StringType, StructType

from aislestats.functions.dates import shard_in_period
from aislestats.functions.events import session_id
from aislestats.operators.bounded import collect_distinct_values
from aislestats.periods import Period
from aislestats.plans.reports.channels import CHANNEL_WEEKS, channels_report
from aislestats.settings import RUN_DAY
from aislestats.sources import export
from aislestats.sources.schema import EVENT_SCHEMA, record
from aislestats.sources.tables import read_table, table_path
from aislestats.storage import files
from aislestats.storage.json_files import publish_array
from aislestats.storage.partitioned_table import PartitionedTable
from aislestats.storage.workspace import (
    materialize,
    resolve_output_folder,
    new_scratch_path,
)

_LINEAGE_SCHEMA = record(
    file_name=StringType(),
    line_no=LongType(),
    table_suffix=StringType(),
    load=StringType(),
)
_LOADED_EVENT_SCHEMA = StructType([*_LINEAGE_SCHEMA, *EVENT_SCHEMA])
_QUARANTINE_SCHEMA = StructType(
    [*_LINEAGE_SCHEMA, *record(line=StringType(), reason=StringType())]
)


def export_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the export into a typed, date-partitioned table and quarantine invalid lines.

    Returns one row per stored line, with its ``status`` and, for valid lines, the main event
    fields. The load is idempotent: reloading the same files adds no rows.
    """
    store = ExportStore(spark, resolve_output_folder(spark, output_dir))
    store.load(read_table(spark, data_dir, "export_lines"), files.unique_name("run"))
    loaded = store.events.read().select(
        *export.LINE_KEY,
        lit(export.STATUS_OK).alias("status"),
        "event_date",
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        session_id().alias("session_id"),
        coalesce(array_size("items.item_name"), lit(0)).alias("entries"),
        get("items.item_name", 0).alias("first_item_name"),
        "ecommerce.purchase_revenue",
    )
    quarantined = store.quarantine.read().select(
        *export.LINE_KEY, col("reason").alias("status")
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True)


def export_channels_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = RUN_DAY,
    period: Period | None = None,
    files_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the channel report from the export's JSON files without ingesting them first.

    ``files_dir`` contains one ``table_suffix=<shard>`` directory per shard; if omitted, the raw
    lines are first staged in that layout. ``period`` selects shards by suffix and defaults to the
    last two full weeks. Events are reported by event date, regardless of their shard.
    """
    period = period or Period.last_weeks(run_day, CHANNEL_WEEKS)
    if files_dir is None:
        files_dir = new_scratch_path(spark)
        lines = read_table(spark, data_dir, "export_lines").filter(
            shard_in_period(period, "table_suffix")
        )
        export.write_shard_files(lines, files_dir)
    events = export.read_shard_files(spark, files_dir, period).filter(
        col("status") == export.STATUS_OK
    )
    return publish_array(
        channels_report(events), resolve_output_folder(spark, output_dir), "channels"
    )


class ExportStore:
    """The ``events`` and ``quarantine`` tables, with file, line and load lineage for each row.

    Events use the input table layout, so reports can read directly from ``store_dir``.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.events = PartitionedTable(
            spark,
            table_path(store_dir, "web_events"),
            _LOADED_EVENT_SCHEMA,
            "event_date",
            then_by="load",
        )
        self.quarantine = PartitionedTable(
            spark,
            files.join(store_dir, "quarantine"),
            _QUARANTINE_SCHEMA,
            "table_suffix",
            then_by="load",
        )

    def load(self, lines: DataFrame, load_id: str) -> DataFrame:
        """Parse, write and return the lines not already stored under a different ``load_id``."""
        is_valid = col("status") == export.STATUS_OK
        parsed = export.parse_events(export.deduplicate_lines(lines)).withColumns(
            {"line": when(~is_valid, col("line")), "load": lit(load_id)}
        )
        new_records = self._not_stored(materialize(parsed), load_id)
        self.events.replace(new_records.filter(is_valid))
        self.quarantine.replace(
            new_records.filter(~is_valid).withColumnRenamed("status", "reason")
        )
        return new_records

    def _not_stored(self, parsed: DataFrame, load_id: str) -> DataFrame:
        """Exclude records stored by other loads, scanning only the relevant partitions."""
        if not (self.events.partitions() or self.quarantine.partitions()):
            return parsed
        is_valid = col("status") == export.STATUS_OK
        loaded = self.events.read(
            collect_distinct_values(parsed.filter(is_valid), "event_date")
        )
        quarantined = self.quarantine.read(
            collect_distinct_values(parsed.filter(~is_valid), "table_suffix")
        )
        stored_lineage = loaded.select(*_LINEAGE_SCHEMA.names).union(
            quarantined.select(*_LINEAGE_SCHEMA.names)
        )
        other_load_lineage = stored_lineage.filter(col("load") != load_id)
        return materialize(
            parsed.join(other_load_lineage, export.LINE_KEY, "left_anti")
        )
