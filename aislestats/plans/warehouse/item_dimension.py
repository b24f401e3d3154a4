"""The item dimension: each item's most frequent attributes and their change history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from aislestats.functions.dates import week_of
from aislestats.functions.text import is_valid_id, label
from aislestats.operators.facts import (
    item_facts,
    build_named_item_facts,
    with_focus_key,
)
from aislestats.operators.modes import compute_attribute_modes, most_frequent
from aislestats.periods import Period, get_week_start
from aislestats.sources.tables import (
    compute_shard_fingerprints,
    read_events,
    read_focus_rules,
)
from aislestats.storage import files
from aislestats.storage.staged_table import StagedTable
from aislestats.storage.workspace import resolve_output_folder

_ATTRIBUTES = {
    "id": "item_id",
    "category": "category",
    "subcategory": "subcategory",
    "brand": "brand",
    "focus": "focus_key",
}
_TRACKED_COLUMNS = ["item_name", "category", "subcategory"]
_VERSIONS_SCHEMA = (
    "item_id string, version int, item_name string, category string, subcategory string, "
    "valid_from date, valid_to date"
)
_NUM_BUCKETS = 4


def item_attribute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's modal id, category, subcategory, brand and focus, and their ambiguity."""
    entries = build_named_item_facts(read_events(spark, data_dir))
    facts = with_focus_key(entries, read_focus_rules(spark, data_dir))
    return compute_attribute_modes(facts, ["item_name"], _ATTRIBUTES)


def item_attribute_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``item_versions``, an SCD Type 2 table of name and category changes per item id.

    Each run reprocesses events from the earliest week in which a shard was added, removed or
    modified, and retains earlier versions. All versions of an id are stored in one ``bucket``
    partition, which is swapped only once its replacement is fully written.
    """
    path = files.join(resolve_output_folder(spark, output_dir), "item_versions")
    table = StagedTable(spark, path, f"{_VERSIONS_SCHEMA}, bucket string", "bucket")
    table.finish()
    with table.progress.changed_days(
        compute_shard_fingerprints(spark, data_dir)
    ) as changed_days:
        if changed_days:
            reprocess_from = get_week_start(date.fromisoformat(changed_days[0]))
            events = read_events(spark, data_dir, Period(reprocess_from, date.max))
            merged = merge_weekly_versions(
                table.read().filter(col("valid_from") < reprocess_from), events
            )
            merged = merged.withColumn(
                "bucket", pmod(xxhash64("item_id"), lit(_NUM_BUCKETS))
            )
            table.commit(table.spread(merged), map(str, range(_NUM_BUCKETS)), {})
    return table.read().drop("bucket")


def merge_weekly_versions(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Merge later weeks of ``events`` into ``versions``, closing and adding versions as needed."""
    existing_states = versions.select(
        "item_id", "valid_from", struct(*_TRACKED_COLUMNS).alias("state")
    )
    return _collapse_states_to_versions(
        existing_states.unionByName(_compute_weekly_states(events))
    )


def _compute_weekly_states(events: DataFrame) -> DataFrame:
    """Return each id's most frequent ``state`` per week, so labelling noise creates no versions."""
    return (
        item_facts(events)
        .filter(is_valid_id("item_id"))
        .withColumn("item_name", label("sent_name"))
        .groupBy("item_id", week_of("day").alias("valid_from"), *_TRACKED_COLUMNS)
        .agg(count("*").alias("hits"))
        .withColumn("state", struct(*_TRACKED_COLUMNS))
        .groupBy("item_id", "valid_from")
        .agg(most_frequent("state").alias("state"))
    )


def _collapse_states_to_versions(states: DataFrame) -> DataFrame:
    """Collapse consecutive equal states into versions. Expects at most one per id and week."""
    item_window = Window.partitionBy("item_id").orderBy("valid_from")
    states_with_previous = states.withColumn("before", lag("state").over(item_window))
    return states_with_previous.filter("NOT state <=> before").select(
        "item_id",
        row_number().over(item_window).alias("version"),
        "state.*",
        "valid_from",
        date_sub(lead("valid_from").over(item_window), 1).alias("valid_to"),
    )
