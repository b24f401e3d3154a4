"""Streaming sessionization into visits, which late events can extend or merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit

from aislestats.functions.dates import utc_day
from aislestats.functions.events import VIEW_ITEM, is_event
from aislestats.functions.money import round_to_cents, total
from aislestats.operators import visits
from aislestats.operators.facts import build_event_facts
from aislestats.operators.sieve import Sieve
from aislestats.storage.workspace import materialize
from aislestats.streaming.runner import CATCH_UP, Pace, StreamJob

_SUM_COLUMNS = ["events", "item_views", "revenue"]
_SPAN_COLUMNS = ["user_pseudo_id", "started_us", "ended_us", *_SUM_COLUMNS]
_VISITS_SCHEMA = (
    "user_pseudo_id string, started_us bigint, ended_us bigint, events bigint, item_views bigint, "
    "revenue decimal(38,9), end_day string"
)


def stream_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of visits with a 30-minute inactivity timeout, including open visits.

    Spark's session windows need a watermark or a full rewrite in each batch. Here the visits table
    is the state: each batch is merged with the same users' stored visits within the timeout. The
    table is partitioned by end day, so visits that ended earlier are pruned from the read.
    """
    job = StreamJob(spark, "visits_stream", output_dir, pace)
    table = job.keyed_table(
        "visits", _VISITS_SCHEMA, "end_day", ["user_pseudo_id", "started_us"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_slots = materialize(_aggregate_spans(batch_df, visits.SLOT_KEYS))
        (first_day,) = new_slots.agg(
            utc_day(F.min("started_us") - visits.IDLE_TIMEOUT_US)
        ).first()
        if first_day is not None:
            stored_visits = table.read(
                day for day in table.partitions() if day >= first_day
            )
            table.upsert(_compute_visit_changes(stored_visits, new_slots), batch_id)

    events = visits.build_event_spans(
        build_event_facts(job.source(data_dir, "intraday_events"))
    )
    events = events.withColumns(
        {"events": lit(1), "item_views": is_event(VIEW_ITEM).cast("int")}
    )
    job.run(events.select(*_SPAN_COLUMNS, "slot_us"), process_batch)
    return (
        table.read()
        .withColumn("revenue", round_to_cents("revenue").cast("double"))
        .select(*_SPAN_COLUMNS)
    )


def _compute_visit_changes(stored_visits: DataFrame, new_slots: DataFrame) -> DataFrame:
    """Return visits containing a new slot, plus the stored visits they replace, flagged ``removed``."""
    visit_keys = ["user_pseudo_id", "visit_no"]
    merge_bounds = new_slots.groupBy("user_pseudo_id").agg(
        (F.min("started_us") - visits.IDLE_TIMEOUT_US).alias("from_us"),
        (F.max("ended_us") + visits.IDLE_TIMEOUT_US).alias("to_us"),
    )
    candidate_visits = (
        Sieve(new_slots, ["user_pseudo_id"])
        .passing(stored_visits)
        .join(merge_bounds, "user_pseudo_id")
        .filter("ended_us >= from_us AND started_us <= to_us")
        .selectExpr(*_SPAN_COLUMNS, "true AS removed")
    )
    spans = (
        visits.with_visit_no(
            candidate_visits.union(
                new_slots.selectExpr(*_SPAN_COLUMNS, "false AS removed")
            )
        )
        .withColumn(
            "is_unchanged", bool_and("removed").over(Window.partitionBy(*visit_keys))
        )
        .filter("NOT is_unchanged")
    )
    merged_visits = _aggregate_spans(spans, visit_keys).selectExpr(
        *_SPAN_COLUMNS, "false AS removed"
    )
    replaced_visits = spans.filter("removed").select(*_SPAN_COLUMNS, "removed")
    return merged_visits.union(replaced_visits).withColumn(
        "end_day", utc_day(col("ended_us"))
    )


def _aggregate_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    return visits.aggregate_spans(
        spans, keys, *[total(column).alias(column) for column in _SUM_COLUMNS]
    )
