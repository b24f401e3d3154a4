"""Streaming deduplication of intraday purchases by transaction ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from aislestats.functions.events import PURCHASE
from aislestats.functions.text import is_valid_id
from aislestats.operators.facts import build_event_facts
from aislestats.operators.sieve import Sieve
from aislestats.storage.workspace import materialize
from aislestats.streaming.runner import CATCH_UP, Pace, StreamJob

_PURCHASES_SCHEMA = (
    "transaction_id string, event_date string, event_timestamp bigint, user_pseudo_id string, "
    "revenue double, sends bigint"
)
_PURCHASE_EVENT_COLUMNS = ["event_date", "event_timestamp", "user_pseudo_id", "revenue"]


def stream_unique_purchases(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the earliest purchase event per transaction, with the event count in ``sends``.

    ``dropDuplicates`` would keep the first event to arrive. A running minimum keeps the earliest
    by event time instead, breaking ties by highest revenue. The output table is the only state.
    Duplicates can arrive at any time, so each micro-batch scans the full table for its transaction
    IDs, but rewrites only the affected date partitions.
    """
    job = StreamJob(spark, "unique_purchases_stream", output_dir, pace)
    table = job.keyed_table(
        "purchases", _PURCHASES_SCHEMA, "event_date", ["transaction_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(_deduplicate_purchases(batch_df))
        existing = Sieve(incoming, ["transaction_id"]).passing(table.read())
        existing = materialize(existing.join(incoming, "transaction_id", "left_semi"))
        merged = _deduplicate_purchases(existing.unionByName(incoming)).withColumn(
            "removed", lit(False)
        )
        table.upsert(
            merged.unionByName(existing.withColumn("removed", lit(True))), batch_id
        )

    purchases = (
        build_event_facts(job.source(data_dir, "intraday_events"), PURCHASE)
        .filter(is_valid_id("transaction_id"))
        .withColumn("revenue", coalesce("ecommerce.purchase_revenue", lit(0.0)))
    )
    job.run(
        purchases.select(
            "transaction_id", *_PURCHASE_EVENT_COLUMNS, lit(1).alias("sends")
        ),
        process_batch,
    )
    return table.read()


def _deduplicate_purchases(purchases: DataFrame) -> DataFrame:
    sort_key = struct(
        "event_timestamp",
        (0.0 - col("revenue")).alias("less_revenue"),
        "event_date",
        isnull("user_pseudo_id").alias("is_anonymous"),
        "user_pseudo_id",
        "revenue",
    )
    return (
        purchases.groupBy("transaction_id")
        .agg(F.min(sort_key).alias("kept"), F.sum("sends").alias("sends"))
        .select(
            "transaction_id",
            *[f"kept.{column}" for column in _PURCHASE_EVENT_COLUMNS],
            "sends",
        )
    )
