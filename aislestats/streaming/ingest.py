"""Streaming ingestion of the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from aislestats.functions.events import PURCHASE, is_event
from aislestats.functions.money import to_decimal_amount, sum_and_round_to_cents
from aislestats.plans.ingest.export import ExportStore
from aislestats.sources.export import STATUS_OK
from aislestats.streaming.runner import CATCH_UP, Pace, StreamJob

_FILE_COUNTS_SCHEMA = (
    "table_suffix string, status string, file_name string, lines bigint, purchases bigint, "
    "revenue decimal(38,9)"
)


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    output_dir: str | None = None,
) -> DataFrame:
    """Load or quarantine incoming export lines and return running totals per shard and status.

    Redelivered lines are deduplicated against the stored tables, however late they arrive, so the
    streaming query itself is stateless.
    """
    job = StreamJob(spark, "export_stream", output_dir, pace)
    store = ExportStore(spark, job.folder)
    file_counts = job.log("file_counts", _FILE_COUNTS_SCHEMA, "table_suffix")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = store.load(batch_df, f"batch-{batch_id}")
        is_valid_purchase = (col("status") == STATUS_OK) & is_event(PURCHASE)
        counts = new_lines.groupBy("table_suffix", "status", "file_name").agg(
            count("*").alias("lines"),
            count_if(is_valid_purchase).alias("purchases"),
            F.sum(
                when(is_valid_purchase, to_decimal_amount("ecommerce.purchase_revenue"))
            ).alias("revenue"),
        )
        file_counts.add(counts, batch_id)

    job.run(job.source(data_dir, "export_lines"), process_batch)
    return (
        file_counts.read()
        .groupBy("table_suffix", "status")
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("file_name").alias("files"),
            F.sum("purchases").alias("purchases"),
            sum_and_round_to_cents("revenue").cast("double").alias("revenue"),
        )
    )
