"""Graph analysis of item-to-item transitions within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from aislestats.functions.events import VIEW_ITEM
from aislestats.operators.facts import build_named_item_facts, filter_not_null
from aislestats.operators.ordering import with_previous
from aislestats.operators.pagerank import page_rank
from aislestats.sources.tables import read_events
from aislestats.storage.workspace import materialize


def item_browse_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score items by PageRank over transitions between consecutive item views in a session."""
    views = filter_not_null(
        build_named_item_facts(read_events(spark, data_dir), VIEW_ITEM), "session_key"
    )
    order_columns = ["event_timestamp", "item_name"]
    lagged_views = with_previous(
        views.select("session_key", *order_columns).distinct(),
        ["session_key"],
        order_columns,
    )
    # A session's first view has a null source. Keep it so that its item still becomes a node.
    transitions = materialize(
        lagged_views.selectExpr("previous.item_name AS source", "item_name AS target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    nodes = transitions.selectExpr("target AS node")
    scores = page_rank(
        nodes, transitions.filter("source != target"), iterations, damping
    )
    return scores.withColumnRenamed("node", "item_name")
