"""Streaming session metrics with a one-hour window: view conversions and abandoned carts.

Both jobs store only the required columns, partitioned by ``session_shard``, and recompute only the
sessions affected by a micro-batch. A session id is usually its start time in epoch seconds, so the
shard is that day and a batch reads only the latest few shards. Other sessions are hash-partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    explode_outer,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from aislestats.functions.dates import HOUR_US
from aislestats.functions.events import (
    ADD_TO_CART,
    BEGIN_CHECKOUT,
    PURCHASE,
    VIEW_ITEM,
    is_event,
    when_event,
)
from aislestats.functions.text import trim_to_null
from aislestats.operators.bounded import collect_distinct_values
from aislestats.operators.facts import (
    SESSION_KEYS,
    build_event_facts,
    build_named_item_facts,
    filter_not_null,
)
from aislestats.operators.ordering import RunningAggregate, with_running_aggregates
from aislestats.operators.sieve import Sieve
from aislestats.operators.skew import salted_join
from aislestats.storage.progress import ProgressCheckpoint
from aislestats.storage.workspace import materialize
from aislestats.streaming.runner import CATCH_UP, Pace, StreamJob

CONVERSION_WINDOW_US = HOUR_US
NUM_HASH_SHARDS = 64

# Epoch days for the years 2000 and 2100. A session id outside this range is not a timestamp.
_VALID_EPOCH_DAY_RANGE = (10_957, 47_482)

_SHARD_COLUMN = "session_shard"
_SESSION_KEY_SCHEMA = (
    f"{_SHARD_COLUMN} string, user_pseudo_id string, session_id bigint"
)
_SIGNALS_SCHEMA = f"{_SESSION_KEY_SCHEMA}, event_name string, event_timestamp bigint, item_name string"
_SIGNAL_COLUMNS = [*SESSION_KEYS, "event_name", "event_timestamp", "item_name"]
_TIMELINE_KEY = [*SESSION_KEYS, "item_name"]
_CONVERTED_VIEWS_SCHEMA = (
    f"{_SESSION_KEY_SCHEMA}, item_name string, viewed_us bigint, purchased_us bigint"
)
_CARTS_SCHEMA = f"{_SESSION_KEY_SCHEMA}, last_cart_us bigint, items bigint, reached_checkout boolean"


def stream_view_conversions(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of views whose item was purchased in the same session within an hour.

    Each view takes the next purchase on its timeline, avoiding a many-to-many join with purchases.
    """
    job = StreamJob(spark, "view_conversions_stream", output_dir, pace)
    signal_log = job.log("signals", _SIGNALS_SCHEMA, _SHARD_COLUMN)
    conversions_table = job.keyed_table(
        "matches", _CONVERTED_VIEWS_SCHEMA, _SHARD_COLUMN, [*_TIMELINE_KEY, "viewed_us"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_signals = materialize(_with_shard(batch_df.distinct()))
        stored_signals = signal_log.read(signal_log.add(new_signals, batch_id))
        affected_signals = materialize(
            Sieve(new_signals, _TIMELINE_KEY).passing(stored_signals)
        )
        conversions_table.upsert(
            _with_shard(_find_converted_views(affected_signals)), batch_id
        )

    item_facts = build_named_item_facts(
        job.source(data_dir, "intraday_events"), VIEW_ITEM, PURCHASE
    )
    job.run(
        filter_not_null(item_facts, *SESSION_KEYS).select(*_SIGNAL_COLUMNS),
        process_batch,
    )
    return conversions_table.read().drop(_SHARD_COLUMN)


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of sessions with no purchase within an hour of their last add-to-cart.

    The clock is the maximum event time seen. A cart is abandoned once its window expires, even if
    the session has no further events, and is removed if a late purchase arrives. Each batch therefore
    also checks for expired carts in the ``waiting`` shards, which still had an open window.
    """
    job = StreamJob(spark, "abandoned_carts_stream", output_dir, pace)
    signal_log = job.log("signals", _SIGNALS_SCHEMA, _SHARD_COLUMN)
    abandoned_table = job.keyed_table(
        "abandoned", _CARTS_SCHEMA, _SHARD_COLUMN, SESSION_KEYS
    )
    checkpoint = ProgressCheckpoint(spark, job.folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (max_event_us,) = batch_df.agg(F.max("event_timestamp")).first()
        if max_event_us is None:
            return
        funnel_events = filter_not_null(batch_df, *SESSION_KEYS).filter(
            is_event(ADD_TO_CART, BEGIN_CHECKOUT, PURCHASE)
        )
        new_signals = materialize(_with_shard(funnel_events.distinct()))
        stored_signals = signal_log.read(
            signal_log.add(new_signals, batch_id) + checkpoint.get("waiting", [])
        )
        previous_clock_us = checkpoint.get("clock_us", max_event_us)
        clock_us = max(max_event_us, previous_clock_us)

        cart_events = stored_signals.filter(is_event(ADD_TO_CART))
        window_end_us = col("event_timestamp") + CONVERSION_WINDOW_US
        expired = cart_events.filter(window_end_us.between(previous_clock_us, clock_us))
        session_filter = Sieve(
            new_signals.select(*SESSION_KEYS).union(expired.select(*SESSION_KEYS)),
            SESSION_KEYS,
        )
        carts = _compute_cart_outcomes(
            materialize(session_filter.passing(stored_signals))
        )
        is_open = col("last_cart_us") + CONVERSION_WINDOW_US >= clock_us
        abandoned_table.upsert(
            carts.withColumn("removed", col("bought") | is_open), batch_id
        )

        pending_shards = collect_distinct_values(
            cart_events.filter(window_end_us >= clock_us), _SHARD_COLUMN
        )
        checkpoint.record({"clock_us": clock_us, "waiting": pending_shards})

    events = build_event_facts(job.source(data_dir, "intraday_events"))
    cart_item_name = explode_outer(when_event(ADD_TO_CART, "items.item_name"))
    events = events.withColumn("name", cart_item_name).withColumn(
        "item_name", trim_to_null("name")
    )
    job.run(events.select(*_SIGNAL_COLUMNS), process_batch)
    return abandoned_table.read().drop(_SHARD_COLUMN)


def _with_shard(df: DataFrame) -> DataFrame:
    epoch_day = expr("session_id DIV 86400")
    hash_shard = pmod(xxhash64(*SESSION_KEYS), lit(NUM_HASH_SHARDS))
    shard = when(epoch_day.between(*_VALID_EPOCH_DAY_RANGE), epoch_day).otherwise(
        hash_shard
    )
    return df.withColumn(_SHARD_COLUMN, shard.cast("string"))


def _find_converted_views(signals: DataFrame) -> DataFrame:
    """Return converted views with their next purchase. Only purchased items get a timeline."""
    purchased_keys = (
        signals.filter(is_event(PURCHASE)).select(*_TIMELINE_KEY).distinct()
    )
    timeline = salted_join(signals, purchased_keys, _TIMELINE_KEY, "left_semi").select(
        *_TIMELINE_KEY,
        col("event_timestamp").alias("viewed_us"),
        when_event(PURCHASE, "event_timestamp").alias("bought_us"),
    )
    # Nulls sort first, so a view precedes a purchase with the same timestamp.
    timeline = with_running_aggregates(
        timeline.distinct(),
        _TIMELINE_KEY,
        ["viewed_us", "bought_us"],
        purchased_us=RunningAggregate("min", "bought_us", reverse=True),
    )
    return timeline.filter(
        f"bought_us IS NULL AND purchased_us - viewed_us <= {CONVERSION_WINDOW_US}"
    )


def _compute_cart_outcomes(signals: DataFrame) -> DataFrame:
    """Return one row per session with a cart, with its outcome an hour after the last add-to-cart."""
    carts = (
        signals.filter(is_event(ADD_TO_CART))
        .groupBy(*SESSION_KEYS)
        .agg(
            F.max("event_timestamp").alias("last_cart_us"),
            count_distinct("item_name").alias("items"),
        )
    )

    def has_event_in_window(event_name: str) -> Column:
        elapsed_us = col("event_timestamp") - col("last_cart_us")
        return bool_or(
            is_event(event_name) & elapsed_us.between(0, CONVERSION_WINDOW_US)
        )

    return (
        salted_join(signals, carts, SESSION_KEYS)
        .groupBy(_SHARD_COLUMN, *carts.columns)
        .agg(
            has_event_in_window(BEGIN_CHECKOUT).alias("reached_checkout"),
            has_event_in_window(PURCHASE).alias("bought"),
        )
    )
