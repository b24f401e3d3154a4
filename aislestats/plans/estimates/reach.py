"""Approximate distinct session and visitor counts from mergeable sketches.

Sketch size is bounded, and each task shuffles one sketch per group instead of every distinct id.
Counts for low-cardinality groups are nearly exact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from aislestats.functions.dates import shard_in_any_period, month_of, week_of
from aislestats.functions.events import VIEW_ITEM
from aislestats.operators.facts import item_facts, filter_not_null
from aislestats.operators.ordering import with_position
from aislestats.operators.period_ranges import PERIOD_KEYS, join_to_periods
from aislestats.periods import Period
from aislestats.plans.dashboard.requests import read_valid_requests
from aislestats.sources.tables import compute_shard_fingerprints, read_events
from aislestats.storage import files
from aislestats.storage.partitioned_table import SummaryTable
from aislestats.storage.progress import ProgressCheckpoint
from aislestats.storage.workspace import materialize, resolve_output_folder

# Log2 of the sketch size. The standard error is about 1.1% at 13 and 0.8% at 14.
WEEKLY_PRECISION = 13
PERIOD_PRECISION = 14
OVERLAP_PRECISION = 14

_DAILY_REACH_SCHEMA = "day date, category string, entries bigint, sessions binary, visitors binary, month string"


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate viewing sessions, visitors and items per week and sub-category with HyperLogLog."""
    columns_by_metric = {
        "sessions": "session_key",
        "visitors": "user_pseudo_id",
        "items": "sent_name",
    }
    estimates = [
        hll_sketch_estimate(
            hll_sketch_agg(_hash_for_sketch(column), WEEKLY_PRECISION)
        ).alias(metric)
        for metric, column in columns_by_metric.items()
    ]
    views = item_facts(read_events(spark, data_dir), VIEW_ITEM)
    grouped_views = views.groupBy(week_of("day").alias("week"), "subcategory")
    return grouped_views.agg(count("*").alias("entries"), *estimates)


def approx_period_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    refresh: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct sessions and visitors per category for each valid dashboard request.

    Session and visitor sketches are stored by day and category in ``daily_reach``, and requests are
    served from that table alone. Later runs are incremental: they recompute only the months with
    added, deleted or modified shards, or all months if ``refresh`` is set.
    """
    path = files.join(resolve_output_folder(spark, output_dir), "daily_reach")
    table = SummaryTable(spark, path, _DAILY_REACH_SCHEMA, "month")
    fingerprints = compute_shard_fingerprints(spark, data_dir)
    with ProgressCheckpoint(spark, path).changed_days(fingerprints) as changed_days:
        days = [
            date.fromisoformat(day)
            for day in [*changed_days, *(fingerprints if refresh else ())]
        ]
        if months := {Period.month_of(day) for day in days}:
            events = read_events(spark, data_dir).filter(shard_in_any_period(months))
            partitions = [str(month.first)[:7] for month in months]
            table.replace(
                build_daily_reach_sketches(events).withColumn("month", month_of("day")),
                partitions,
            )
    return estimate_request_reach(table.read(), read_valid_requests(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of viewing visitors for each pair of categories.

    Each category's audience is aggregated into one theta sketch. Only the sketches are joined, one
    pair per output row, so the join cost is independent of the number of visitors.
    """
    views = filter_not_null(
        item_facts(read_events(spark, data_dir), VIEW_ITEM), "user_pseudo_id"
    )
    audience_sketch = theta_sketch_agg(
        _hash_for_sketch("user_pseudo_id"), OVERLAP_PRECISION
    ).alias("audience")
    audiences = views.groupBy("category").agg(audience_sketch)
    audiences = materialize(with_position(audiences, [], ["category"]))

    left_sketches = audiences.selectExpr(
        "position", "category AS category_a", "audience AS a"
    )
    right_sketches = audiences.selectExpr(
        "position AS later", "category AS category_b", "audience AS b"
    )
    pairs = right_sketches.filter("later > 1").selectExpr(
        "later", "explode(sequence(1, later - 1)) position"
    )
    # Repartition explicitly: the index pairs are tiny, but their sketch operations are expensive.
    pairs = pairs.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *pairs.columns
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", OVERLAP_PRECISION))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        pairs.join(left_sketches, "position")
        .join(right_sketches, "later")
        .select(
            "category_a",
            "category_b",
            union_size.alias("visitors_either"),
            intersection_size.alias("both"),
        )
        .withColumn("visitors_both", least("both", "visitors_either"))
        .drop("both")
    )


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Count view ``entries`` and build ``sessions``/``visitors`` sketches by day and category."""
    views = item_facts(events, VIEW_ITEM)
    return views.groupBy("day", "category").agg(
        count("*").alias("entries"),
        hll_sketch_agg(_hash_for_sketch("session_key"), PERIOD_PRECISION).alias(
            "sessions"
        ),
        hll_sketch_agg(_hash_for_sketch("user_pseudo_id"), PERIOD_PRECISION).alias(
            "visitors"
        ),
    )


def estimate_request_reach(sketches: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate reach for resolved requests, merging daily sketches once per distinct period."""
    period_sketches = join_to_periods(
        sketches, requests.select(*PERIOD_KEYS).distinct()
    )
    reach = period_sketches.groupBy(*PERIOD_KEYS, "category").agg(
        F.sum("entries").alias("entries"),
        hll_sketch_estimate(hll_union_agg("sessions")).alias("sessions"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("visitors"),
    )
    return (
        requests.select("request_id", *PERIOD_KEYS)
        .join(reach, PERIOD_KEYS)
        .drop(*PERIOD_KEYS)
    )


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null strings, because the sketches would otherwise ignore empty strings."""
    return when(col(column).isNotNull(), xxhash64(column))
