"""Recommend the items that a visitor is likely to view next.

The model is item-based nearest neighbours (Deshpande and Karypis, 2004). Two items are similar if
visitors first viewed them within a few steps of each other, so the number of item pairs per
visitor grows linearly rather than quadratically with the items they viewed.

Within the job, items are keyed by popularity rank (``place``). The rank is much more compact than
a name, is a sensible tie-breaker, and turns selecting the most popular items into a range filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from aislestats.functions.events import VIEW_ITEM
from aislestats.functions.money import total
from aislestats.operators.facts import build_named_item_facts, filter_not_null
from aislestats.operators.ordering import (
    RunningAggregate,
    with_position,
    with_running_aggregates,
)
from aislestats.operators.ranking import top_per_group
from aislestats.operators.skew import rows_per_task, salted_join
from aislestats.plans.models.quality import report_model_metrics
from aislestats.sources.tables import read_events
from aislestats.storage.json_files import publish_object
from aislestats.storage.workspace import (
    materialize,
    resolve_output_folder,
    overwrite_table,
)

# Hyperparameters: the maximum step distance between paired views, and the k of nearest neighbours.
MAX_STEP_DISTANCE = 3
MAX_NEIGHBOURS = 20

# Added to an item's visitor count in the score denominator, to damp items with few visitors.
SHRINKAGE = 10

# Scores are fixed-point integers at this scale, so that their sums don't depend on row order.
SCORE_SCALE = 1_000_000

# These two only affect how rows are distributed across tasks, never the recommendations.
_BROADCAST_NAMES = 100_000
_CANDIDATES_PER_TASK = 1_000_000

_VISITOR_COLUMN = "user_pseudo_id"
_SEQUENCE_LENGTH_EXPR = "(step + from_end - 1)"


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    listed: int = 10,
    near_steps: int = MAX_STEP_DISTANCE,
    neighbours: int = MAX_NEIGHBOURS,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend unseen items to each visitor who viewed at least two distinct items.

    Each such visitor's latest item is held out for evaluation. Items that the model does not score
    follow in popularity order, so a list is short only if the visitor has seen nearly everything.
    The model is persisted along with its hit rate and that of a popularity baseline.

    The model pairs views up to ``near_steps`` apart and keeps the top ``neighbours`` per item. Both
    are written to ``item_neighbours_shape.json``, with the fraction of co-occurrence weight that
    each prunes.
    """
    folder = resolve_output_folder(spark, output_dir)
    sequences = materialize(_build_view_sequences(read_events(spark, data_dir)))
    items = overwrite_table(
        _rank_by_popularity(sequences.filter("NOT is_hidden")),
        folder,
        "item_popularity",
    )
    name_lookup = items.select("item_name", "place")
    sequences = materialize(
        _skew_join_names(sequences, name_lookup, "item_name", "left")
        .withColumn("hidden_item", when(col("is_hidden"), col("item_name")))
        .drop("item_name")
    )
    item_pairs = _links(sequences.filter("NOT is_hidden"), near_steps)
    model = overwrite_table(
        _find_nearest_neighbours(item_pairs, items, neighbours),
        folder,
        "item_neighbours",
    )
    metadata = {
        "near_steps": near_steps,
        "neighbours": neighbours,
        **_measure_pruned_weight(sequences, item_pairs, model),
    }
    publish_object(spark, metadata, folder, "item_neighbours_shape")

    eval_sequences = sequences.filter("is_tested")
    recommendations = materialize(
        _build_recommendation_lists(eval_sequences, model, neighbours, listed)
    )
    report_model_metrics(
        spark,
        folder,
        "item_recommendations",
        _quality(eval_sequences, recommendations, listed),
    )
    return _skew_join_names(recommendations, name_lookup, "place").select(
        _VISITOR_COLUMN, "rank", "item_name", "hidden_item"
    )


def _build_view_sequences(events: DataFrame) -> DataFrame:
    """Return each visitor's distinct items, numbered by ``step`` in order of first view."""
    first_views = (
        build_named_item_facts(filter_not_null(events, _VISITOR_COLUMN), VIEW_ITEM)
        .groupBy(_VISITOR_COLUMN, "item_name")
        .agg(F.min("event_timestamp").alias("first_us"), lit(1).alias("one"))
    )
    numbered = with_running_aggregates(
        first_views,
        [_VISITOR_COLUMN],
        ["first_us", "item_name"],
        step=RunningAggregate("sum", "one"),
        from_end=RunningAggregate("sum", "one", reverse=True),
    )
    return numbered.selectExpr(
        _VISITOR_COLUMN,
        "item_name",
        "step",
        "from_end",
        "step > 1 OR from_end > 1 AS is_tested",
        "step > 1 AND from_end = 1 AS is_hidden",
    )


def _rank_by_popularity(training_views: DataFrame) -> DataFrame:
    """Rank items by visitor count descending, then by name, as a 1-based ``place``."""
    visitor_counts = training_views.groupBy("item_name").agg(
        count("*").alias("visitors")
    )
    visitor_counts = visitor_counts.withColumn("descending", -col("visitors"))
    ranked = with_position(visitor_counts, [], ["descending", "item_name"])
    return ranked.selectExpr("item_name", "visitors", "position AS place")


def _skew_join_names(
    df: DataFrame, name_lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to ``name_lookup``, broadcasting top items to avoid shuffling hot keys."""
    popular_names = broadcast(name_lookup.filter(col("place") <= _BROADCAST_NAMES))
    long_tail = salted_join(
        df.join(popular_names, key, "left_anti"), name_lookup, [key], how
    )
    return df.join(popular_names, key).unionByName(long_tail)


def _links(training_views: DataFrame, near_steps: int) -> DataFrame:
    """Compute each item pair's co-occurrence ``weight``: the sum of its inverse step distances.

    Long sequences are split into chunks, each overlapping the last steps of the previous one.
    Weights are symmetric, so each pair is aggregated and materialized only once.
    """
    chunk_size = rows_per_task(training_views.sparkSession)
    chunk_expr = f"explode(sequence(step DIV {chunk_size}, (step + {near_steps}) DIV {chunk_size})) AS stretch"
    lookback_window = Window.partitionBy(_VISITOR_COLUMN, "stretch").orderBy(
        desc("step")
    )
    undirected_pairs = materialize(
        training_views.selectExpr(_VISITOR_COLUMN, "step", "place", chunk_expr)
        .withColumn(
            "near",
            collect_list("place").over(lookback_window.rowsBetween(1, near_steps)),
        )
        .filter(f"stretch = step DIV {chunk_size}")
        .selectExpr("place", "posexplode(near) AS (gap, earlier)")
        .selectExpr(
            "least(place, earlier) AS low", "greatest(place, earlier) AS high", "gap"
        )
        .groupBy("low", "high")
        .agg(expr(f"sum({SCORE_SCALE} DIV (gap + 1)) AS weight"))
    )
    return undirected_pairs.selectExpr(
        "stack(2, low, high, high, low) AS (place, neighbour)", "weight"
    )


def _find_nearest_neighbours(
    item_pairs: DataFrame, items: DataFrame, neighbours: int
) -> DataFrame:
    """Return each item's top ``neighbours`` by weight, with a similarity ``score``."""
    return (
        top_per_group(item_pairs, ["place"], [desc("weight"), "neighbour"], neighbours)
        .join(items, "place")
        .selectExpr(
            "place",
            "neighbour",
            "weight",
            f"weight DIV (visitors + {SHRINKAGE}) AS score",
        )
    )


def _measure_pruned_weight(
    sequences: DataFrame, item_pairs: DataFrame, model: DataFrame
) -> dict:
    """Return the fraction of the unbounded co-occurrence weight that each limit prunes.

    A sequence has as many pairs at distance d as it has items after step d.
    """
    weight_expr = (
        f"2D * (from_end - 1 - int(is_tested)) * ({SCORE_SCALE} DIV step) AS weight"
    )
    unbounded_weights = sequences.filter("NOT is_hidden").selectExpr(weight_expr)
    total_weight, windowed_weight, model_weight = (
        df.agg(total(col("weight").cast("double"))).first()[0]
        for df in (unbounded_weights, item_pairs, model)
    )
    return {
        "weight_beyond_near_steps": (
            (total_weight - windowed_weight) / total_weight if total_weight else 0.0
        ),
        "weight_beyond_neighbours": (
            (windowed_weight - model_weight) / total_weight if total_weight else 0.0
        ),
    }


def _build_recommendation_lists(
    eval_sequences: DataFrame, model: DataFrame, neighbours: int, listed: int
) -> DataFrame:
    """Return each visitor's top unseen items, with ``hidden_item`` and its place, ``wanted``.

    Each seen item fans out into many candidates, so rows are repartitioned by visitor before they
    are exploded. Individual candidates are shuffled only for visitors too large for one task.
    """
    spark = eval_sequences.sparkSession
    seen = eval_sequences.filter("NOT is_hidden").select(
        _VISITOR_COLUMN, "place", "step", "from_end"
    )
    holdout = eval_sequences.filter("is_hidden")
    # A score is always below SCORE_SCALE, so a neighbour and its score pack into one integer.
    packed_neighbours = expr(
        f"collect_list(neighbour * {SCORE_SCALE} + score) AS votes"
    )
    seen_with_neighbours = salted_join(
        seen, model.groupBy("place").agg(packed_neighbours), ["place"], "left"
    )

    # Size partitions by candidate count. Sizing by the much smaller input would exhaust memory.
    candidates_per_item = neighbours + 2
    estimated_candidates = seen.count() * candidates_per_item + holdout.count() * listed
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_candidates // _CANDIDATES_PER_TASK + 1,
    )
    fits_in_task = expr(_SEQUENCE_LENGTH_EXPR) * candidates_per_item <= rows_per_task(
        spark
    )
    colocated_candidates = _generate_candidates(
        seen_with_neighbours.filter(fits_in_task).repartition(
            num_partitions, _VISITOR_COLUMN
        ),
        listed,
    )
    skewed_candidates = _generate_candidates(
        seen_with_neighbours.filter(~fits_in_task), listed
    ).repartition(num_partitions, _VISITOR_COLUMN, "place")
    return _rank_candidates(
        colocated_candidates, holdout.filter(fits_in_task), listed
    ).union(_rank_candidates(skewed_candidates, holdout.filter(~fits_in_task), listed))


def _generate_candidates(seen_with_neighbours: DataFrame, listed: int) -> DataFrame:
    """Emit a row for each seen item, each of its neighbours, and popular fallback items.

    Neighbour scores are weighted by the recency of the seen item.
    """
    # Enough fallback items for a full list: ``listed``, plus one for each item already seen.
    # Places beyond the last item rank last, and are dropped by the join to the item names.
    fallback_end = (col("step") + listed) * SCORE_SCALE
    fallback_start = when(col("step") == 1, SCORE_SCALE).otherwise(fallback_end)
    fallbacks = sequence(fallback_start, fallback_end, lit(SCORE_SCALE))
    packed_candidates = concat(
        array(col("place") * SCORE_SCALE), coalesce("votes", array()), fallbacks
    )
    return seen_with_neighbours.withColumn(
        "offer", explode(packed_candidates)
    ).selectExpr(
        _VISITOR_COLUMN,
        f"offer DIV {SCORE_SCALE} = place AS is_seen",
        f"offer DIV {SCORE_SCALE} AS place",
        f"offer % {SCORE_SCALE} DIV from_end AS score",
    )


def _rank_candidates(
    candidates: DataFrame, holdout: DataFrame, listed: int
) -> DataFrame:
    """Rank each visitor's unseen candidates by total score, and join the held-out item."""
    unseen = (
        candidates.groupBy(_VISITOR_COLUMN, "place")
        .agg(F.sum("score").alias("score"), bool_or("is_seen").alias("is_seen"))
        .filter("NOT is_seen")
    )
    top_candidates = top_per_group(
        unseen, [_VISITOR_COLUMN], [desc("score"), "place"], listed
    )
    ground_truth = holdout.selectExpr(_VISITOR_COLUMN, "hidden_item", "place AS wanted")
    return top_candidates.select(_VISITOR_COLUMN, "rank", "place").join(
        ground_truth, _VISITOR_COLUMN
    )


def _quality(
    eval_sequences: DataFrame, recommendations: DataFrame, listed: int
) -> dict:
    """Compute hit rates for the model and for a popularity baseline that excludes seen items."""
    within_cutoff = eval_sequences.filter(f"place < {listed} + {_SEQUENCE_LENGTH_EXPR}")
    holdout = within_cutoff.filter("is_hidden").selectExpr(
        _VISITOR_COLUMN, "place AS wanted"
    )
    baseline_hits = (
        salted_join(
            within_cutoff.select(_VISITOR_COLUMN, "place"), holdout, [_VISITOR_COLUMN]
        )
        .groupBy(_VISITOR_COLUMN, "wanted")
        .agg(expr("wanted - count_if(place < wanted) AS rank"))
        .filter(col("rank") <= listed)
    )
    model_hits = recommendations.filter("place = wanted")
    visitor_count = eval_sequences.filter("is_hidden").count()
    return {
        "visitors": visitor_count,
        "hit_rate": model_hits.count() / visitor_count if visitor_count else None,
        "popular_items_hit_rate": (
            baseline_hits.count() / visitor_count if visitor_count else None
        ),
    }
