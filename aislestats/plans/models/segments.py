"""Segment visitors by the mix of categories they browse."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)

from aislestats.functions.events import VIEW_ITEM
from aislestats.functions.text import normalize_label
from aislestats.operators.facts import item_facts, filter_not_null
from aislestats.operators.ordering import with_position
from aislestats.operators.skew import salted_join
from aislestats.sources.schema import record
from aislestats.sources.tables import read_events
from aislestats.storage.workspace import (
    materialize,
    resolve_output_folder,
    overwrite_table,
)

_VISITOR_COLUMNS = ["user_pseudo_id", "views", "segment"]


def visitor_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster visitors with k-means on their share of views per category.

    ``distance`` is the squared distance from a visitor's profile to their segment's centroid.
    The ``segments`` table holds each segment's size and the ``mean_share`` of every category that
    its visitors viewed. Profiles are sparse vectors, so there may be any number of categories.
    """
    views = item_facts(
        filter_not_null(read_events(spark, data_dir), "user_pseudo_id"), VIEW_ITEM
    )
    category = normalize_label("item_category").alias("category")
    view_counts = filter_not_null(
        materialize(views.groupBy("user_pseudo_id", category).count()), "category"
    )
    category_index = materialize(
        with_position(view_counts.select("category").distinct(), [], ["category"])
    )
    profiles = (
        salted_join(view_counts, category_index, ["category"])
        .groupBy("user_pseudo_id")
        .agg(
            F.sum("count").alias("views"),
            sort_array(collect_list(struct("position", "count"))).alias("entries"),
        )
    )
    visitors = materialize(_assign_segments(profiles, category_index.count(), segments))

    shares = visitors.select(*_VISITOR_COLUMNS, inline("entries"))
    shares = shares.withColumn("share", col("count") / col("views"))
    segment_sizes = visitors.groupBy("segment").agg(F.count("*").alias("visitors"))
    centroids = materialize(
        shares.groupBy("segment", "position")
        .agg(F.sum("share").alias("shares"))
        .join(broadcast(segment_sizes), "segment")
        .selectExpr(
            "segment", "visitors", "position", "shares / visitors AS mean_share"
        )
    )
    segment_summary = centroids.join(category_index, "position").drop("position")
    overwrite_table(
        segment_summary, resolve_output_folder(spark, output_dir), "segments"
    )
    return _compute_centroid_distances(shares, centroids)


def _assign_segments(
    profiles: DataFrame, num_features: int, segments: int
) -> DataFrame:
    if not num_features:
        return profiles.withColumn("segment", lit(0))
    indices = transform("entries.position", lambda position: position - 1)
    values = transform("entries.count", lambda count: count / col("views"))
    vectors = materialize(
        profiles.withColumn("features", _sparse_vector(num_features, indices, values))
    )
    # The block solver, the default for wide vectors, fails with fewer profiles than segments.
    model = KMeans(k=segments, seed=1, solver="row", predictionCol="segment").fit(
        vectors
    )
    return model.transform(vectors).drop("features")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, as Spark has no built-in function to create one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), record(vector=VectorUDT()))["vector"]


def _compute_centroid_distances(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute squared distances as the centroid's squared norm plus a term per viewed category."""
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(mean_share * mean_share) AS from_empty")
    )
    return (
        salted_join(shares, centroids, ["segment", "position"])
        .groupBy(*_VISITOR_COLUMNS)
        .agg(expr("sum(share * (share - 2 * mean_share)) AS correction"))
        .join(broadcast(squared_norms), "segment")
        .selectExpr(
            *_VISITOR_COLUMNS, "greatest(from_empty + correction, 0D) AS distance"
        )
    )
