"""Sub-category imputation for unlabelled items, based on the terms in their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, lower, regexp_extract_all

from aislestats.functions.text import normalize_label
from aislestats.operators.facts import build_named_item_facts
from aislestats.operators.modes import most_frequent
from aislestats.operators.skew import salted_join
from aislestats.plans.models.quality import report_model_metrics
from aislestats.sources.tables import read_events
from aislestats.storage.workspace import (
    materialize,
    resolve_output_folder,
    overwrite_table,
)

# An item is held out of training if the length of its name is a multiple of this.
HOLDOUT_MODULUS = 5

# Pseudocount: each term is treated as having this many extra occurrences with other labels.
SMOOTHING = 2


def subcategory_imputation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict every item's sub-category from its name and save the holdout accuracy.

    ``known`` is the item's most frequent sub-category, lowercased. ``role`` is ``train``,
    ``holdout`` or ``unlabelled`` (the items that need imputation).
    """
    output_folder = resolve_output_folder(spark, output_dir)
    items = materialize(_get_known_labels(read_events(spark, data_dir)))
    training_items = items.filter("role = 'train'")
    votes = overwrite_table(
        fit_term_votes(training_items), output_folder, "subcategory_votes"
    )
    (fallback_label,) = (
        training_items.groupBy("known")
        .count()
        .agg(most_frequent("known", "count"))
        .first()
    )

    predictions = items.join(predict_labels(items, votes), "item_name", "left")
    predictions = predictions.withColumn(
        "predicted", coalesce("predicted", lit(fallback_label))
    )
    accuracy = expr("avg(int(predicted = known)) FILTER (WHERE role = 'holdout')")
    predictions = materialize(
        predictions.select("item_name", "role", "known", "predicted")
    )
    metrics = predictions.agg(accuracy.alias("holdout_accuracy")).first().asDict()
    report_model_metrics(spark, output_folder, "subcategory_imputation", metrics)
    return predictions


def fit_term_votes(items: DataFrame) -> DataFrame:
    """Compute the most frequent ``label`` and the vote ``weight`` for each ``term``.

    The weight is the label's squared share, so a specific term like "wardrobe" outweighs generic
    terms like "oak". Weights are integers so that results don't depend on summation order.
    """
    weight = expr(
        f"bigint(1e9 * pow(max(count) / (sum(count) + {SMOOTHING}), 2)) AS weight"
    )
    counts = _explode_terms(items).groupBy("term", "known").count()
    return counts.groupBy("term").agg(
        most_frequent("known", "count").alias("label"), weight
    )


def predict_labels(items: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the ``predicted`` label for each item whose name has at least one term in ``votes``."""
    return (
        salted_join(_explode_terms(items.select("item_name")), votes, ["term"])
        .groupBy("item_name", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("item_name")
        .agg(most_frequent("label", "weight").alias("predicted"))
    )


def _get_known_labels(events: DataFrame) -> DataFrame:
    role_sql = f"""CASE WHEN known IS NULL THEN 'unlabelled'
                    WHEN length(item_name) % {HOLDOUT_MODULUS} = 0 THEN 'holdout'
                    ELSE 'train' END"""
    return (
        build_named_item_facts(events)
        .withColumn("label", normalize_label("item_category2"))
        .groupBy("item_name", "label")
        .agg(count("label").alias("hits"))
        .groupBy("item_name")
        .agg(most_frequent("label").alias("known"))
        .withColumn("role", expr(role_sql))
    )


def _explode_terms(items: DataFrame) -> DataFrame:
    """Explode each item name into one row per distinct unigram and bigram."""
    words = regexp_extract_all(lower("item_name"), lit(r"[\p{L}\p{N}]+"), 0)
    bigrams_sql = "transform(words, (word, position) -> concat(word, ' ', get(words, position + 1)))"
    terms = expr(f"explode(array_compact(array_union(words, {bigrams_sql})))")
    return items.withColumn("words", words).withColumn("term", terms).drop("words")
