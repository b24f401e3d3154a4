"""Session purchase propensity, predicted from activity before the first purchase-intent event.

All features are coarsely bucketed, so billions of sessions reduce to a few thousand combinations.
The model is fitted to those, weighted by session count, so training iterations never rescan sessions.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    struct,
    when,
)

from aislestats.functions.dates import MINUTE_US
from aislestats.functions.events import (
    ADD_TO_CART,
    BEGIN_CHECKOUT,
    PURCHASE,
    SEARCH,
    VIEW_ITEM,
    VIEW_ITEM_LIST,
    is_event,
    session_number,
)
from aislestats.operators.facts import SESSION_KEYS, build_event_facts, filter_not_null
from aislestats.operators.skew import salted_join
from aislestats.plans.models.quality import report_model_metrics
from aislestats.settings import SCORING_START
from aislestats.sources.tables import read_events
from aislestats.storage import files
from aislestats.storage.json_files import publish_object
from aislestats.storage.workspace import materialize, resolve_output_folder

FEATURES = [
    "item_views",
    "events",
    "minutes",
    "visit_number",
    "saw_list",
    "searched",
    "signed_in",
    "channel",
    "device",
]

_MODEL_NAME = "purchase_propensity"


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring_start: date = SCORING_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Score sessions from ``scoring_start`` onward with a logistic model trained on earlier ones.

    Saves the model and its evaluation metrics on the scored sessions. Unless the training set has
    both classes, no model is fitted and every session gets the smoothed training purchase rate.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    sessions = materialize(build_session_features(read_events(spark, data_dir)))
    training_sessions = sessions.filter(col("day") < scoring_start)
    scoring_sessions = sessions.filter(col("day") >= scoring_start)

    training_count, positive_count = training_sessions.agg(
        count("*"), count_if("purchased")
    ).first()
    if 0 < positive_count < training_count:
        model_path = files.join(output_folder, f"{_MODEL_NAME}_model")
        fit_model(training_sessions).write().overwrite().save(model_path)
        # Reload the model to drop its training summary. The summary references the SparkSession,
        # which can't be serialized for tasks once it has observed metrics.
        model = PipelineModel.load(model_path)
        predictions = model.transform(scoring_sessions).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        smoothed_rate = (positive_count + 0.5) / (training_count + 1)
        publish_object(
            spark, {"score": smoothed_rate}, output_folder, f"{_MODEL_NAME}_rate"
        )
        predictions = scoring_sessions.withColumn("score", lit(smoothed_rate))

    scores = materialize(predictions.select(*SESSION_KEYS, "purchased", "score"))
    report_model_metrics(
        spark,
        output_folder,
        _MODEL_NAME,
        {"trained_sessions": training_count, **_evaluate_scores(scores)},
    )
    return scores


def build_session_features(events: DataFrame) -> DataFrame:
    """Build one row per session with its first ``day``, ``purchased`` label and features.

    Features use only events strictly before the first add-to-cart, checkout or purchase.
    """
    session_events = filter_not_null(build_event_facts(events), *SESSION_KEYS).select(
        *SESSION_KEYS,
        "day",
        "event_name",
        "event_timestamp",
        "channel",
        col("device.category").alias("device"),
        isnotnull("user_id").alias("signed_in"),
        session_number().alias("visit_number"),
    )
    session_events = materialize(session_events)
    first_intent_times = (
        session_events.filter(is_event(ADD_TO_CART, BEGIN_CHECKOUT, PURCHASE))
        .groupBy(*SESSION_KEYS)
        .agg(F.min("event_timestamp").alias("intent_us"))
    )

    def when_pre_intent(value: Column) -> Column:
        return when(expr("intent_us IS NULL OR event_timestamp < intent_us"), value)

    pre_intent_time = when_pre_intent(col("event_timestamp"))
    first_event = F.min(when_pre_intent(struct("event_timestamp", "channel", "device")))
    return (
        salted_join(session_events, first_intent_times, SESSION_KEYS, "left")
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("day").alias("day"),
            bool_or(is_event(PURCHASE)).alias("purchased"),
            _log_bucket(count_if(when_pre_intent(is_event(VIEW_ITEM))), 4).alias(
                "item_views"
            ),
            _log_bucket(count(pre_intent_time), 2).alias("events"),
            _log_bucket(
                (F.max(pre_intent_time) - F.min(pre_intent_time)) / MINUTE_US, 1
            ).alias("minutes"),
            _log_bucket(F.max(when_pre_intent(col("visit_number"))), 2).alias(
                "visit_number"
            ),
            bool_or(when_pre_intent(is_event(VIEW_ITEM_LIST))).alias("saw_list"),
            bool_or(when_pre_intent(is_event(SEARCH))).alias("searched"),
            bool_or(when_pre_intent(col("signed_in"))).alias("signed_in"),
            first_event["channel"].alias("channel"),
            first_event["device"].alias("device"),
        )
    )


def fit_model(sessions: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``purchased`` from session features."""
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=1 << 10
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[hasher, classifier]).fit(
        materialize(_count_outcomes(sessions, FEATURES))
    )


def _log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Bucket ``value`` on a log2 scale with the given number of buckets per doubling."""
    return (
        floor(log2(greatest(value, lit(0)) + 1) * buckets_per_doubling)
        / buckets_per_doubling
    )


def _count_outcomes(sessions: DataFrame, columns: list[str]) -> DataFrame:
    """Count sessions grouped by ``columns`` and ``label`` (1 for sessions with a purchase)."""
    return sessions.groupBy(
        *columns, col("purchased").cast("double").alias("label")
    ).count()


def _evaluate_scores(scores: DataFrame) -> dict:
    session_count, purchase_rate, mean_score = scores.selectExpr(
        "count(*)", "avg(int(purchased))", "avg(score)"
    ).first()
    roc_auc = None
    if session_count and 0 < purchase_rate < 1:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", weightCol="count"
        )
        roc_auc = evaluator.evaluate(_count_outcomes(scores, ["score"]))
    return {
        "scored_sessions": session_count,
        "purchase_share": purchase_rate,
        "mean_score": mean_score,
        "area_under_roc": roc_auc,
    }
