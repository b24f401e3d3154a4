"""A quality classifier made of a few readable rules (RuleFit: Friedman and Popescu, 2008).

A forest of shallow trees is grown on text statistics. The path to each of its nodes is a candidate
rule, and a logistic regression with a lasso penalty keeps the few that matter. These are compiled
into one column expression, so scoring needs no model object, no Python and no shuffle.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    exp,
    lit,
    xxhash64,
)

from aislestats.llm.frames import evaluate_once
from aislestats.llm.text_statistics import text_statistics
from aislestats.storage.workspace import materialize

MAX_TRAINING_ROWS = 20_000
MIN_QUALITY_SCORE = 0.7


class Condition(NamedTuple):
    """A statistic is ``above`` a threshold, or else at most that."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleModel:
    """The log odds of good quality: the ``intercept`` plus the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column | str) -> Column:
        """The probability, from 0 to 1, that a text is good. Null is scored as the empty text."""

        def probability(statistics: Column) -> Column:
            terms = [
                _rule_indicator(rule, statistics) * weight
                for rule, weight in self.weights.items()
            ]
            log_odds = aggregate(array(*terms), lit(self.intercept), lambda a, b: a + b)
            return 1 / (1 + exp(-log_odds))

        return evaluate_once(text_statistics(text), probability)

    def __str__(self) -> str:
        strongest_first = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = [
            f"{w:+.2f} if {' and '.join(map(str, rule))}" for rule, w in strongest_first
        ]
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 20,
    depth: int = 3,
    lasso: float = 0.002,
) -> RuleModel:
    """Fit on at most ``max_rows`` whole documents, chosen by a hash of their id among the labelled.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1; other values and null ids are ignored.
    A document labelled more than once takes the majority, and 1 on a tie. If no document is marked
    bad, the model scores everything 1; if all are, 0.
    """
    sample = materialize(_build_training_sample(docs, labels, max_rows))
    good_share = sample.agg(avg("label")).first()[0]
    if good_share in (None, 0, 1):
        return RuleModel(-math.inf if good_share == 0 else math.inf, {})

    statistics = col("statistics")
    names = sample.select("statistics.*").columns
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=128, seed=0)
    grown = forest.fit(_with_features(sample, [statistics[name] for name in names]))
    roots = [tree._call_java("rootNode") for tree in grown.trees]
    rules = sorted({rule for root in roots for rule in _extract_rules(root, names)})
    if not rules:
        return RuleModel(math.log(good_share / (1 - good_share)), {})

    regression = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=60)
    fitted = regression.fit(
        _with_features(sample, [_rule_indicator(rule, statistics) for rule in rules])
    )
    weights = zip(rules, fitted.coefficients.toArray().tolist())
    return RuleModel(
        fitted.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(
    docs: DataFrame, model: RuleModel, keep_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Add each whole text's ``score``, and ``predicted``: 1 from ``keep_score`` up, else 0.

    Only ``text`` counts, and null is scored as empty. Each row stands alone. Columns of the two
    names are replaced, and others pass through.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= keep_score).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: RuleModel, keep_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """The rows that score ``keep_score`` or more, unchanged."""
    return docs.filter(model.score("text") >= keep_score)


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """The sample is drawn on ids, so that statistics are worked out for its texts alone."""
    draw = [xxhash64("doc_id"), col("doc_id")]
    chosen = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.round(avg("quality")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*draw)
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(chosen), "doc_id")
        .select("doc_id", "label", text_statistics("text").alias("statistics"))
        .distinct()
        .orderBy(*draw, "statistics")
        .limit(max_rows)
    )


def _extract_rules(
    node: JavaObject, names: Sequence[str], above: Rule = ()
) -> Iterator[Rule]:
    """The rule of every node under ``node``. A tighter bound takes the place of a looser one."""
    if not node.numDescendants():
        return
    split = node.split()
    for child, is_above in ((node.leftChild(), False), (node.rightChild(), True)):
        added = Condition(names[split.featureIndex()], is_above, split.threshold())
        others = [
            old
            for old in above
            if (old.statistic, old.above) != (added.statistic, is_above)
        ]
        rule = tuple(sorted([*others, added]))
        yield rule
        yield from _extract_rules(child, names, rule)


def _rule_indicator(rule: Rule, statistics: Column) -> Column:
    return reduce(
        operator.and_, (condition.holds(statistics) for condition in rule)
    ).cast("double")


def _with_features(sample: DataFrame, features: Sequence[Column]) -> DataFrame:
    return sample.select("label", array_to_vector(array(*features)).alias("features"))
