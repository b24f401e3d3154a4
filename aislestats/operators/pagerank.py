"""Weighted PageRank using iterative joins.

Each iteration propagates scores along the edges, then redistributes the missing mass uniformly so
they sum to 1. Collecting that total would take a job and a materialized table per iteration. But
uniform mass always propagates the same way, so the final score is a weighted sum of *mass vectors*:
the distribution of one unit per node after 0, 1, 2, ... steps. These need no totals, so several are
computed in one job that shuffles the edges once, and their weights are then derived from their sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, monotonically_increasing_id

from aislestats.functions.money import total
from aislestats.operators.skew import SALT_COLUMN, HotKeys, salted_join
from aislestats.storage.workspace import materialize

STEPS_PER_JOB = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each ``node``'s ``score``, ``in_weight`` and ``out_weight`` after ``iterations``.

    ``edges`` has one row per ``source`` and ``target`` with a ``weight``, and is read several
    times. Scores start uniform and sum to 1; a dangling node distributes its score to all nodes.
    The edges of high-degree nodes are split across several tasks.
    """
    endpoints_expr = (
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, inward, outward)"
    )
    # Assign numeric IDs so that the iterations shuffle integers rather than long node names.
    node_weights = materialize(
        edges.selectExpr(endpoints_expr)
        .unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(total("inward").alias("in_weight"), total("outward").alias("out_weight"))
        .withColumn("id", monotonically_increasing_id())
    )
    masses = _propagate_mass(
        node_weights,
        _build_transition_weights(edges, node_weights, damping),
        iterations,
    )
    totals = dict(masses.groupBy("step").agg(F.sum("mass")).collect())
    step_weights = _compute_step_weights(
        [totals.get(step, 0.0) for step in range(iterations + 1)]
    )
    score = F.sum(col("mass") * get(lit(step_weights), "step")).alias("score")
    scores = masses.groupBy("id").agg(score).join(node_weights, "id")
    return scores.select("node", "score", "in_weight", "out_weight")


def _build_transition_weights(
    edges: DataFrame, node_weights: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of its score that node ``id`` passes to ``target_id`` in one step."""
    sources = node_weights.selectExpr("node AS source", "id", "out_weight")
    targets = node_weights.selectExpr("node AS target", "id AS target_id")
    indexed_edges = HotKeys(edges, ["target"]).join(
        salted_join(edges, sources, ["source"]), targets
    )
    share = damping * col("weight") / col("out_weight")
    return indexed_edges.select("id", "target_id", share.alias("share"))


def _propagate_mass(
    nodes: DataFrame, transitions: DataFrame, num_steps: int
) -> DataFrame:
    """Compute the ``mass`` per node ``id`` after each ``step``, starting from 1 on every node."""
    hot_keys = HotKeys(transitions, ["id"])
    salted_transitions = materialize(hot_keys.spread(transitions))
    step_mass = nodes.selectExpr("id", "1D AS mass", "0 AS step")
    materialized, pending = [step_mass], []
    for step in range(1, num_steps + 1):
        step_mass = (
            salted_transitions.join(hot_keys.replicate(step_mass), ["id", SALT_COLUMN])
            .groupBy("target_id")
            .agg(expr("sum(share * mass) AS mass"))
            .selectExpr("target_id AS id", "mass", f"{step} AS step")
        )
        # The next step's join adds this filter too, and exchange reuse requires identical plans.
        pending.append(step_mass.filter("id IS NOT NULL"))
        if len(pending) == STEPS_PER_JOB or step == num_steps:
            materialized.append(materialize(reduce(DataFrame.union, pending)))
            step_mass = materialized[-1].filter(f"step = {step}")
            pending = []
    return reduce(DataFrame.union, materialized)


def _compute_step_weights(mass_totals: Sequence[float]) -> list[float]:
    """Compute the weight of each step k: the per-node mass redistributed k iterations ago."""
    weights = []
    for _ in mass_totals:
        propagated_mass = sum(
            weight * mass for weight, mass in zip(weights, mass_totals[1:])
        )
        weights.insert(0, (1 - propagated_mass) / max(mass_totals[0], 1))
    return weights
