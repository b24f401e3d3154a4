"""Removal effects for the states of an absorbing Markov chain, from sparse transition counts.

Let ``A`` be the diagonal matrix of state visits minus the matrix of transition counts. Row ``s`` of
its inverse gives both the probability of ever reaching ``s`` and that of converting from there, so
one sparse linear system per state yields that state's effect. States are distributed across tasks
in blocks, and no dense matrix is ever built.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LinearMap = Callable[[np.ndarray], np.ndarray]

STATES_PER_TASK = 250

_TOLERANCE = 1e-14
_ROUNDING_NOISE = 1e-13
_MAX_SEARCH_DIRECTIONS = 100


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute each ``state``'s ``visits`` and the conversions ``lost`` if entering it ended a path.

    ``transitions`` has the ``count`` of each transition in a set of complete paths, from ``source``
    (null for the start) to ``target`` (null for a conversion), and is read twice. A path may also
    end without converting. ``lost`` is exactly 0 for a state that cannot reach a conversion.
    """
    num_blocks = transitions.select("target").distinct().count() // STATES_PER_TASK + 1

    def solve_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return _solve_states(pdf, slice(key[0], None, num_blocks))

    return (
        transitions.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInPandas(solve_block, "state string, visits bigint, lost double")
    )


def _solve_states(pdf: pd.DataFrame, block: slice) -> pd.DataFrame:
    states = pd.Index(sorted(pdf["target"].dropna().unique()))
    sources = states.get_indexer(pdf["source"])
    targets = states.get_indexer(pdf["target"])
    counts = pdf["count"].to_numpy()

    def sum_by_state(state_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.bincount(state_ids[mask], counts[mask], len(states))

    visits = sum_by_state(targets, targets >= 0)
    conversions = sum_by_state(sources, targets < 0)
    # Symmetric scaling gives a unit diagonal, so frequent and rare states converge similarly.
    scale = (visits - sum_by_state(targets, sources == targets)) ** -0.5
    is_off_diagonal = (sources >= 0) & (targets >= 0) & (sources != targets)
    from_states = sources[is_off_diagonal]
    to_states = targets[is_off_diagonal]
    weights = counts[is_off_diagonal] * scale[from_states] * scale[to_states]

    preconditioner = _build_preconditioner(from_states, to_states, weights, len(states))

    def apply_matrix(row: np.ndarray) -> np.ndarray:
        return row - np.bincount(to_states, row[from_states] * weights, len(states))

    def compute_lost_conversions(state: int) -> float:
        row = scale * _solve_gcr(
            apply_matrix, preconditioner, np.eye(1, len(states), state)[0]
        )
        return row @ conversions / row[state]

    lost = [compute_lost_conversions(state) for state in range(len(states))[block]]
    return pd.DataFrame({"state": states, "visits": visits.astype(int)})[block].assign(
        lost=lost
    )


def _build_preconditioner(
    sources: np.ndarray, targets: np.ndarray, weights: np.ndarray, num_states: int
) -> LinearMap:
    """Approximate the inverse using only each state's highest-weight transition.

    This traverses long chains of states in a single application. It uses pointer doubling:
    composing the transitions with themselves doubles the distance they cover.
    """
    descending_order = np.argsort(-weights, kind="stable")
    dominant = descending_order[
        np.unique(sources[descending_order], return_index=True)[1]
    ]
    successor = np.arange(num_states)
    weight = np.zeros(num_states)
    jumps = []
    successor[sources[dominant]], weight[sources[dominant]] = (
        targets[dominant],
        weights[dominant],
    )
    while weight.max(initial=0) > _TOLERANCE:
        jumps.append((successor, weight))
        successor, weight = successor[successor], weight * weight[successor]

    def precondition(row: np.ndarray) -> np.ndarray:
        for jump_targets, jump_weights in jumps:
            row = row + np.bincount(jump_targets, row * jump_weights, num_states)
        return row

    return precondition


def _solve_gcr(
    apply_matrix: LinearMap, preconditioner: LinearMap, rhs: np.ndarray
) -> np.ndarray:
    """Solve a system by generalised conjugate residuals (Eisenstat, Elman and Schultz, 1983).

    Search directions alternate between the preconditioned and the raw residual. No state is left
    or entered more often than it is visited, so the matrix is positive definite. Raw residual
    directions therefore always make progress, even though the solver occasionally restarts.
    """
    solution = np.zeros_like(rhs)
    residual = rhs
    basis = []
    while np.linalg.norm(residual) > _TOLERANCE:
        direction = residual if len(basis) % 2 else preconditioner(residual)
        image = apply_matrix(direction)
        initial_norm = np.linalg.norm(image)
        for prev_direction, prev_image in basis:
            coeff = image @ prev_image
            direction = direction - coeff * prev_direction
            image = image - coeff * prev_image
        norm = np.linalg.norm(image)
        if (
            len(basis) == _MAX_SEARCH_DIRECTIONS
            or norm < _ROUNDING_NOISE * initial_norm
        ):
            basis = []
            continue
        direction, image = direction / norm, image / norm
        step_size = residual @ image
        solution = solution + step_size * direction
        residual = residual - step_size * image
        basis.append((direction, image))
    return solution
