"""Fixed-point solver for graphs where each value is a constant plus a weighted sum of others.

The system is given as two DataFrames: ``constants`` (``node``, ``constant``) with a row per node,
and ``weights`` (``node``, ``source``, ``weight``), for ``value[node] += weight * value[source]``.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.toolkit.combine import union_all
from rucklens.toolkit.joins import join_skewed_to_aggregate
from rucklens.toolkit.scratch import materialize

_ITERATIONS_PER_JOB = 8


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""


def propagate(
    constants: DataFrame,
    weights: DataFrame,
    tolerance: float,
    start: float = 0.0,
    max_passes: int = 4_000,
) -> DataFrame:
    """Solve for each node's ``value``, iterating until none changes by more than ``tolerance``.

    Each iteration is a join and a sum. Values are checkpointed every few iterations, which limits
    recomputation after an executor failure, and combined into a better estimate (reduced rank
    extrapolation), which saves more than half of the iterations.
    """
    self_loops = constants.selectExpr("node", "node AS source", "constant")
    terms = materialize(
        union_all([weights.select("node", "source", "weight"), self_loops]), "terms"
    )
    values = constants.select("node", F.lit(start).alias("value"))
    best_error = float("inf")
    for _ in range(0, max_passes, _ITERATIONS_PER_JOB):
        history = materialize(_run_iterations(terms, values), "propagation")
        iterates = [F.col(name) for name in history.columns[1:]]
        deltas = [after - before for before, after in pairwise(iterates)]
        coeffs, error = _solve_anderson_weights(history, deltas)
        values = history.select(
            "node", _weighted_sum(coeffs, iterates[1:]).alias("value")
        )
        if history.filter(F.abs(_weighted_sum(coeffs, deltas)) > tolerance).isEmpty():
            return values
        # Plain iteration always converges, so only accept an extrapolation that halves the error.
        if error < best_error / 2:
            best_error = error
        else:
            values = history.select("node", iterates[-1].alias("value"))
    raise ConvergenceError(
        f"values still moved by more than {tolerance} after {max_passes} passes"
    )


def _run_iterations(terms: DataFrame, values: DataFrame) -> DataFrame:
    """Return each node's initial value and a column for each iteration in one job."""
    history = values.toDF("node", "value_0")
    for i in range(_ITERATIONS_PER_JOB):
        history_exprs = [
            f"max(if(constant IS NULL, NULL, {name})) AS {name}"
            for name in history.columns[1:]
        ]
        update_expr = f"sum(coalesce(constant, weight * value_{i})) AS value_{i + 1}"
        joined = join_skewed_to_aggregate(
            terms, history.withColumnRenamed("node", "source"), ["source"]
        )
        history = joined.groupBy("node").agg(
            *map(F.expr, [*history_exprs, update_expr])
        )
    return history


def _solve_anderson_weights(
    history: DataFrame, deltas: Sequence[Column]
) -> tuple[np.ndarray, float]:
    """Minimise the squared norm of a weighted sum of ``deltas``.

    Return the coefficients, which sum to 1, and the resulting squared norm.
    """
    upper = np.triu_indices(len(deltas))
    sums = history.agg(
        *(F.zeroifnull(F.sum(deltas[i] * deltas[j])) for i, j in zip(*upper))
    ).collect()
    gram = np.zeros((len(deltas), len(deltas)))
    gram[upper] = gram.T[upper] = sums[0]
    scaled_gram = gram / (gram.trace() or 1.0) + 1e-13 * np.identity(len(deltas))
    coeffs = np.linalg.solve(scaled_gram, np.ones(len(deltas)))
    coeffs /= coeffs.sum()
    return coeffs, abs(coeffs @ gram @ coeffs)


def _weighted_sum(coeffs: np.ndarray, columns: Sequence[Column]) -> Column:
    return sum(column * float(coeff) for coeff, column in zip(coeffs, columns))
