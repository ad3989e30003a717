"""Solve sparse linear systems whose matrix and unknowns are both DataFrames.

Adjusted ratings, keyword centrality, word polarity and word valences each have one unknown per
business or keyword. Their systems are symmetric positive definite, so the conjugate gradient method
converges in far fewer passes over the data than fixed-point iteration.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    isnotnull,
    lit,
    struct,
    when,
)

from starsift.workspace import checkpoint_partitioned

logger = logging.getLogger(__name__)

# Maps a ``key, value`` vector to ``key, value`` partial products, which the caller must sum by key.
LinearOperator = Callable[[DataFrame], DataFrame]


def solve(
    equations: DataFrame,
    coupling: LinearOperator,
    max_iter: int = 1000,
    core: np.ndarray | None = None,
) -> DataFrame:
    """Solve ``diagonal * x + coupling(x) = constant`` and return ``key`` and ``solution``.

    ``equations`` has one row per unknown: ``key``, ``diagonal``, ``constant``, ``tolerance`` (the maximum
    absolute residual) and ``scale`` (the diagonal preconditioner, roughly the unknown's coefficient).

    Nearly collinear unknowns slow convergence. ``core`` is the submatrix for a small set of unknowns that
    includes them, and is solved exactly in each iteration as a block preconditioner. It requires an extra
    ``place`` column holding each unknown's row index in ``core``, or null for unknowns outside it.

    This is the single-reduction form of preconditioned conjugate gradients (Chronopoulos and Gear,
    1989). Each iteration is one Spark job, which checkpoints the new state to truncate the lineage and
    collects the two dot products as observed metrics.
    """
    state = equations.select(
        "key",
        (lit(None) if core is None else col("place")).cast("int").alias("place"),
        *(col(name).cast("double") for name in ("diagonal", "scale", "tolerance")),
        col("constant").cast("double").alias("residual"),
        *(
            lit(0.0).alias(name)
            for name in ("solution", "scaled", "direction", "direction_image")
        ),
    )
    residual = col("residual")
    preconditioned = col("scaled")
    matvec = col("image")
    in_core = isnotnull("place")
    # "image" columns hold matrix-vector products. One aggregation both sums the terms and joins them to the state.
    state_aggs = [
        *(F.max(name).alias(name) for name in state.columns[1:]),
        F.sum(coalesce("value", col("diagonal") * preconditioned)).alias("image"),
    ]
    metric_exprs = [
        F.sum(residual * preconditioned).alias("norm"),
        F.sum(matvec * preconditioned).alias("curvature"),
        bool_or(F.abs(residual) > col("tolerance")).alias("unsolved"),
    ]
    if core is not None:
        core_inverse = np.linalg.inv(core)
        core_residual = _to_dense_vector(state.filter(in_core).collect(), "residual")
        metric_exprs.append(
            collect_list(when(in_core, struct("place", residual, matvec))).alias("core")
        )
    previous_norm, alpha, core_matvec = None, 1.0, 0.0

    for iteration in range(max_iter):
        core_preconditioned = (
            lit(None) if core is None else _value_at_index(core_inverse @ core_residual)
        )
        state = state.withColumn(
            "scaled", coalesce(core_preconditioned, residual / col("scale"))
        )
        observation = Observation()
        state = checkpoint_partitioned(
            state.unionByName(
                coupling(state.select("key", preconditioned.alias("value"))),
                allowMissingColumns=True,
            )
            .groupBy("key")
            .agg(*state_aggs)
            .observe(observation, *metric_exprs)
        )
        metrics = observation.get
        if not metrics["unsolved"]:
            logger.info("solved in %d steps", iteration)
            return state.select("key", "solution")

        norm = metrics["norm"]
        beta = norm / previous_norm if previous_norm else 0.0
        alpha = norm / (metrics["curvature"] - beta * norm / alpha)
        previous_norm = norm
        if core is not None:
            core_matvec = (
                _to_dense_vector(metrics["core"], "image") + beta * core_matvec
            )
            core_residual = (
                _to_dense_vector(metrics["core"], "residual") - alpha * core_matvec
            )
        direction = preconditioned + beta * col("direction")
        direction_matvec = matvec + beta * col("direction_image")
        state = state.withColumns(
            {
                "solution": col("solution") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
                "direction": direction,
                "direction_image": direction_matvec,
            }
        )
    raise ArithmeticError(f"the system is not solved after {max_iter} steps")


def _to_dense_vector(rows: list[Row], value_col: str) -> np.ndarray:
    values = {row["place"]: row[value_col] for row in rows}
    return np.array([values[index] for index in range(len(values))])


def _value_at_index(values: np.ndarray) -> Column:
    return get(
        from_json(lit(json.dumps(values.tolist())), "array<double>"), col("place")
    )
