"""Absorption probabilities of a Markov chain defined by transition counts.

The probabilities solve ``x = b + Q x``, where ``b`` holds the probabilities of moving directly to
the target and ``Q`` those of the other transitions. The solver is restarted GMRES (Saad and
Schultz, 1986): a nearly closed two-state loop costs it an extra iteration or two, whereas
fixed-point iteration would stall. Each iteration is one join and one aggregation, and only the
vectors' inner products, a few dozen numbers, are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.operators.joins import lookup_join
from shopweave.workspace import Materializer, materialize, scratch

# Restart once a cycle reduces the residual by this factor, near where its basis loses accuracy.
_RESIDUAL_REDUCTION_PER_CYCLE = 1e-7


def absorption_probabilities(
    transitions: DataFrame,
    target_state: str,
    tolerance: float = 1e-12,
    basis_size: int = 30,
) -> DataFrame:
    """Return ``visits`` and the ``probability`` of reaching ``target_state`` for each ``state``.

    ``transitions`` counts how often (``times``) a ``state`` was followed by ``next_state``, which
    is null where the walk ended. The target is absorbing, and a walk must be able to terminate from
    every state. Each state's equation holds within ``tolerance``, and the probability is exactly
    zero where the target is unreachable.
    """
    is_target = F.col("state") == target_state
    with scratch(transitions.sparkSession) as store:
        transitions = store(transitions)
        # Self-loops do not affect absorption probabilities, so exclude them.
        is_departure = F.expr("NOT state <=> next_state")
        is_arrival = F.col("next_state") == target_state
        states = transitions.groupBy("state").agg(
            F.sum("times").alias("visits"),
            F.sum(F.when(is_departure, F.col("times"))).alias("departures"),
            F.sum(F.when(is_arrival, F.col("times")).otherwise(0)).alias("arrivals"),
        )
        non_target_transitions = store(transitions.filter(is_departure & ~is_arrival))
        direct_probability = F.col("arrivals") / F.col("departures")
        states = store(
            states.withColumns({"value": F.lit(0.0), "fresh": direct_probability})
        )

        while not states.filter(F.abs("fresh") > tolerance).isEmpty():
            updated = _run_krylov_cycle(
                states, non_target_transitions, tolerance, basis_size, store
            )
            product = _apply_system_matrix(
                updated, F.col("value"), non_target_transitions
            )
            states = store(
                product.withColumn("fresh", direct_probability - F.col("fresh"))
            )

        clamped = F.expr("least(greatest(value, 0D), 1D)")
        probability = F.when(is_target, 1.0).otherwise(clamped).alias("probability")
        return materialize(states.select("state", "visits", probability))


def _apply_system_matrix(
    states: DataFrame, vector: Column, transitions: DataFrame
) -> DataFrame:
    """Set ``fresh`` to the matrix-vector product ``(I - Q) vector``."""
    next_values = states.select(
        F.col("state").alias("next_state"), vector.alias("ahead")
    )
    by_state = lookup_join(transitions, next_values, ["next_state"], "inner").groupBy(
        "state"
    )
    weighted_sums = by_state.agg(
        F.sum(F.col("times") * F.col("ahead")).alias("carried")
    )
    product = vector - F.zeroifnull("carried") / F.col("departures")
    return (
        states.join(weighted_sums, "state", "left")
        .withColumn("fresh", product)
        .drop("carried")
    )


def _run_krylov_cycle(
    states: DataFrame,
    transitions: DataFrame,
    tolerance: float,
    basis_size: int,
    store: Materializer,
) -> DataFrame:
    """Run one GMRES cycle on the residual in ``fresh`` and add the correction to ``value``.

    Inner products are weighted by departures. A state's inflow never exceeds its outflow, so the
    system is positive definite under those weights and every cycle makes progress.
    """
    states = states.withColumn("basis", F.array().cast("array<double>"))
    # In basis coordinates, column 0 is the residual and column n is (I - Q) times basis[n - 1].
    coordinates = np.zeros((basis_size + 1, basis_size + 1))
    for size in range(basis_size + 1):
        vectors = [*(F.col("basis")[n] for n in range(size)), F.col("fresh")]
        inner_products = (
            F.sum(F.col("departures") * F.col("fresh") * vector) for vector in vectors
        )
        *projections, squared_norm = states.agg(*inner_products).first()
        orthogonal_norm = np.sqrt(
            max(squared_norm - np.dot(projections, projections), 0)
        )
        coordinates[: size + 1, size] = *projections, orthogonal_norm

        residual = coordinates[:, 0]
        hessenberg = coordinates[:, 1 : size + 1]
        weights = np.linalg.lstsq(hessenberg, residual)[0]
        residual_norm = np.linalg.norm(residual - hessenberg @ weights)
        basis_exhausted = (
            size == basis_size or orthogonal_norm**2 <= 1e-13 * squared_norm
        )
        if basis_exhausted or residual_norm <= max(
            _RESIDUAL_REDUCTION_PER_CYCLE * residual[0], tolerance
        ):
            break
        unit_vector = (F.col("fresh") - _linear_combination(projections)) / float(
            orthogonal_norm
        )
        states = states.withColumn("basis", F.array_append("basis", unit_vector))
        states = store(_apply_system_matrix(states, F.col("basis")[size], transitions))
    return states.withColumn(
        "value", F.col("value") + _linear_combination(weights)
    ).drop("basis")


def _linear_combination(weights: list[float] | np.ndarray) -> Column:
    return F.expr(
        " + ".join(["0D", *(f"{w:.17e}D * basis[{n}]" for n, w in enumerate(weights))])
    )
