"""Model a review's value as the global mean plus a product effect plus a customer effect.

The effects minimise the squared error with an L2 penalty weighted by `shrinkage`, which pulls
effects with few reviews towards zero. Both sets are DataFrames, so they can scale to billions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.models.customer_blocks import CustomerBlocks, customer_blocks
from shelfscope.operators.joins import join_summary
from shelfscope.sources.scratch import IterationCheckpoint, materialize

# `scaled` is the preconditioned residual: the residual divided by the system's diagonal.
STATE_SCHEMA = """scaled array<double>, direction array<double>, effect array<double>,
    error double, size double"""


@dataclass(frozen=True)
class Effects:
    """A fitted effects model.

    `products` holds (asin, n_values, effect). `customers`, if kept, holds (customer_id, effect).
    """

    mean: float
    products: DataFrame
    customers: DataFrame | None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Unseen products and customers have zero effect."""
        df = df.withColumn(output_col, F.lit(self.mean))
        for key, effects in (("asin", self.products), ("customer_id", self.customers)):
            df = (
                join_summary(df, effects.select(key, "effect"), key, "left")
                .withColumn(
                    output_col, F.col(output_col) + F.coalesce("effect", F.lit(0))
                )
                .drop("effect")
            )
        return df


def _init_solver_state(blocks: CustomerBlocks, shrinkage: float) -> DataFrame:
    """Return the initial state of each product block (`home`), with all effects at zero."""
    zeros = F.array_repeat(F.lit(0.0), F.size("residual"))
    scaled = F.zip_with(
        "residual", "n_values", lambda residual, n: residual / (n + shrinkage)
    )
    errors = F.zip_with(
        "residual", "stiffness", lambda residual, row_sum: F.abs(residual) / row_sum
    )
    norm_terms = F.zip_with(
        "residual", scaled, lambda residual, scaled_residual: residual * scaled_residual
    )
    return blocks.homes.select(
        "home",
        scaled.alias("scaled"),
        zeros.alias("direction"),
        zeros.alias("effect"),
        F.array_max(errors).alias("error"),
        F.aggregate(norm_terms, F.lit(0.0), lambda acc, x: acc + x).alias("size"),
    )


def _take_solver_step(
    blocks: CustomerBlocks,
    state: DataFrame,
    shrinkage: float,
    residual_norm_sq: float,
    direction_norm_sq: float,
) -> DataFrame:
    """Take one conjugate gradient step to the minimum along `direction`.

    `direction_norm_sq` is the squared norm of the direction, weighted by the system's diagonal.
    """

    def update_block(block: SimpleNamespace, explained, cross_term: float) -> dict:
        diagonal = block.n_values + shrinkage
        step_size = residual_norm_sq / (direction_norm_sq - cross_term)
        scaled = block.scaled - step_size * (block.direction - explained / diagonal)
        residual = scaled * diagonal
        return {
            "scaled": scaled,
            "direction": block.direction,
            "effect": block.effect + step_size * block.direction,
            "error": (abs(residual) / block.stiffness).max(initial=0.0),
            "size": (residual * scaled).sum(),
        }

    return blocks.round_trip(
        state.drop("error", "size"), "direction", update_block, STATE_SCHEMA
    )


def _solve(blocks: CustomerBlocks, shrinkage: float, tolerance: float) -> DataFrame:
    """Iterate until every `effect` is within `tolerance` and return each product block's state."""
    metric_exprs = {
        "error": F.coalesce(F.max("error"), F.lit(0.0)),
        "size": F.sum("size"),
    }
    checkpoint = IterationCheckpoint()
    prev_residual_norm_sq = math.inf
    direction_norm_sq = 0.0
    state = _init_solver_state(blocks, shrinkage)
    error, residual_norm_sq = state.agg(*metric_exprs.values()).first()
    while error > tolerance:
        beta = residual_norm_sq / prev_residual_norm_sq
        direction = F.zip_with(
            "scaled", "direction", lambda scaled, prev: scaled + beta * prev
        )
        # The residual is orthogonal to the previous direction, so their squared norms add up.
        direction_norm_sq = residual_norm_sq + beta**2 * direction_norm_sq
        next_state = _take_solver_step(
            blocks,
            state.withColumn("direction", direction),
            shrinkage,
            residual_norm_sq,
            direction_norm_sq,
        )
        state, metrics = checkpoint.save(next_state, **metric_exprs)
        error, residual_norm_sq, prev_residual_norm_sq = (
            metrics["error"],
            metrics["size"],
            residual_norm_sq,
        )
    return state


def fit_effects(
    reviews: DataFrame,
    value: Column,
    shrinkage: float,
    tolerance: float,
    default: float = 0.0,
    keep_customers: bool = True,
) -> Effects:
    """Fit the non-null `value` until every effect is within `tolerance` of the exact solution.

    Customer effects follow from the product effects, which leaves a linear system in the products
    alone. It is solved by preconditioned conjugate gradients, with one pass over the reviews per
    iteration. A product's `stiffness` is its row sum in that system. As the system is diagonally
    dominant, the largest ratio of residual to row sum bounds every error.

    `default` is used as the mean if there are no values. `keep_customers` also materializes the
    customer effects, which are only needed for predictions.
    """
    values = reviews.select("asin", "customer_id", value.cast("double").alias("value"))
    values = values.filter(F.isnotnull("value"))
    n_values, mean = values.agg(
        F.count("*"), F.coalesce(F.avg("value"), F.lit(default))
    ).first()
    with customer_blocks(
        values.filter(F.isnotnull("asin")), n_values, mean, shrinkage
    ) as blocks:
        fitted = _solve(blocks, shrinkage, tolerance)
        customers = (
            materialize(blocks.customer_effects(fitted)) if keep_customers else None
        )
        return Effects(mean, materialize(blocks.product_effects(fitted)), customers)
