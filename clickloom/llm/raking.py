"""Iterative proportional fitting (raking) of sampling probabilities, over a table of any size.

A probability is the product of one factor per category, capped at 1. The values named in the
targets form a contingency table of bounded size, which is raked in memory. Values whose weights are
listed in a DataFrame, such as millions of small sources, share one category of that table, and
Spark then scales each to its own target. The two steps alternate until the probabilities converge,
so the result does not depend on which values are named and which are listed.
"""

from collections.abc import Mapping, Sequence
from math import prod
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import lookup_join
from clickloom.scratch import IterationCheckpoint, materialize

# The table of named values is collected and broadcast. Its size depends only on the targets.
MAX_CELLS = 1_000_000
# In-memory sweeps stop when all targets are met, and Spark passes when the token counts converge.
_MAX_SWEEPS, _SWEEP_TOLERANCE = 1000, 1e-9
_MAX_PASSES, _PASS_TOLERANCE = 100, 1e-4
# Prevents the factors from diverging when a target is infeasible.
_MAX_FACTOR = 1e12


class Target(NamedTuple):
    """Relative `weights` for a column's named values, including None, and for all `others`.

    `others` is either the combined weight of all remaining values, or a DataFrame of any size with
    one `weight` per `value`. Values without a finite, positive weight there are not sampled.
    """

    weights: Mapping[Any, float]
    others: float | DataFrame = 0.0

    @property
    def lists_others(self) -> bool:
        """Whether `others` is a DataFrame of per-value weights."""
        return isinstance(self.others, DataFrame)

    def category_weights(self) -> np.ndarray:
        """Return the combined weight of `others` (zero if listed), then each named value's weight."""
        others_weight = 0 if self.lists_others else self.others
        weights = np.array([others_weight, *self.weights.values()], np.float64)
        if not np.isfinite(weights).all() or (weights < 0).any():
            raise ValueError(f"weights must be finite and not negative: {self}")
        return weights

    def category(self, value: Column) -> Column:
        """Return the index of a value in `category_weights`."""
        indices = {
            named_value: index for index, named_value in enumerate(self.weights, 1)
        }
        null_index = F.when(value.isNull(), indices.pop(None, 0))
        if not indices:
            return null_index.otherwise(0)
        index_map = F.map_from_arrays(
            F.lit(list(indices)), F.lit(list(indices.values()))
        )
        return F.coalesce(null_index, F.try_element_at(index_map, value), F.lit(0))


def fit_probabilities(
    totals: DataFrame, targets: Mapping[str, Target], token_share: float
) -> DataFrame:
    """Fit a `probability` for each `combination` (a struct of category values) from its `tokens`."""
    margins = [_Margin(index, *item) for index, item in enumerate(targets.items())]
    shape = [len(margin.weights) for margin in margins]
    if not shape or prod(shape) > MAX_CELLS:
        raise ValueError(
            f"named values must span 1 to {MAX_CELLS} combinations, not {shape}"
        )
    token_budget = token_share * _sum_column(totals, F.col("tokens"))

    df = totals.withColumn("factor", F.lit(float(token_share)))
    for margin in margins:
        df = margin.attach(df)
    listed_margins = [margin for margin in margins if margin.target.lists_others]
    for margin in listed_margins:
        margin.set_goals(df, token_budget)

    probability = F.least("factor", F.lit(1.0))
    checkpoint = None
    for _ in range(_MAX_PASSES):
        df = _rake_named_values(
            df.withColumn("before", probability), margins, token_budget
        )
        for margin in listed_margins:
            df = margin.scale_listed(df)
        previous_checkpoint = checkpoint
        checkpoint = IterationCheckpoint(df)
        if previous_checkpoint:
            previous_checkpoint.release()
        df = checkpoint.rows
        token_delta = F.col("tokens") * F.abs(probability - F.col("before"))
        if (
            not listed_margins
            or _sum_column(df, token_delta) <= _PASS_TOLERANCE * token_budget
        ):
            break
    return df.select("combination", probability.alias("probability"))


def rake(
    tokens: np.ndarray,
    factors: np.ndarray,
    categories: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    token_budget: float,
) -> np.ndarray:
    """Scale the cell `factors` so that, capped at 1, they sample `token_budget` in the target shares.

    Cells with a zero factor are excluded. If dimensions conflict, the later one takes precedence.
    """
    target_marginals = [
        _allocate_capped(
            dim_weights,
            np.bincount(codes, tokens * (factors > 0), len(dim_weights)),
            token_budget,
        )
        for codes, dim_weights in zip(categories, weights)
    ]
    for _ in range(_MAX_SWEEPS):
        max_error = 0.0
        for codes, target in zip(categories, target_marginals):
            marginal = np.bincount(codes, tokens * np.minimum(factors, 1), len(target))
            corrections = np.divide(
                target, marginal, out=np.ones(len(target)), where=marginal > 0
            )
            clipped = np.clip(
                factors * corrections[codes], 1 / _MAX_FACTOR, _MAX_FACTOR
            )
            factors = np.where(factors > 0, clipped, 0)
            max_error = max(max_error, np.abs(marginal - target).max())
        if max_error <= _SWEEP_TOLERANCE * token_budget:
            break
    return factors


class _Margin:
    """One dimension of a fit, and the columns that it adds to the fitted table."""

    def __init__(self, index: int, dimension: str, target: Target):
        self.target = target
        self.weights = target.category_weights()
        self._dimension = dimension
        self._value = f"value{index}"
        self._weight = f"weight{index}"
        self.category = target.category(F.col(self._value))
        self._goals: DataFrame | None = None

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the value and weight columns, and zero the factor of rows with no positive weight."""
        df = df.withColumn(self._value, F.col("combination")[self._dimension])
        weight = F.lit(self.weights.tolist())[self.category]
        if self.target.lists_others:
            listed_weights = self.target.others.filter(F.col("weight") < float("inf"))
            listed_weights = listed_weights.select("value", "weight").toDF(
                self._value, self._weight
            )
            df = lookup_join(df, listed_weights, [self._value], "left")
            weight = F.when(self.category > 0, weight).otherwise(F.col(self._weight))
        factor = F.when(weight > 0, F.col("factor")).otherwise(0.0)
        return df.withColumns({self._weight: weight, "factor": factor})

    def set_goals(self, df: DataFrame, token_budget: float) -> None:
        """Set each listed value's token target, and weight their shared category to match the sum."""
        is_listed = (self.category == 0).alias("is_listed")
        weight = F.col(self._weight)
        by_value = df.filter(F.col("factor") > 0).groupBy(
            self._value, weight, is_listed
        )
        capacities = materialize(by_value.agg(F.sum("tokens").alias("available")))
        tokens_per_weight = _solve_tokens_per_weight(capacities, weight, token_budget)
        self._goals = capacities.filter("is_listed").select(
            self._value,
            "available",
            F.least("available", tokens_per_weight * weight).alias("goal"),
        )
        self.weights[0] = _sum_column(self._goals, F.col("goal")) / (
            tokens_per_weight or 1
        )

    def scale_listed(self, df: DataFrame) -> DataFrame:
        """Scale each listed value towards its target. Fully sampled values saturate in one step."""
        expected_tokens = F.sum(F.col("tokens") * F.least("factor", F.lit(1.0))).alias(
            "taken"
        )
        marginals = lookup_join(
            df.groupBy(self._value).agg(expected_tokens), self._goals, [self._value]
        )
        scale = F.when(
            F.col("goal") < F.col("available"), F.try_divide("goal", "taken")
        )
        scales = marginals.select(
            self._value, scale.otherwise(_MAX_FACTOR).alias("scale")
        )
        scaled_factor = F.least(
            F.col("factor") * F.coalesce("scale", F.lit(1.0)), F.lit(_MAX_FACTOR)
        )
        joined = lookup_join(df, scales, [self._value], "left")
        return joined.withColumn("factor", scaled_factor).drop("scale")


def _rake_named_values(
    df: DataFrame, margins: Sequence[_Margin], token_budget: float
) -> DataFrame:
    """Rake the table of named values on the driver.

    Capped rows cannot contribute more tokens, so they are aggregated separately.
    """
    shape = [2, *(len(margin.weights) for margin in margins)]
    cell_id = (F.col("factor") > 1).cast("long")
    for margin in margins:
        cell_id = cell_id * len(margin.weights) + margin.category
    min_factor = F.min("factor")
    mean_factor = F.try_divide(
        F.sum(F.col("tokens") * F.col("factor")), F.sum("tokens")
    )
    cells = df.groupBy(cell_id).agg(
        F.sum("tokens"), F.coalesce(F.when(min_factor <= 1, mean_factor), min_factor)
    )
    cell_ids, tokens, factors = (
        np.array(sorted(cells.collect()), np.float64).reshape(-1, 3).T
    )

    cell_ids = cell_ids.astype(np.int64)
    _, *categories = np.unravel_index(cell_ids, shape)
    raked_factors = rake(
        tokens,
        factors,
        categories,
        [margin.weights for margin in margins],
        token_budget,
    )
    scales = pa.table(
        {"cell": cell_ids, "scale": raked_factors / np.where(factors > 0, factors, 1)}
    )
    broadcast_scales = F.broadcast(df.sparkSession.createDataFrame(scales))
    joined = df.join(broadcast_scales, cell_id == F.col("cell"))
    return joined.withColumn("factor", F.col("factor") * F.col("scale")).drop(
        "cell", "scale"
    )


def _allocate_capped(
    weights: np.ndarray, available: np.ndarray, token_budget: float
) -> np.ndarray:
    """Allocate `token_budget` by weight, capping at `available` and redistributing the excess."""
    exhausted = available == 0
    while True:
        remaining_weight = weights[~exhausted].sum() or 1
        allocations = (
            weights * (token_budget - available[exhausted].sum()) / remaining_weight
        )
        over_capacity = ~exhausted & (allocations > available)
        if not over_capacity.any():
            return np.where(exhausted, available, allocations)
        exhausted |= over_capacity


def _solve_tokens_per_weight(
    capacities: DataFrame, weight: Column, token_budget: float
) -> float:
    """Find the tokens per unit weight that meet `token_budget`, capping each value at `available`."""
    rate = 0.0
    while True:
        exhausted = F.col("available") <= rate * weight
        sums = F.sum(F.when(exhausted, F.col("available"))), F.sum(
            F.when(~exhausted, weight)
        )
        capped_tokens, remaining_weight = capacities.agg(*sums).first()
        next_rate = (
            (token_budget - (capped_tokens or 0)) / remaining_weight
            if remaining_weight
            else 0
        )
        if next_rate <= rate * (1 + _SWEEP_TOLERANCE):
            return rate
        rate = next_rate


def _sum_column(df: DataFrame, column: Column) -> float:
    return df.agg(F.sum(column)).first()[0] or 0
