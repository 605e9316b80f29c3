"""Iterative proportional fitting (raking) of sampling rates capped at 1.

``cells`` has the available tokens (``supply``) for each combination of ``key_0``, ``key_1``, etc.
``levels`` has one row per ``axis`` and ``key``, with its target ``share`` of the sample, the tokens
retained for it outside the cells (``held``), and the tokens to sample from the cells (``goal``).
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.llm.tables import store
from siptally.operators.joins import hot_keys, salted_join

TOLERANCE = 1e-6

# Conflicting targets make the factors diverge; these bounds keep the arithmetic finite.
_MAX_FACTOR, _TINY = 1e30, 1e-100


def select_axis(levels: DataFrame, axis: int, *columns: str) -> DataFrame:
    """Select ``columns`` for one axis, with ``key`` aliased to ``key_<axis>`` to match the cells."""
    return levels.filter(F.col("axis") == axis).selectExpr(
        f"key AS key_{axis}", *columns
    )


def marginals(cells: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Sum ``supply`` by ``axis`` and ``key`` into ``output_col``."""
    exploded = cells.select(F.posexplode(F.array(*keys)).alias("axis", "key"), "supply")
    return exploded.groupBy("axis", "key").agg(F.sum("supply").alias(output_col))


class Raking(ABC):
    """Base class with the fitting loop shared by the array and DataFrame implementations."""

    def fit(
        self, goal_fraction: float = 1.0, max_iter: int = 300
    ) -> tuple[list, float, float]:
        """Scale each axis in turn to ``goal_fraction`` of its token goals.

        Returns the factors, the number of tokens retained and the error against the target shares.
        """
        factors = self._start()
        for _ in range(max_iter):
            for axis in range(len(factors)):
                factors[axis] = self._scale(factors, axis, goal_fraction)
            n_tokens, goal_error, share_error = self._measure(factors, goal_fraction)
            if goal_error <= TOLERANCE * n_tokens:
                break
        return factors, n_tokens, share_error / max(2 * n_tokens, _TINY)

    @abstractmethod
    def table(self, factors: list) -> DataFrame:
        """Return the levels with a ``factor`` column."""

    @abstractmethod
    def _start(self) -> list:
        """Return the initial factors for each axis: 1 where the goal is positive, otherwise 0."""

    @abstractmethod
    def _scale(
        self, factors: list, axis: int, goal_fraction: float
    ) -> np.ndarray | DataFrame:
        """Return the updated factors for one axis."""

    @abstractmethod
    def _measure(
        self, factors: list, goal_fraction: float
    ) -> tuple[float, float, float]:
        """Return the tokens retained and the maximum per-axis L1 goal and share errors, in tokens."""


class ArrayRaking(Raking):
    """NumPy raking for cells that fit in driver memory. Iterations trigger no Spark jobs."""

    def __init__(self, cells: DataFrame, levels: DataFrame, keys: Sequence[str]):
        self._spark = cells.sparkSession
        cell_table = cells.toArrow().sort_by([(key, "ascending") for key in keys])
        level_table = levels.toArrow().sort_by("key")
        self._levels = [
            level_table.filter(pc.field("axis") == axis) for axis in range(len(keys))
        ]
        self._supply = cell_table["supply"].to_numpy()
        self._slots = [
            pc.index_in(cell_table[key], axis_levels["key"].combine_chunks()).to_numpy()
            for key, axis_levels in zip(keys, self._levels)
        ]
        self._shares, self._held, self._goals = (
            [axis_levels[name].to_numpy() for axis_levels in self._levels]
            for name in ("share", "held", "goal")
        )

    def table(self, factors: list) -> DataFrame:
        levels = pa.concat_tables(self._levels).append_column(
            "factor", [np.concatenate(factors)]
        )
        return self._spark.createDataFrame(levels)

    def _start(self) -> list:
        return [(goals > 0).astype(float) for goals in self._goals]

    def _drawn(self, factors: list, axis: int) -> np.ndarray:
        rates = math.prod(
            factor[indices] for factor, indices in zip(factors, self._slots)
        )
        tokens = self._supply * np.minimum(rates, 1)
        return np.bincount(self._slots[axis], tokens, len(factors[axis]))

    def _scale(self, factors: list, axis: int, goal_fraction: float) -> np.ndarray:
        scale = (
            goal_fraction
            * self._goals[axis]
            / np.maximum(self._drawn(factors, axis), _TINY)
        )
        return np.minimum(factors[axis] * scale, _MAX_FACTOR)

    def _measure(
        self, factors: list, goal_fraction: float
    ) -> tuple[float, float, float]:
        sampled = [self._drawn(factors, axis) for axis in range(len(factors))]
        n_tokens = (sampled[0] + self._held[0]).sum()
        goal_error = max(
            np.abs(s - goal_fraction * goals).sum()
            for s, goals in zip(sampled, self._goals)
        )
        residuals = (
            s + held - n_tokens * share
            for s, held, share in zip(sampled, self._held, self._shares)
        )
        return (
            float(n_tokens),
            float(goal_error),
            float(max(np.abs(residual).sum() for residual in residuals)),
        )


class TableRaking(Raking):
    """Distributed raking for any input size. Each step joins and aggregates, salting skewed keys."""

    def __init__(self, cells: DataFrame, levels: DataFrame, keys: Sequence[str]):
        self._cells = cells
        self._levels = levels
        self._keys = keys
        self._hot = cells.agg(*map(hot_keys, keys)).first()

    def table(self, factors: list) -> DataFrame:
        return reduce(DataFrame.unionByName, factors)

    def _start(self) -> list:
        levels = self._levels.withColumn("factor", F.expr("CAST(goal > 0 AS double)"))
        return [levels.filter(F.col("axis") == axis) for axis in range(len(self._keys))]

    def _drawn(self, factors: list) -> DataFrame:
        cells = self._cells
        for axis, (key, skewed_keys) in enumerate(zip(self._keys, self._hot)):
            axis_factors = select_axis(factors[axis], axis, f"factor AS factor_{axis}")
            cells = salted_join(cells, axis_factors, [key], skewed_keys)
        rate = " * ".join(f"factor_{axis}" for axis in range(len(factors)))
        return cells.selectExpr(*self._keys, f"supply * least({rate}, 1D) AS supply")

    def _scale(self, factors: list, axis: int, goal_fraction: float) -> DataFrame:
        sampled_by_key = self._drawn(factors).groupBy(
            F.col(self._keys[axis]).alias("key")
        )
        levels = factors[axis].join(
            sampled_by_key.agg(F.expr("sum(supply) AS drawn")), "key", "left"
        )
        scale = goal_fraction * F.col("goal") / F.greatest("drawn", F.lit(_TINY))
        factor = F.least(F.col("factor") * scale, F.lit(_MAX_FACTOR))
        return store(levels.withColumn("factor", factor).drop("drawn"), "factors")

    def _measure(
        self, factors: list, goal_fraction: float
    ) -> tuple[float, float, float]:
        sampled = marginals(self._drawn(factors), self._keys, "drawn")
        levels = self._levels.join(sampled, ["axis", "key"], "left").fillna(0, "drawn")
        (n_tokens,) = levels.filter("axis = 0").selectExpr("sum(drawn + held)").first()
        errors = levels.groupBy("axis").agg(
            F.sum(F.abs(F.col("drawn") - goal_fraction * F.col("goal"))).alias(
                "missed"
            ),
            F.sum(F.abs(F.expr("drawn + held") - n_tokens * F.col("share"))).alias(
                "misplaced"
            ),
        )
        return n_tokens, *errors.selectExpr("max(missed)", "max(misplaced)").first()
