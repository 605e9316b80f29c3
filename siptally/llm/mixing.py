"""Corpus sampling that matches target token proportions on several columns at once.

Targets for sources, languages and topics interact, since downsampling a source also downsamples
its languages. Iterative proportional fitting, or raking (Deming and Stephan, 1940), finds a factor
for each level of each column such that all marginals match simultaneously. A document's sampling
probability is the product of its factors, capped at 1.

Targets map each column to the weights of its levels, which are compared as strings. When weights
are a mapping, the ``None`` key covers null and all unlisted levels; without that key, they have
zero weight. When weights are a DataFrame, it has one ``level`` and ``weight`` row per level, for
any number of levels. Null is then an ordinary level, and missing levels have zero weight.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.functions.columns import sql_string
from siptally.llm.batches import temp_column_name
from siptally.llm.raking import (
    TOLERANCE,
    ArrayRaking,
    TableRaking,
    marginals,
    select_axis,
)
from siptally.llm.tables import store, store_with_metrics
from siptally.operators.joins import BROADCAST_BYTES, fits_broadcast, lookup_join
from siptally.sources.tables import create_local_table

Weights = Mapping[str | None, float] | DataFrame

_LEVEL_KEYS = ["axis", "key"]
# Floating-point sums of the same weights may differ by up to this ratio, depending on term order.
_ROUNDING_MARGIN = 1 + 1e-9


def tempered_weights(
    df: DataFrame, column: str, tokens_col: str, exponent: float = 0.5
) -> DataFrame:
    """Compute weights that flatten ``column``: each level's token count raised to ``exponent``."""
    sizes = df.groupBy(F.col(column).cast("string").alias("level"))
    sizes = sizes.agg(F.sum(_token_count(tokens_col)).alias("size")).filter("size > 0")
    return store(
        sizes.select("level", F.pow("size", exponent).alias("weight")), "weights"
    )


def _token_count(tokens_col: str) -> Column:
    return F.greatest(F.col(tokens_col).cast("bigint"), F.lit(0))


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(map(sql_string, values))}) AS array<string>)")


def _level_join_key(column: str, named_levels: Sequence[str] | None = None) -> Column:
    """Build the join key for a row's level; empty for null or a level not in ``named_levels``."""
    level = F.col(column).cast("string")
    has_key = (
        level.isNotNull()
        if named_levels is None
        else F.array_contains(_string_array_literal(named_levels), level)
    )
    return F.when(has_key, F.concat(F.lit("="), level)).otherwise("")


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling rates.

    Attributes:
        named: The levels listed in each column's weight mapping, or ``None`` for a DataFrame.
        factors: The ``factor`` for each ``key`` and ``axis`` (the index of the target column).
            It is infinite for a level that is kept in full.
        budget: The expected number of tokens in a sample.
        error: The largest fraction of the sample that would have to change level for any one
            column to meet its targets; close to 0 unless the targets conflict.
        memory_bytes: The broadcast size threshold for a column's factors.
    """

    named: Mapping[str, Sequence[str] | None]
    factors: DataFrame
    budget: float
    error: float
    memory_bytes: int = BROADCAST_BYTES

    def sample(
        self, docs: DataFrame, seed: int = 0, identity: Column | None = None
    ) -> DataFrame:
        """Add each row's sampling ``probability`` and a ``selected`` flag.

        Rows are shuffled only when a column's factors are too large to broadcast.
        Sampling uses a hash of ``identity``, which defaults to ``doc_id`` and ``text``, so reruns
        select the same rows and duplicate rows are kept or dropped together.
        Empty input gives empty output. Other columns are preserved unless an output column has the
        same name.
        """
        identity = F.xxhash64("doc_id", "text") if identity is None else identity
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(identity, F.lit(seed)), 11) / 2.0**53
        )
        keys = _keys(self.named)
        df = docs.select(
            F.struct("*").alias("row"), uniform_draw.alias("draw"), *keys.values()
        )
        for axis, (key, named_levels) in enumerate(zip(keys, self.named.values())):
            factors = select_axis(self.factors, axis, f"factor AS factor_{axis}")
            if named_levels is None:
                df = lookup_join(df, factors, [key], "left", self.memory_bytes)
            else:
                df = df.withColumn(
                    f"factor_{axis}", _lookup_factor(dict(factors.collect()), key)
                )
        product = math.prod(F.col(f"factor_{axis}") for axis in range(len(keys)))
        # A missing factor drops the row. Otherwise an infinite one keeps it, even if another is 0.
        rate = F.least(F.nanvl(F.coalesce(product, F.lit(0.0)), F.lit(1.0)), F.lit(1.0))
        temp_col = temp_column_name()
        result = F.struct(
            rate.alias("probability"), (F.col("draw") < rate).alias("selected")
        )
        output_cols = {
            field: F.col(temp_col)[field] for field in ("probability", "selected")
        }
        return (
            df.select("row.*", result.alias(temp_col))
            .withColumns(output_cols)
            .drop(temp_col)
        )


def _keys(named_levels: Mapping[str, Sequence[str] | None]) -> dict[str, Column]:
    return {
        f"key_{i}": _level_join_key(c, named_levels[c]).alias(f"key_{i}")
        for i, c in enumerate(named_levels)
    }


def _lookup_factor(factors: Mapping[str, float], key: str) -> Column:
    values = _string_array_literal([str(factor) for factor in factors.values()]).cast(
        "array<double>"
    )
    return F.try_element_at(
        F.map_from_arrays(_string_array_literal(list(factors)), values), F.col(key)
    )


def calibrate(
    df: DataFrame,
    targets: Mapping[str, Weights],
    tokens_col: str,
    budget: float | None = None,
    memory_bytes: int = BROADCAST_BYTES,
) -> Mixture:
    """Fit sampling rates by raking ``tokens_col`` to ``targets``, for a sample of ``budget`` tokens.

    A level too small to fill its share of the budget is kept in full, and the shortfall is
    redistributed to the column's other levels in proportion to their weights. The sample exceeds
    the budget only if the fully kept levels of all columns together exceed it. Without a budget,
    the proportions are matched exactly, so the scarcest level determines the sample size.

    Null and negative token counts are treated as 0. A level with no tokens cannot be sampled, and
    its weight is redistributed to the others. Empty input gives a mixture that selects nothing.

    Token counts per combination of levels are raked in memory up to ``memory_bytes``, and with
    Spark joins above that. Both implementations run the same algorithm.
    """
    spark = df.sparkSession
    weights = _weight_table(spark, targets)
    named_levels = {
        column: (
            None
            if isinstance(target, DataFrame)
            else [str(n) for n in target if n is not None]
        )
        for column, target in targets.items()
    }
    keys = list(_keys(named_levels))
    cells = df.groupBy(*_keys(named_levels).values()).agg(
        F.sum(_token_count(tokens_col)).alias("supply")
    )
    for axis, key in enumerate(keys):
        cells = lookup_join(
            cells, select_axis(weights, axis), [key], "left_semi", memory_bytes
        )
    cells, (cell_count,) = store_with_metrics(
        cells.filter("supply > 0"), "cells", F.count("*")
    )
    if not cell_count:
        return Mixture(
            named_levels,
            create_local_table(spark, [], "axis int, key string, factor double"),
            0,
            0,
        )

    levels = store(marginals(cells, keys, "stock").join(weights, _LEVEL_KEYS), "levels")
    if budget is None:
        levels = _exact_goals(levels)
    else:
        levels = _redistribute_shortfall(levels, len(keys), budget)
        for axis, key in enumerate(keys):
            downsampled_levels = select_axis(levels.filter("NOT whole"), axis)
            cells = lookup_join(
                cells, downsampled_levels, [key], "left_semi", memory_bytes
            )
        cells = store(cells, "cells")
        levels = _remaining_goals(
            levels, marginals(cells, keys, "free"), len(keys), budget
        )
    fits_in_memory = fits_broadcast(cells, memory_bytes) and fits_broadcast(
        levels, memory_bytes
    )
    raking = (ArrayRaking if fits_in_memory else TableRaking)(cells, levels, keys)
    best_fit = None
    for step in range(20 if budget is None else 1):
        factors, expected_tokens, error = raking.fit(0.9**step)
        # Accept a smaller sample only if it is clearly closer to the targets.
        if best_fit is None or error < 0.9 * best_fit[-1]:
            best_fit = factors, expected_tokens, error
        if error < TOLERANCE:
            break
    factors, expected_tokens, error = best_fit
    table = raking.table(factors).selectExpr(
        *_LEVEL_KEYS, "if(whole, double('inf'), factor) AS factor"
    )
    return Mixture(
        named_levels, store(table, "factors"), expected_tokens, error, memory_bytes
    )


def _weight_table(spark: SparkSession, targets: Mapping[str, Weights]) -> DataFrame:
    """Return the positive weights of all columns as rows of ``axis``, ``key`` and ``weight``."""
    if not targets:
        raise ValueError("need targets for at least one column")
    tables = []
    for axis, weights in enumerate(targets.values()):
        if not isinstance(weights, DataFrame):
            entries = [
                (None if n is None else str(n), float(w)) for n, w in weights.items()
            ]
            weights = create_local_table(spark, entries, "level string, weight double")
        columns = F.lit(axis), _level_join_key("level"), F.col("weight").cast("double")
        tables.append(weights.select(*columns).toDF(*_LEVEL_KEYS, "weight"))
    table = reduce(DataFrame.union, tables)
    table, (negative_count,) = store_with_metrics(
        table, "weights", F.expr("count_if(weight < 0)")
    )
    if negative_count:
        raise ValueError("weights must not be negative")
    return table.filter("weight > 0")


def _by_axis(values: Mapping[int, float]) -> Column:
    """Look up the value for each level's ``axis``."""
    return F.array(*(F.lit(float(values[axis])) for axis in sorted(values)))[
        F.col("axis")
    ]


def _exact_goals(levels: DataFrame) -> DataFrame:
    """Add token goals proportional to the weights, as large as the scarcest level allows."""
    totals = dict(levels.groupBy("axis").sum("weight").collect())
    levels = levels.withColumn("share", F.col("weight") / _by_axis(totals))
    (sample_size,) = levels.selectExpr("min(stock / share)").first()
    return levels.selectExpr(
        "*", "false AS whole", "0 AS held", f"{sample_size!r}D * share AS goal"
    )


def _tokens_per_weight(
    levels: DataFrame, fixed_tokens: Column, budget: float
) -> dict[int, float]:
    """Return each axis's ``budget`` per unit of weight after subtracting ``fixed_tokens``.

    The remainder is split among levels where ``fixed_tokens`` is null. Axes with no such level are
    omitted.
    """
    remaining_budget = float(budget) - F.coalesce(F.sum(fixed_tokens), F.lit(0))
    scale = F.try_divide(
        remaining_budget, F.sum(F.when(fixed_tokens.isNull(), F.col("weight")))
    )
    return dict(levels.groupBy("axis").agg(scale.alias("unit")).dropna().collect())


def _redistribute_shortfall(levels: DataFrame, n_axes: int, budget: float) -> DataFrame:
    """Add each level's ``share`` of the sample, and flag undersized ones as ``whole`` (fully kept).

    Redistributing a shortfall raises the other targets, which can leave more levels undersized.
    """
    scales = dict.fromkeys(range(n_axes), 0.0)
    while True:
        target = F.col("weight") * _by_axis(scales)
        keep_all = F.col("stock") <= target
        new_scales = _tokens_per_weight(
            levels, F.when(keep_all, F.col("stock")), budget
        )
        updates = {
            axis: scale
            for axis, scale in new_scales.items()
            if scale > scales[axis] * _ROUNDING_MARGIN
        }
        if not updates:
            break
        scales |= updates
    (total_tokens,) = levels.filter("axis = 0").selectExpr("sum(stock)").first()
    share = F.least("stock", target) / float(min(budget, total_tokens) or 1)
    return levels.withColumns({"whole": keep_all, "share": share})


def _remaining_goals(
    levels: DataFrame, free_marginals: DataFrame, n_axes: int, budget: float
) -> DataFrame:
    """Add ``held`` (tokens in any column's fully kept levels) and the ``goal`` for the rest.

    If ``held`` exceeds a level's target, the excess is deducted from the column's other levels.
    """
    levels = levels.join(free_marginals, _LEVEL_KEYS, "left").withColumn(
        "held", F.expr("stock - nvl(free, 0)")
    )
    levels = store(levels.drop("free"), "levels")
    scales = dict.fromkeys(range(n_axes), math.inf)
    while True:
        goal = F.col("weight") * _by_axis(scales) - F.col("held")
        is_saturated = F.col("whole") | (goal <= 0)
        new_scales = _tokens_per_weight(
            levels, F.when(is_saturated, F.col("held")), budget
        )
        updates = {
            axis: scale
            for axis, scale in new_scales.items()
            if scale * _ROUNDING_MARGIN < scales[axis]
        }
        if not updates:
            return levels.withColumn("goal", F.when(is_saturated, 0.0).otherwise(goal))
        scales |= updates
