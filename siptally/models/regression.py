"""Logistic regression on hashed tokens, with weights and gradients sharded across executors.

The driver collects only a few aggregates per pass, regardless of dataset or vocabulary size.
"""

from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.models.blocks import (
    Block,
    FeatureBlocks,
    feature_sums,
    log_softmax,
    row_sums,
)
from siptally.models.descent import minimize
from siptally.operators.joins import lookup_join
from siptally.sources.scratch import materialize
from siptally.sources.tables import create_local_table

# Weights up to this size are broadcast for scoring; larger ones are joined.
BROADCAST_BYTES = 16 * 1024 * 1024

_SETTINGS = "slots int, intercepts array<double>"


@dataclass(frozen=True)
class WordModel:
    """A fitted model: ``weights`` per observed hash bucket (out of ``slots``) and ``intercepts``.

    Both hold one value per class. Binary models hold just one, for the second class's log odds.
    """

    weights: DataFrame
    slots: int
    intercepts: list[float]

    def save(self, path: str) -> None:
        """Write the model to ``path``, which must not already contain one."""
        self.weights.write.parquet(f"{path}/weights")
        row = (self.slots, self.intercepts)
        create_local_table(self.weights.sparkSession, [row], _SETTINGS).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordModel":
        """Load a model written by ``save``."""
        settings = spark.read.schema(_SETTINGS).parquet(f"{path}/settings").first()
        return cls(spark.read.parquet(f"{path}/weights"), *settings)

    def with_margins(self, df: DataFrame) -> DataFrame:
        """Add ``margins``, the log odds of each class, to rows with non-empty ``tokens``."""
        hashed = _with_features(df, self.slots)
        can_broadcast = 8 * self.slots * len(self.intercepts) <= BROADCAST_BYTES
        summed = (
            self._sum_in_place(hashed) if can_broadcast else self._sum_by_join(hashed)
        )
        margins = [
            F.zeroifnull(F.col("sums")[k]) + intercept
            for k, intercept in enumerate(self.intercepts)
        ]
        if len(margins) == 1:
            margins.insert(0, F.lit(0.0))
        return summed.select(*df.columns, F.array(margins).alias("margins"))

    def _sum_in_place(self, df: DataFrame) -> DataFrame:
        """Add each row's weight ``sums`` using a broadcast lookup array."""
        weight_table = self.weights.toArrow()
        num_outputs = len(self.intercepts)
        values = weight_table["weights"].combine_chunks().flatten().to_numpy()
        dense_weights = np.zeros((self.slots, num_outputs))
        dense_weights[weight_table["feature"].to_numpy()] = values.reshape(
            -1, num_outputs
        )
        broadcast_weights = df.sparkSession.sparkContext.broadcast(dense_weights)

        @F.arrow_udf("array<double>")
        def sum_weights(features: pa.Array) -> pa.Array:
            sizes = features.value_lengths().to_numpy()
            weights = broadcast_weights.value[features.flatten().to_numpy()]
            totals = np.add.reduceat(weights, np.cumsum(sizes) - sizes).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(totals) + 1, num_outputs), totals
            )

        return df.withColumn("sums", sum_weights("features"))

    def _sum_by_join(self, df: DataFrame) -> DataFrame:
        """Add weight ``sums`` using a join, computed once per 128-bit digest of the features."""
        digest = "struct(xxhash64(features), xxhash64(size(features), features))"
        keyed = df.withColumn("digest", F.expr(digest))
        distinct = keyed.select("digest", "features").distinct()
        occurrences = distinct.selectExpr("digest", "explode(features) AS feature")
        weighted = lookup_join(
            occurrences, self.weights, ["feature"], limit=BROADCAST_BYTES
        )
        sums = F.array(
            [F.sum(F.col("weights")[k]) for k in range(len(self.intercepts))]
        )
        summed = materialize(
            weighted.groupBy("digest").agg(sums.alias("sums")), "margins"
        )
        return lookup_join(keyed, summed, ["digest"], "left", BROADCAST_BYTES)


def fit_word_model(
    examples: DataFrame, sizes: list[int], slots: int, penalty: float, iterations: int
) -> WordModel:
    """Fit a model that predicts class index ``target`` from non-empty ``tokens`` in any ``lang``.

    ``sizes`` is the example count per class; there must be at least two classes, none empty.
    ``penalty`` is the L2 regularization strength (the precision of each weight's Gaussian prior).
    """
    distinct = (
        _with_features(examples, slots)
        .groupBy("lang", "features", F.col("target").cast("int").alias("targets"))
        .agg(F.expr("count(*) AS copies"))
    )
    with FeatureBlocks(materialize(distinct, "examples")) as blocks:
        state = _OptimizerState(blocks, sizes, penalty)
        mix = minimize(state.evaluate, iterations)
        weights = blocks.table(
            state.model(mix).mapValues(lambda model: model[:, 1:]), "weights"
        )
    weights = weights.withColumn("feature", F.col("feature").cast("int"))
    return WordModel(weights, slots, state.intercepts(mix).tolist())


def _with_features(df: DataFrame, slots: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=slots, binary=True
    )
    return hashing_tf.transform(df).withColumn(
        "features", F.unwrap_udt("features").indices
    )


class _OptimizerState:
    """Stores past gradients and evaluates the model and loss at any linear combination of them.

    Gradients use standardized features (zero mean, unit variance) for faster convergence.
    """

    def __init__(self, blocks: FeatureBlocks, sizes: list[int], penalty: float):
        self.blocks = blocks
        self.size = sum(sizes)
        self.penalty = penalty
        log_priors = np.log1p(sizes)
        self.start = (
            np.diff(np.log(sizes))
            if len(sizes) == 2
            else log_priors - log_priors.mean()
        )
        self.gradients: list[RDD] = []
        self.intercept_slopes = self.mean_margins = np.empty((0, len(self.start)))

    def intercepts(self, mix: np.ndarray) -> np.ndarray:
        return self.start + mix @ (self.intercept_slopes - self.mean_margins)

    def model(self, mix: np.ndarray) -> RDD:
        """Return each feature's document frequency followed by its weights."""
        return self.blocks.gather(*self.gradients).mapValues(
            partial(_combine_gradients, mix)
        )

    def evaluate(self, mix: np.ndarray) -> tuple[float, np.ndarray]:
        iteration, size = len(mix), self.size
        step = partial(_compute_block_gradient_sums, self.intercepts(mix), self.penalty)
        sums = self.blocks.sums(step, self.model(mix) if iteration else None)
        gradient = sums.mapValues(
            lambda values: (iteration, _build_gradient(values, size))
        )
        self.gradients.append(self.blocks.keep(gradient))
        shard_summaries = (
            self.blocks.gather(*self.gradients)
            .values()
            .map(_summarize_gradients)
            .collect()
        )
        totals, mean_margins, dot_products = zip(*shard_summaries)
        loss = totals[0][0]
        intercept_grads = totals[0][1:]
        self.intercept_slopes = np.vstack([self.intercept_slopes, intercept_grads])
        self.mean_margins = np.vstack([self.mean_margins, sum(mean_margins)])
        return loss, sum(dot_products) + self.intercept_slopes @ intercept_grads


def _compute_block_gradient_sums(
    intercepts: np.ndarray, penalty: float, block: Block, model: np.ndarray | None
) -> np.ndarray:
    """Return per-feature document frequency and gradients, then the loss and intercept gradients."""
    sample_weights = block.copies[:, None]
    doc_freq = feature_sums(block, sample_weights)
    if model is None:
        model = np.hstack([doc_freq, np.zeros((len(doc_freq), len(intercepts)))])
    weights = model[:, 1:]
    # Split each weight's penalty across blocks by their share of the feature's examples.
    penalty_grads = penalty * weights * doc_freq / model[:, :1]
    margins = row_sums(block, weights) + intercepts
    if len(intercepts) == 1:
        margins = np.hstack([np.zeros_like(margins), margins])
    log_probs = log_softmax(margins)
    one_hot = block.targets[:, None] == np.arange(margins.shape[1])
    errors = (sample_weights * (np.exp(log_probs) - one_hot))[:, -len(intercepts) :]
    loss = (penalty_grads * weights).sum() / 2 - (
        block.copies * log_probs[one_hot]
    ).sum()
    weight_grads = feature_sums(block, errors) + penalty_grads
    return np.vstack(
        [np.hstack([doc_freq, weight_grads]), np.append(loss, errors.sum(axis=0))]
    )


def _build_gradient(sums: np.ndarray, size: int) -> SimpleNamespace:
    doc_freq = sums[:-1, :1]
    weight_grads = sums[:-1, 1:] / size
    totals = sums[-1] / size
    stddevs = np.sqrt(doc_freq * (size - doc_freq) / size / (size - 1))
    scales = np.divide(1, stddevs, out=np.zeros_like(doc_freq), where=stddevs > 0)
    weight_grads = (weight_grads - doc_freq / size * totals[1:]) * scales
    mean_margin = (doc_freq / size * scales * weight_grads).sum(axis=0)
    return SimpleNamespace(
        held=doc_freq,
        scales=scales,
        slopes=weight_grads,
        totals=totals,
        mean_margin=mean_margin,
    )


def _combine_gradients(
    mix: np.ndarray, gradients: dict[int, SimpleNamespace]
) -> np.ndarray:
    combined = sum(
        coefficient * gradients[i].slopes for i, coefficient in enumerate(mix)
    )
    return np.hstack([gradients[0].held, combined * gradients[0].scales])


def _summarize_gradients(
    gradients: dict[int, SimpleNamespace],
) -> tuple[np.ndarray, ...]:
    latest = gradients[max(gradients)]
    dot_products = [
        (gradients[i].slopes * latest.slopes).sum() for i in sorted(gradients)
    ]
    return latest.totals, latest.mean_margin, np.array(dot_products)
