"""Coarse topic clustering, used to balance an unlabelled corpus by topic.

Each text is embedded by feature hashing its content words. The per-language mean is subtracted so
that the clusters do not simply reflect language, then spherical k-means runs over all documents.
Integer arithmetic keeps the result independent of how the rows are partitioned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.llm.arrays import from_lists, offsets_to_parent_indices, to_lists
from siptally.llm.batches import with_computed_columns
from siptally.llm.words import NOT_ALPHANUMERIC, Words

DIMENSIONS = 64

# Minimum content word length; shorter words are mostly stop words.
_CONTENT_BYTES = 5
_QUANTIZATION_SCALE = 127


def with_word_vectors(docs: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``vector`` for each full ``text``. Null or empty texts get zeros."""
    return with_computed_columns(docs, _embed, "n_words bigint, vector array<tinyint>")


def _embed(batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"], NOT_ALPHANUMERIC, lower=True)
    is_content_word = words.lengths >= _CONTENT_BYTES
    hashes = words.hashes()[is_content_word].view(np.int64)
    flat_indices = (
        offsets_to_parent_indices(words.bounds)[is_content_word] * DIMENSIONS
        + hashes % DIMENSIONS
    )
    vectors = np.bincount(flat_indices, np.sign(hashes), len(batch) * DIMENSIONS)
    quantized = _normalise_and_quantize(vectors.reshape(-1, DIMENSIONS)).ravel()
    offsets = DIMENSIONS * np.arange(len(batch) + 1)
    return {"n_words": words.counts, "vector": to_lists(quantized, offsets)}


def _normalise_and_quantize(vectors: np.ndarray) -> np.ndarray:
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return np.rint(_QUANTIZATION_SCALE * vectors / norms).astype(np.int64)


@dataclass(frozen=True)
class Topics:
    """Topic centroids and per-language mean vectors. The last mean covers all unlisted languages."""

    languages: Sequence[str]
    means: np.ndarray
    centres: np.ndarray

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a zero-based ``topic`` from ``lang`` and ``vector``, breaking ties by lowest index."""

        @F.arrow_udf("int")
        def topic(languages: pa.Array, vectors: pa.Array) -> pa.Array:
            return pa.array(self._place(languages, vectors)[1], pa.int32())

        return df.withColumn("topic", topic(F.col("lang").cast("string"), "vector"))

    def assign_texts(self, docs: DataFrame) -> DataFrame:
        """Like ``assign``, but compute ``topic`` from ``lang`` and ``text`` in one Python pass."""

        def assign_batch(batch: pa.RecordBatch) -> dict:
            return {"topic": self._place(batch["lang"], _embed(batch)["vector"])[1]}

        return with_computed_columns(
            docs,
            assign_batch,
            "topic int",
            ["text", F.expr("CAST(lang AS string) AS lang")],
        )

    def _place(self, languages: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, ...]:
        known_indices = pc.index_in(languages, pa.array(self.languages, languages.type))
        lang_indices = known_indices.fill_null(len(self.languages)).to_numpy()
        points = from_lists(vectors)[0].reshape(-1, DIMENSIONS).astype(np.int64)
        return (
            lang_indices,
            ((points - self.means[lang_indices]) @ self.centres.T).argmax(axis=1),
            points,
        )

    def refine(self, df: DataFrame) -> "Topics":
        """Run one k-means iteration. Each task emits only partial sums per language and topic."""
        shape = (len(self.means), len(self.centres), DIMENSIONS + 1)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, np.int64)
            for batch in batches:
                lang_indices, topics, points = self._place(
                    batch["lang"], batch["vector"]
                )
                np.add.at(
                    totals,
                    (lang_indices, topics),
                    np.insert(points, DIMENSIONS, 1, axis=1),
                )
            flat_indices = np.flatnonzero(totals)
            yield pa.record_batch(
                {"slot": flat_indices, "total": totals.ravel()[flat_indices]}
            )

        points = df.selectExpr("CAST(lang AS string) AS lang", "vector")
        partial_sums = points.mapInArrow(
            aggregate_partition, "slot bigint, total bigint"
        )
        totals = np.zeros(shape, np.int64)
        for flat_index, total in partial_sums.groupBy("slot").sum("total").collect():
            totals.flat[flat_index] = total
        sums, counts = totals[..., :-1], totals[..., -1:]
        means = np.rint(sums.sum(axis=1) / np.maximum(counts.sum(axis=1), 1)).astype(
            np.int64
        )
        centres = _normalise_and_quantize((sums - counts * means[:, None]).sum(axis=0))
        return replace(self, means=means, centres=centres)


def fit_topics(
    df: DataFrame, languages: Sequence[str], num_topics: int = 8, iterations: int = 4
) -> Topics:
    """Fit topics on the ``lang`` and ``vector`` columns, scanning ``df`` once per iteration."""
    centres = _normalise_and_quantize(
        np.random.default_rng(0).normal(size=(num_topics, DIMENSIONS))
    )
    model = Topics(
        languages, np.zeros((len(languages) + 1, DIMENSIONS), np.int64), centres
    )
    model = replace(model.refine(df), centres=centres)
    for _ in range(iterations):
        model = model.refine(df)
    return model
