"""Block-partitioned feature rows for iterative training of models with per-feature parameters.

Rows are shuffled once into blocks of bounded size and cached on the executors. The model is also
distributed, sharded by feature. In each pass, a block receives the parameters for its distinct
features and returns one partial sum per feature, regardless of how often that feature occurs.
"""

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.sources.scratch import materialize

# Approximate block size limits, in feature occurrences. Within them, use one block per core.
MIN_BLOCK_SIZE, MAX_BLOCK_SIZE = 50_000, 2_000_000

_LANGUAGE_BUCKETS = 256

# Sentinel key for a block's or shard's local state; incoming messages are keyed by sender id.
_OWN = -1

Block = SimpleNamespace
Step = Callable[[Block, np.ndarray | None], np.ndarray]


class FeatureBlocks:
    """Distinct rows of ``lang`` and a non-empty integer array ``features``, split into blocks.

    A block stores its distinct ``features``, a ``columns`` index into them for every occurrence,
    and the ``starts`` and ``sizes`` of its rows within the occurrences. Other numeric columns also
    become attributes, with arrays flattened. A model is an RDD of ``(shard id, matrix)`` with one
    matrix row per feature. Use as a context manager to unpersist the cached RDDs on exit.
    """

    def __init__(self, df: DataFrame):
        with_block_ids, num_blocks = _assign_blocks(df)
        self._spark = df.sparkSession
        self._count = num_blocks
        self._kept = []
        serialized = (
            with_block_ids.repartition(num_blocks, "block")
            .groupBy("block")
            .applyInArrow(
                lambda table: _serialize_block(table, num_blocks),
                "block bigint, packed binary",
            )
        )
        blocks = serialized.rdd.map(
            lambda row: (row.block, (_OWN, pickle.loads(row.packed)))
        )
        self._blocks = self.keep(blocks.partitionBy(num_blocks))
        shard_features = self._blocks.flatMap(
            lambda item: _split_by_shard(item[0], item[1][1], item[1][1].features)
        )
        self._routes = self.keep(
            self.gather(shard_features).mapValues(
                lambda parts: (_OWN, _build_routing_table(parts))
            )
        )

    def __enter__(self) -> "FeatureBlocks":
        return self

    def __exit__(self, *_) -> None:
        for rdd in self._kept:
            rdd.unpersist()

    def keep(self, parts: RDD) -> RDD:
        """Persist ``parts`` until the context manager exits."""
        self._kept.append(parts.persist(StorageLevel.MEMORY_AND_DISK))
        return parts

    def gather(self, *parts: RDD) -> RDD:
        """Group ``(id, (key, value))`` into a dict per id; co-partitioned RDDs are not shuffled."""
        partitioned = (rdd.partitionBy(self._count) for rdd in parts)
        return reduce(RDD.union, partitioned).groupByKey(self._count).mapValues(dict)

    def sums(self, step: Step, model: RDD | None) -> RDD:
        """Run ``step`` on every block and sum the results into a new model.

        ``step`` takes a block and the rows of ``model`` for its features, and returns one row per
        feature. Any extra rows are totals, whose sums are appended to every shard's feature rows.
        """

        def run_step(item: tuple[int, dict]) -> Iterator[tuple]:
            block_id, parts = item
            block = parts.pop(_OWN)
            params = (
                np.vstack([parts[shard_id] for shard_id in sorted(parts)])
                if parts
                else None
            )
            return _split_by_shard(block_id, block, step(block, params))

        inputs = [self._blocks]
        if model is not None:
            inputs.append(self._with_routes(model).flatMap(_send_to_blocks))
        partial_sums = self.gather(*inputs).flatMap(run_step)
        return self.gather(self._routes, partial_sums).mapValues(_sum_partials)

    def table(self, model: RDD, name: str) -> DataFrame:
        """Materialize ``model`` as a DataFrame of ``feature`` and its parameter array ``name``."""
        shards = self._with_routes(model).values()
        rows = shards.flatMap(
            lambda shard: zip(shard[0].features.tolist(), shard[1].tolist())
        )
        schema = f"feature bigint, {name} array<double>"
        return materialize(
            self._spark.createDataFrame(rows, schema, verifySchema=False), name
        )

    def _with_routes(self, model: RDD) -> RDD:
        tagged = model.mapValues(lambda values: (0, values))
        return self.gather(self._routes, tagged).mapValues(
            lambda parts: (parts[_OWN], parts[0])
        )


def row_sums(
    block: Block, feature_values: np.ndarray, weights: np.ndarray | int = 1
) -> np.ndarray:
    """Sum ``feature_values`` over each row's feature occurrences, weighted by ``weights``."""
    occurrences = (values[block.columns] * weights for values in feature_values.T)
    return np.column_stack(
        [np.add.reduceat(values, block.starts) for values in occurrences]
    )


def feature_sums(
    block: Block, row_values: np.ndarray, weights: np.ndarray | int = 1
) -> np.ndarray:
    """Sum ``row_values`` over each feature's occurrences, weighted by ``weights``."""
    occurrences = (np.repeat(values, block.sizes) * weights for values in row_values.T)
    return np.column_stack(
        [np.bincount(block.columns, values) for values in occurrences]
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _assign_blocks(df: DataFrame) -> tuple[DataFrame, int]:
    """Replace ``lang`` with a ``block`` id, and return the result with the number of blocks.

    Languages share no features, so rows are range-partitioned by language bucket into equal blocks.
    """
    bucket_sql = f"pmod(xxhash64(lang), {_LANGUAGE_BUCKETS})"
    sizes = sorted(
        df.groupBy(F.expr(bucket_sql)).agg(F.sum(F.size("features"))).collect()
    )
    *starts, total = accumulate((size for _, size in sizes), initial=0)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(min(cores, total // MIN_BLOCK_SIZE), total // MAX_BLOCK_SIZE + 1)
    when_clauses = " ".join(
        f"WHEN {bucket_id} THEN {start} + pmod(lot, {size})"
        for (bucket_id, size), start in zip(sizes, starts)
    )
    block_sql = (
        f"CASE bucket {when_clauses} END div {total // num_blocks + 1}"
        if total
        else "0L"
    )
    hashed = df.withColumns(
        {"bucket": F.expr(bucket_sql), "lot": F.xxhash64("features")}
    )
    return (
        hashed.withColumn("block", F.expr(block_sql)).drop("lang", "bucket", "lot"),
        num_blocks,
    )


def _serialize_block(table: pa.Table, num_shards: int) -> pa.Table:
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    block_id = columns.pop("block")[0].as_py()
    sizes = columns["features"].value_lengths().to_numpy()
    flattened = {
        name: (values.flatten() if values.type.num_fields else values).to_numpy(False)
        for name, values in columns.items()
    }
    features, indices = np.unique(flattened.pop("features"), return_inverse=True)
    order = np.argsort(features % num_shards, kind="stable")
    block = Block(
        features=features[order],
        cuts=np.searchsorted(
            features[order] % num_shards, np.arange(num_shards), "right"
        ),
        columns=np.argsort(order).astype(np.int32)[indices],
        starts=np.cumsum(sizes) - sizes,
        sizes=sizes,
        **flattened,
    )
    return pa.table({"block": [block_id], "packed": [pickle.dumps(block)]})


def _split_by_shard(block_id: int, block: Block, values: np.ndarray) -> Iterator[tuple]:
    *parts, totals = np.split(values, block.cuts)
    return (
        (shard_id, (block_id, np.concatenate([part, totals])))
        for shard_id, part in enumerate(parts)
    )


def _build_routing_table(held: dict[int, np.ndarray]) -> SimpleNamespace:
    """Return a shard's distinct ``features`` and each block's indices into them (``places``)."""
    features = np.unique(np.concatenate(list(held.values())))
    indices = {
        block_id: features.searchsorted(held[block_id]).astype(np.int32)
        for block_id in sorted(held)
    }
    return SimpleNamespace(features=features, places=indices)


def _send_to_blocks(item: tuple) -> Iterator[tuple]:
    shard_id, (route, values) = item
    return (
        (block_id, (shard_id, values[indices]))
        for block_id, indices in route.places.items()
    )


def _sum_partials(parts: dict) -> np.ndarray:
    route = parts.pop(_OWN)
    sums = np.zeros((len(route.features), parts[min(parts)].shape[1]))
    totals = 0
    for block_id, indices in route.places.items():
        sums[indices] += parts[block_id][: len(indices)]
        totals += parts[block_id][len(indices) :]
    return np.vstack([sums, totals])
