"""Helpers for running vectorised text functions in Spark tasks on size-bounded Arrow batches."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siptally.functions.columns import ColumnOrName
from siptally.session import apply_default_settings

SLICE_BYTES = 2 << 20

# Lower Spark's 64 MB default, since the executor and its Python worker both hold each batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(5 << 20)}

BatchFunction = Callable[[pa.RecordBatch], Mapping[str, Any]]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def text_slices(
    batch: pa.RecordBatch, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``limit`` bytes of ``text`` each, never splitting a single text."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    for start, stop in pairwise([0, *split_points, len(batch)]):
        yield batch.slice(start, stop - start)
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame, batch_fn: BatchFunction, schema: str, limit: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``batch_fn`` to each slice of ``df``. It may return any number of rows."""
    apply_default_settings(df.sparkSession, _SMALL_BATCH_CONF)
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch, limit):
                yield pa.RecordBatch.from_pydict(batch_fn(chunk), output_schema)

    return df.mapInArrow(map_batches, schema)


def with_computed_columns(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    input_cols: Sequence[ColumnOrName] = ("text",),
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` with the per-row results of ``batch_fn``.

    Only ``input_cols`` are sent to Python. The result is unpacked with a generator expression,
    because Spark would otherwise evaluate ``batch_fn`` twice when filtering on it.
    """
    apply_default_settings(df.sparkSession, _SMALL_BATCH_CONF)
    output_schema = arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_columns(values: pa.Array) -> pa.Array:
        chunks = text_slices(pa.RecordBatch.from_struct_array(values), limit)
        results = (
            pa.RecordBatch.from_pydict(batch_fn(chunk), output_schema)
            for chunk in chunks
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    temp_col = temp_column_name()
    computed = df.withColumn(temp_col, compute_columns(F.struct(*input_cols))).drop(
        *output_schema.names
    )
    return computed.select("*", F.inline(F.array(temp_col))).drop(temp_col)


class _PickleWithClasses:
    """Wrapper that unpickles as ``value``, using cloudpickle to include its class definitions."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each worker deserialises it once for all of its tasks."""
    return spark.sparkContext.broadcast(_PickleWithClasses(model))
