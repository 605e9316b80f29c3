"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='siptally-')}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = make_scratch_path(spark, prefix)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, prefix: str, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Materialize ``df`` and return it with the aggregate ``metrics`` computed in the same pass."""
    observation = Observation()
    metric_names = [f"total_{index}" for index in range(len(metrics))]
    aliased_metrics = [
        metric.alias(name) for metric, name in zip(metrics, metric_names)
    ]
    materialized_df = materialize(df.observe(observation, *aliased_metrics), prefix)
    metric_values = observation.get
    return materialized_df, [metric_values[name] for name in metric_names]
