"""SparkSession factory and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Some streams keep per-post state, so use RocksDB to avoid holding it on the JVM heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **STREAM_DEFAULTS,
}


def apply_default_settings(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each setting in ``defaults`` that is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using ``DEFAULTS`` for keys not set by the cluster or ``settings``.

    The defaults do not affect results: every job returns the same rows in any session and
    time zone.
    """
    builder = SparkSession.builder.appName("siptally")
    # Capturing the Python call site of every column expression slows down plan construction.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    apply_default_settings(spark, DEFAULTS)
    return spark
