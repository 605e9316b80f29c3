"""Compare category coverage across the feeds that supply cubes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.operators.cube import filter_matched_cells, sum_counts
from siptally.operators.joins import lookup_join
from siptally.sources.scratch import materialize


def detect_category_gaps(cube: DataFrame, min_expected: float = 10) -> DataFrame:
    """Compare observed ``mentions`` with ``expected`` mentions per ``feed_id`` and category.

    Expected mentions are the feed's volume times each language's rate among feeds reporting the
    category. ``blind`` flags zero mentions where at least ``min_expected`` were expected.
    """
    cells = materialize(
        sum_counts(cube, ["feed_id", "lang", "drink_type"]), "feed-cells"
    )
    matched_cells = filter_matched_cells(cells)
    feed_keys = ["feed_id", "drink_type"]
    observed = sum_counts(matched_cells, feed_keys, "mentions")
    volumes = cells.drop("drink_type")
    rate_keys = ["lang", "drink_type"]
    exposure = sum_counts(volumes.join(observed, "feed_id"), rate_keys, "exposure")
    rates = exposure.join(sum_counts(matched_cells, rate_keys, "seen"), rate_keys)
    expected = (
        lookup_join(volumes, materialize(rates, "rates"), ["lang"])
        .groupBy(*feed_keys)
        .agg(F.expr("sum(double(count) * seen / exposure) AS expected"))
    )
    categories = matched_cells.agg(F.collect_set("drink_type")).scalar()
    return (
        sum_counts(cells, ["feed_id"], "volume")
        .withColumn("categories", categories)
        .withColumn("drink_type", F.explode("categories"))
        .join(observed, feed_keys, "left")
        .join(expected, feed_keys, "left")
        .select(*feed_keys, "mentions", "volume", "expected")
        .fillna(0, ["mentions", "expected"])
        .withColumn(
            "blind", (F.col("mentions") == 0) & (F.col("expected") >= min_expected)
        )
    )
