import random

from siptally.operators.sequences import with_previous_value
from siptally.sources.tables import create_local_table
from tests.helpers import assert_rows


def test_previous_value_propagates_across_partitions_of_hot_key(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows, expected, latest_by_key = [], [], {}
    for step in range(1200):
        key = rng.choice([5, 5, 5, rng.randrange(10)])
        # Give the hot key a run of nulls long enough to span entire partitions.
        is_null = rng.random() < 0.7 or (key == 5 and 200 < step < 900)
        value = None if is_null else step
        rows.append((key, step, value))
        expected.append((key, step, value, latest_by_key.get(key)))
        if value is not None:
            latest_by_key[key] = value
    rng.shuffle(rows)

    result_df = with_previous_value(
        create_local_table(spark, rows, "k int, step int, v int"), "k", ["step"], "v"
    )
    assert_rows(result_df, expected)
    partition_counts = (
        spark.read.parquet(*result_df.inputFiles()).groupBy("slice").count().collect()
    )
    assert max(size for _, size in partition_counts) < len(rows) / 4
