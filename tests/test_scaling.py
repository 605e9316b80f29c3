"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from siptally.operators.cube import mention_cube
from siptally.operators.joins import broadcast_if_small, hot_keys, salted_join
from siptally.plans.catalog import QUERIES
from siptally.sources.archive import read_posts
from siptally.sources.scratch import materialize_with_metrics
from tests.helpers import (
    assert_rows,
    make_log_line,
    optimized_plan,
    physical_plan,
    collect_rows,
    write_log,
)


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    ["prepared_posts", "term_matches", "tagged_posts", "sql_post_category_counts"],
)
def test_matching_uses_no_shuffle_join_or_python_udf(plan_of, name):
    assert not re.search("Exchange|Join|Python", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "mention_cube",
        "language_category_share",
        "hour_category_share",
        "weekday_clock_share",
        "post_share_intervals",
        "cleaned_language_share",
        "author_weighted_share",
        "category_context_words",
        "daily_mention_spikes",
        "misspelt_term_candidates",
        "tokenizer_recall_gain",
    ],
)
def test_posts_are_read_and_tokenized_once(spark, sample_dir, name):
    query = QUERIES[name](spark, sample_dir)
    plan = optimized_plan(query)
    assert (
        len(re.findall("Relation .*hashtags", plan))
        == plan.count("split(lower(text")
        == 1
    )
    assert not re.search("Cartesian|NestedLoop", physical_plan(query))


def test_scan_prunes_columns_and_pushes_down_language_filter(plan_of):
    (scan,) = re.findall("FileScan.*", plan_of("language_category_share"))
    assert "ReadSchema: struct<text:string,lang:string>" in scan
    assert "PushedFilters: [In(lang" in scan


@pytest.mark.parametrize(
    "name", ["sql_post_category_counts", "mentions_by_chosen_keys"]
)
def test_language_filter_is_pushed_down_to_scan(plan_of, name):
    assert "PushedFilters: [In(lang" in plan_of(name)


@pytest.fixture
def steps_of(plan_of, monkeypatch):
    """Capture the physical plans of a query's intermediate writes, followed by its result's plan."""
    plans = []

    def recording_init(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)

    def collect_plans(name):
        plans.append(plan_of(name))
        return plans

    return collect_plans


def find_file_scans(plans, pattern):
    return [
        scan
        for scan in re.findall("FileScan.*", "\n".join(plans))
        if re.search(pattern, scan)
    ]


@pytest.mark.parametrize(
    "name", ["mentions_per_post_by_language", "mentions_per_post_by_hour"]
)
def test_mentions_and_posts_are_counted_in_one_scan(steps_of, name):
    assert len(find_file_scans(steps_of(name), "posts.parquet")) == 1


def test_dictionaries_are_matched_in_one_scan_that_shuffles_only_counts(steps_of):
    (posts_plan,) = (
        plan for plan in steps_of("custom_dictionary_share") if "posts.parquet" in plan
    )
    assert (
        len(find_file_scans([posts_plan], "posts.parquet"))
        == posts_plan.count("split(lower(text")
        == 1
    )
    assert posts_plan.count("Exchange") == 1 and "post_id" not in posts_plan


def test_sort_includes_mentions_only_for_posts_with_null_offset(steps_of):
    null_offset_plan, sort_plan, result_plan = steps_of("hour_share_filled_offsets")
    assert find_file_scans(
        [null_offset_plan], r"IsNull\(user.utc_offset"
    ) and find_file_scans([result_plan], r"IsNotNull\(user.utc_off")
    assert "rangepartitioning" in sort_plan and not find_file_scans(
        [sort_plan], "ReadSchema.*text"
    )


def test_archive_to_reports_pushes_down_month_filter_and_reads_cubes_once(steps_of):
    plans = steps_of("archive_to_reports")
    assert len(find_file_scans(plans, "ReadSchema: struct<col:")) == 1
    assert find_file_scans(plans, r"StringStartsWith\(file_name,statuses.log.2014-07")


def test_vocabulary_is_normalized_once_and_joined_without_shuffle(plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of("tokenizer_recall_gain")
    (udf_node,) = re.findall("EvalPython.*", plan)
    assert "CASE WHEN (octet_length(form" in udf_node
    assert not re.search("(SortMerge|ShuffledHash)Join.*folded", plan)


def test_filters_on_parsed_fields_do_not_reparse_json(spark, tmp_path, lexicon):
    write_log(tmp_path, "2014-10-01", [make_log_line("tea")])
    plan = physical_plan(mention_cube(read_posts(spark, str(tmp_path)), lexicon))
    assert plan.count("StructField(created_at") == 1


def test_table_is_broadcast_only_within_size_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts = spark.range(1000)
    lookup = spark.range(100)
    assert "Broadcast" in physical_plan(facts.join(broadcast_if_small(lookup), "id"))
    assert "Broadcast" not in physical_plan(
        facts.join(broadcast_if_small(lookup, limit=99), "id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key_expr = "CASE WHEN id % 2 = 0 THEN 6 WHEN id % 101 > 0 THEN id END AS key"
    skewed_df = spark.range(30_000).selectExpr(key_expr, "id")
    lookup = spark.range(0, 30_000, 3).toDF("key")
    facts, (skewed_keys,) = materialize_with_metrics(
        skewed_df, "facts", hot_keys("key")
    )
    assert len(skewed_keys) == 1

    joined_df = salted_join(facts, lookup, ["key"], skewed_keys, how)
    assert_rows(joined_df, collect_rows(facts.join(lookup, "key", how)))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
