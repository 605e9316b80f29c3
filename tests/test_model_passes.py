"""Test the correctness and data transfer volume of models fitted in blocks."""

import json
import random
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF

from siptally.lexicon import Lexicon
from siptally.models import blocks, classifiers, regression
from siptally.models.topics import extract_topics
from siptally.session import build_session
from siptally.sources.tables import create_local_table
from tests.helpers import TERMS, assert_rows, collect_rows


def run_logged(job, folder):
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": folder.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.enabled": "false",
    }
    with build_session("local[2]", spark_conf) as spark:
        job(spark)


@pytest.fixture(scope="module")
def traffic(tmp_path_factory):
    """Yield a function that runs a job and returns ``(shuffle bytes, bytes sent to the driver)``.

    Each job runs in its own session in a separate process to keep its event log isolated.
    """

    def measure(job):
        log_dir = tmp_path_factory.mktemp("events")
        pool.submit(run_logged, job, log_dir).result()
        (event_log,) = log_dir.glob("local-*")
        events = map(json.loads, event_log.read_bytes().splitlines())
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        shuffle_bytes = sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        )
        return shuffle_bytes, sum(task["Result Size"] for task in tasks)

    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield measure


@pytest.mark.parametrize("classes", [2, 3])
def test_blockwise_regression_matches_mllib(spark, monkeypatch, classes):
    monkeypatch.setattr(blocks, "MAX_BLOCK_SIZE", 500)
    monkeypatch.setattr(regression, "BROADCAST_BYTES", 0)
    # Synthetic tokens: one appears in every row and the rest correlate with the row's class.
    rng, rows = random.Random(classes), []
    for _ in range(400):
        target = rng.randrange(classes)
        words = [f"w{rng.randrange(30) + 9 * target}" for _ in range(rng.randrange(5))]
        rows.append((rng.choice(["en", "es", None]), ["all", *words], target))
    schema = "lang string, tokens array<string>, target int"
    examples_df = create_local_table(spark, rows, schema)
    posts_df = create_local_table(spark, [*rows, ("fr", ["unseen"], 0)], schema)
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=4096, binary=True
    )
    mllib_lr = LogisticRegression(
        labelCol="target", maxIter=6, regParam=2 / len(rows), standardization=False
    )
    reference_df = mllib_lr.fit(hashing_tf.transform(examples_df)).transform(
        hashing_tf.transform(posts_df)
    )

    class_counts = [sum(row[2] == target for row in rows) for target in range(classes)]
    model = regression.fit_word_model(
        examples_df, class_counts, 4096, penalty=2, iterations=6
    )
    result = model.with_margins(reference_df.select("tokens", "probability")).collect()
    assert len(result) == 401
    for _, expected, margins in result:
        odds = np.exp(margins)
        assert odds / odds.sum() == pytest.approx(expected.toArray(), abs=1e-9)


def learn_categories(spark):
    examples_df = spark.range(40_000).selectExpr(
        "'en' AS lang",
        "string(id % 3) AS label",
        "array(string(id % 6)) AS unlisted_words",
    )
    predictions_df = classifiers.predict_category(examples_df, examples_df)
    assert predictions_df.filter("predicted = label").count() == 40_000


def test_category_gradients_are_not_collected_to_driver(traffic):
    _, result_bytes = traffic(learn_categories)
    # This many examples use 2 ** 18 hash buckets, so the limit is one gradient for one class.
    assert result_bytes < 8 * 2**18


def learn_senses(spark):
    examples_df = spark.range(40_000).selectExpr(
        "'en' AS lang", "id % 2 = 0 AS label", "string(id % 6) AS text"
    )
    scored_df = classifiers.score_sense(
        classifiers.train_sense_model(examples_df), examples_df
    )
    assert scored_df.filter("predicted = label").count() == 40_000


def test_sense_gradients_are_not_collected_to_driver(traffic):
    _, result_bytes = traffic(learn_senses)
    assert result_bytes < 8 * 2**18


@pytest.mark.parametrize("limit", [0, regression.BROADCAST_BYTES])
def test_saved_model_scores_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(regression, "BROADCAST_BYTES", limit)
    feature_index = HashingTF(numFeatures=4096).indexOf
    weight_rows = [
        (feature_index("hot"), [1.0, 2.0, 3.0]),
        (feature_index("tea"), [4.0, 0.0, -8.0]),
    ]
    weights_df = create_local_table(
        spark, weight_rows, "feature int, weights array<double>"
    )
    regression.WordModel(weights_df, 4096, [0.5, 0.0, -0.5]).save(str(tmp_path))

    token_rows = [(["hot", "tea", "hot"],), (["unseen"],)]
    model = regression.WordModel.load(spark, str(tmp_path))
    scored_df = model.with_margins(
        create_local_table(spark, token_rows * 2, "tokens array<string>")
    )
    assert_rows(
        scored_df.select("margins"), [([5.5, 2.0, -5.5],), ([0.5, 0.0, -0.5],)] * 2
    )


def make_synthetic_posts(spark, num_posts):
    """Generate posts in two languages, each with a drink and 20 words from a vocabulary of 100."""
    words_expr = (
        "concat_ws(' ', transform(sequence(1, 20), n -> 'w' || pmod(hash(id, n), 100)))"
    )
    return spark.range(num_posts).selectExpr(
        "id AS post_id",
        "if(id % 3 = 0, 'es', 'en') AS lang",
        f"array('café ', 'tea ', 'beer ')[int(id % 3)] || {words_expr} AS text",
    )


def learn_topics(iterations, spark):
    lexicon = Lexicon.from_rows(spark, TERMS)
    assert (
        len(
            extract_topics(
                make_synthetic_posts(spark, 5000), lexicon, 2, iterations
            ).collect()
        )
        == 6
    )


def test_topic_iteration_shuffles_less_than_one_byte_per_word(traffic):
    (one_pass_bytes, _), (three_pass_bytes, _) = (
        traffic(partial(learn_topics, iterations)) for iterations in (1, 3)
    )
    assert (three_pass_bytes - one_pass_bytes) / 2 < 5000 * 20


def test_topics_are_independent_of_block_size(spark, lexicon, monkeypatch):
    posts_df = make_synthetic_posts(spark, 200)
    expected = collect_rows(extract_topics(posts_df, lexicon, topics=3, iterations=2))
    monkeypatch.setattr(blocks, "MAX_BLOCK_SIZE", 1000)
    assert_rows(extract_topics(posts_df, lexicon, topics=3, iterations=2), expected)
