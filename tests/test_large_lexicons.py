"""Test that lexicon size affects only the query plan, not the results."""

import re
from functools import partial

import pytest

from siptally.lexicon import Lexicon
from siptally.operators.cube import mention_cube
from siptally.plans import inputs
from siptally.plans.catalog import QUERIES
from siptally.sources.tables import read_table
from tests import awkward_tables
from tests.helpers import assert_rows

STREAMS = [
    "stream_mention_cube",
    "stream_mention_feed",
    "stream_deleted_mentions",
    "stream_drink_sessions",
]


@pytest.fixture(scope="module")
def padded_dir(spark, tmp_path_factory):
    """Write the edge-case tables with 25,000 extra synthetic lexicon rows that match no post."""
    tables = awkward_tables.build_tables()
    padding = [("en", "tea", f"blend{i}") for i in range(25_000)]
    tables["drink_terms"] = tables["drink_terms"] + padding
    return awkward_tables.write(tmp_path_factory.mktemp("padded"), tables)


@pytest.mark.parametrize(
    "name", [*STREAMS, "sql_post_category_counts", "lexicon_bootstrap"]
)
def test_broadcast_lexicon_gives_same_results(
    spark, query_result, awkward_dir, padded_dir, name
):
    assert_rows(QUERIES[name](spark, padded_dir), query_result(name, awkward_dir)[1])


@pytest.mark.parametrize("name", STREAMS)
def test_joined_lexicon_gives_same_results(
    spark, query_result, awkward_dir, monkeypatch, name
):
    _, expected = query_result(name, awkward_dir)
    monkeypatch.setattr(
        inputs, "Lexicon", partial(Lexicon, inline_limit=0, broadcast_limit=0)
    )
    assert_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("broadcast_limit", [10**8, 0])
def test_tagging_does_not_shuffle_text_or_words(
    spark, configure, capsys, padded_dir, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lexicon = Lexicon(
        read_table(spark, padded_dir, "drink_terms"), broadcast_limit=broadcast_limit
    )
    mention_cube(read_table(spark, padded_dir, "posts"), lexicon).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert lexicon.inline is None and len(exchange_inputs) == (
        1 if broadcast_limit else 3
    )
    assert not re.search("text|words", " ".join(exchange_inputs))
