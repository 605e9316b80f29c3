import re
from itertools import chain

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from siptally.llm.batches import with_computed_columns, text_slices
from siptally.llm.words import Words
from tests.helpers import physical_plan
from tests.llm.corpus import lower_ascii, make_numbered_documents, split_words

TEXTS = st.lists(st.none() | st.text("aAbé語 \t\n\x00,.", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    flat_words = list(chain(*expected))
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in words.to_arrow().to_pylist()] == flat_words
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(flat_words)) == len(set(zip(flat_words, hashes)))


@given(TEXTS)
@settings(deadline=None)
def test_configured_punctuation_is_split_into_separate_words(texts):
    words = Words(pa.array(texts, pa.string()), lower=True, lone=b",.")
    expected = [
        w for text in texts for w in re.findall(r"[,.]|[^ \t\n,.]+", lower_ascii(text))
    ]
    assert [word.decode() for word in words.to_arrow().to_pylist()] == expected


def test_long_word_hashes_depend_on_byte_values_and_order():
    words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 999,
        "a" * 998 + "b",
    ]
    assert len(set(Words(pa.array(words)).hashes().tolist())) == 4


def test_text_slices_contain_each_row_exactly_once():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "", "d", "efg"]})
    slices = list(text_slices(batch, 4))
    assert len(slices) > 1 and pa.concat_batches(slices) == batch


def test_filter_does_not_duplicate_udf_evaluation(spark):
    docs = make_numbered_documents(spark, ["a", "a b"])
    counts_df = with_computed_columns(
        docs, lambda batch: {"n": Words(batch["text"]).counts}, "n int"
    )
    filtered_df = counts_df.filter("n > 1")
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert [tuple(row) for row in filtered_df.collect()] == [(1, "a b", 2)]
