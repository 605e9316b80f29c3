from collections import Counter

import pytest

from siptally.lexicon import (
    BILINGUAL,
    PUBLISHED,
    Lexicon,
    bilingual_lexicon,
    multilingual_lexicon,
)
from tests.helpers import TERMS, collect_rows


def test_every_language_has_24_entries(spark):
    entries = collect_rows(multilingual_lexicon(spark).entries)
    languages = "en es pt fr in tr ru it nl de".split()
    assert Counter(lang for lang, _, _ in entries) == dict.fromkeys(languages, 24)


def test_italian_latte_is_the_only_term_in_two_categories(spark):
    multi_category_terms = [
        (lang, term, categories)
        for lang, dictionary in multilingual_lexicon(spark).inline.items()
        for term, categories in dictionary.items()
        if len(categories) > 1
    ]
    assert multi_category_terms == [("it", "latte", ["coffee", "healthy drink"])]


def test_nonstandard_spellings_are_preserved(spark):
    dictionaries = multilingual_lexicon(spark).inline
    assert sum("chocalate" in dictionary for dictionary in dictionaries.values()) == 8
    assert {"виски’", "шоколадныйсок"} <= dictionaries["ru"].keys()
    assert {"beer", "wine"} <= dictionaries["fr"].keys()


def test_lexicon_can_be_filtered_by_category(spark):
    assert multilingual_lexicon(spark, ["tea"]).entries.count() == 10
    assert PUBLISHED.restrict(multilingual_lexicon(spark)).entries.count() == 150
    with pytest.raises(ValueError, match="soup"):
        multilingual_lexicon(spark, ["soup"])


def test_bilingual_and_restricted_lexicons_differ_by_one_spelling(spark):
    bilingual = set(collect_rows(bilingual_lexicon(spark).entries))
    restricted = set(
        collect_rows(BILINGUAL.restrict(multilingual_lexicon(spark)).entries)
    )
    assert len(bilingual) == 48
    assert bilingual - restricted == {("en", "healthyDrink", "chocolate")}
    assert restricted - bilingual == {("en", "healthyDrink", "chocalate")}


def test_only_small_lexicons_are_inlined(spark, lexicon):
    assert Lexicon(lexicon.rows, inline_limit=len(TERMS)).inline is not None
    assert Lexicon(lexicon.rows, inline_limit=len(TERMS) - 1).inline is None
    assert Lexicon.from_rows(spark, [("en", "tea", "a" * 2_000_000)]).inline is None


def test_rows_with_nulls_are_ignored(spark):
    assert (
        Lexicon.from_rows(spark, [("en", None, "tea"), (None, "tea", "tea")]).inline
        == {}
    )
