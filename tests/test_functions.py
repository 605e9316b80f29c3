from datetime import datetime

import pytest

from siptally.functions import clock, labels, numbers, text
from siptally.functions.columns import sql_string
from siptally.lexicon import CATEGORIES
from siptally.sources.tables import create_local_table


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against ``(*inputs, expected)`` cases."""

    def assert_column_values(column, schema, cases):
        input_df = create_local_table(spark, [case[:-1] for case in cases], schema)
        assert [row[0] for row in input_df.select(column).collect()] == [
            case[-1] for case in cases
        ]

    return assert_column_values


def test_tokenize_splits_on_single_spaces_only(check):
    cases = [
        ("Tea  TEA! ", ["tea", "", "tea!", ""]),
        ("a\nb\tc\u00a0d", ["a\nb\tc\u00a0d"]),
        ("ЧАЙ İ", ["чай", "i\u0307"]),
        ("", [""]),
        (None, None),
    ]
    check(text.tokenize("t"), "t string", cases)


def test_alternative_tokenizers_and_text_cleanup(check):
    check(text.tokenize("t", r"\s+"), "t string", [("A\n b", ["a", "b"])])
    check(
        text.phrase_words("t"), "t string", [(" Hot  tea ", ["hot", "tea"]), ("", [])]
    )
    check(
        text.word_tokens("t"),
        "t string",
        [("#Tea,e\u0301_7up☕", ["tea", "e\u0301", "7up"])],
    )
    check(
        text.strip_urls_and_handles("t"),
        "t string",
        [("@u1: tea HTTP://a.example/b", " : tea  ")],
    )


def test_fold_accents_removes_only_combining_marks(check):
    cases = [
        ("café", "cafe"),
        ("cafe\u0301", "cafe"),
        ("чай", "чаи"),
        ("ßıﬁ", "ßıﬁ"),
        (None, None),
    ]
    check(text.fold_accents("t"), "t string", cases)


def test_utc_hour_extracts_substring_without_parsing(check):
    cases = [
        ("Wed Oct 01 08:15:00 +0000 2014", "08"),
        ("Wed Oct 01 --:--:-- +0000 2014", "--"),
        ("a b c d", "d"),
        ("a:1 b c d e:2", "d"),
        ("a b c :15", None),
        ("Wed Oct 01", None),
        ("", None),
        (None, None),
    ]
    check(clock.utc_hour("t"), "t string", cases)


def test_local_hour_floors_the_offset_and_wraps(check):
    cases = [
        ("02", -12600, 22),
        ("12", 19800, 17),
        ("23", 3600, 0),
        ("00", -1, 23),
        ("2147483647", 3600, 8),
        ("+0000", 0, None),
        ("08", None, None),
    ]
    check(clock.local_hour("h", "o"), "h string, o int", cases)


def test_parse_created_at_requires_valid_timestamp_in_exact_format(check):
    cases = [
        ("Mon Oct 19 00:30:00 +0000 2014", datetime(2014, 10, 19, 0, 30)),
        ("Mon Feb 29 23:59:59 +0000 2016", datetime(2016, 2, 29, 23, 59, 59)),
        ("Mon Feb 29 00:00:00 +0000 2014", None),
        ("Mon Oct 19 23:59:60 +0000 2014", None),
        ("Lun Oct 19 00:30:00 +0000 2014", None),
        ("Mon Oct 19 00:30:00 +0000 0000", None),
        ("Mon Oct 19 00:30:00 +0000 2014 ", None),
    ]
    check(clock.parse_created_at("t"), "t string", cases)


def test_numbers_are_parsed_strictly(check):
    invalid_cases = [
        (value, None) for value in ("+1", " 1", "1\n", "1.0", "١", "", None)
    ]
    check(
        numbers.strict_int("t"),
        "t string",
        [("-08", -8), ("2147483648", None), *invalid_cases],
    )
    count_cases = [
        ("9999999999", 9999999999),
        ("00000000001", None),
        ("0", None),
        ("-1", None),
    ]
    check(numbers.positive_count("t"), "t string", count_cases + invalid_cases)


def test_ratio_is_null_for_zero_denominator(check):
    check(numbers.ratio("a", "b"), "a bigint, b bigint", [(1, 4, 0.25), (1, 0, None)])


def test_wilson_interval_matches_textbook_values(check):
    low, high = numbers.wilson_interval("p", "n", 1.96)
    check(low, "p double, n int", [(81 / 263, 263, pytest.approx(0.2553, abs=5e-5))])
    check(high, "p double, n int", [(0.0, 20, pytest.approx(0.1611, abs=5e-5))])


def test_count_join_and_split_labels(check):
    schema = "m array<string>"
    mentions = ["water", "tea", "Broth", "coffee", "tea"]
    counts = {"water": 1, "tea": 2, "Broth": 1, "coffee": 1}
    check(labels.post_category_counts("m"), schema, [(mentions, counts), ([], {})])
    join_cases = [(mentions, "coffee,tea,tea,Broth,water"), ([], "")]
    check(labels.join_labels("m", CATEGORIES), schema, join_cases)
    check(
        labels.split_labels("t"), "t string", [("tea,tea", ["tea", "tea"]), ("", [""])]
    )


@pytest.mark.parametrize(
    "value", ["it's", "\\'\\", "${spark.app.name}", "a\nb", "\\u0041", "🍵"]
)
def test_sql_string_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {sql_string(value)}").first()[0] == value
