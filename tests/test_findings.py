from collections import Counter
from datetime import date

import pytest

from siptally.operators import findings, ordering, totals, trends
from siptally.operators.cube import CUBE_SCHEMA
from siptally.plans.catalog import QUERIES
from siptally.plans.inputs import load_monthly_cube
from siptally.sources.tables import create_local_table
from tests.helpers import assert_rows, collect_rows


@pytest.fixture(scope="module")
def tied(spark):
    """Return a cube where coffee and tea are tied overall and within English and Dutch."""
    cells = [
        ("coffee", "en", 0, "23", 2),
        ("tea", "en", 0, "00", 2),
        (None, "en", 0, "12", 4),
        ("coffee", "nl", 0, "05", 1),
        ("tea", "nl", 0, "00", 1),
        (None, "nl", 0, "12", 2),
        ("mead", "is", None, "12", 1),
    ]
    return create_local_table(spark, cells, CUBE_SCHEMA)


def test_tied_categories_share_a_rank(tied):
    expected = [
        ("coffee", 3, 3 / 7, 1, 1.0, 0),
        ("tea", 3, 3 / 7, 1, 1.0, 2),
        ("mead", 1, 1 / 7, 3, 1 / 3, None),
    ]
    assert_rows(findings.rank_categories(tied), expected)


def test_top_languages_include_ties(tied):
    top_df = findings.rank_languages(tied, top=1).filter("drink_type = 'tea'")
    assert_rows(top_df, [("tea", "en", 0.25, 1, 1), ("tea", "nl", 0.25, 1, 1)])


def test_preferred_category_is_null_on_tie(tied):
    expected = [("en", 0.25, 0.25, None), ("nl", 0.25, 0.25, None)]
    assert_rows(findings.compare_categories(tied, "coffee", "tea"), expected)


def test_top_category_breaks_ties_by_name(tied):
    expected = [
        ("en", "coffee", 2, 0.5, "tea", 0),
        ("nl", "coffee", 1, 0.5, "tea", 0),
        ("is", "mead", 1, 1.0, None, None),
    ]
    assert_rows(findings.find_top_category(tied), expected)


def test_peak_hour_breaks_ties_by_earliest_hour(tied):
    expected = [("coffee", 5, 1.0, 1.0, 1.0), ("tea", 0, 1.0, 1.0, 1.0)]
    assert_rows(findings.find_peak_hours(tied), expected)


def test_hour_window_wraps_past_midnight(spark):
    cells = [("tea", "en", 0, hour, 1) for hour in ("23", "01")]
    cells += [(None, "en", 0, f"{hour:02d}", 1) for hour in range(24)]
    windows_df = findings.find_best_hour_windows(
        create_local_table(spark, cells, CUBE_SCHEMA)
    )
    assert collect_rows(windows_df) == [("en", "tea", 23, 2, 5, 0.4)]


def test_report_rows_are_sorted_and_numbered(tied):
    languages_df = ordering.sort_by_language(totals.sum_volume_by_language(tied))
    assert collect_rows(ordering.with_position(languages_df)) == [
        ("nl", 4, 1),
        ("is", 1, 2),
        ("en", 8, 3),
    ]
    hours_df = ordering.sort_hour_report(totals.sum_volume_by_hour(tied))
    assert collect_rows(hours_df) == [(0, 3), (5, 1), (12, 6), (23, 2)]


@pytest.mark.parametrize(("unmatched", "is_spike"), [(27, False), (26, True)])
def test_spike_requires_share_above_twice_baseline(spark, unmatched, is_spike):
    before_window = date(2014, 9, 30)
    window_start = date(2014, 10, 1)
    current_day = date(2014, 10, 29)
    counts = [
        ("tea", before_window, 99),
        ("tea", window_start, 1),
        (None, window_start, 19),
    ]
    counts += [("tea", current_day, 3), (None, current_day, unmatched)]
    daily_df = create_local_table(
        spark, counts, "drink_type string, day date, count bigint"
    )
    assert trends.detect_mention_spikes(daily_df).count() == is_spike


def test_hour_effects_match_python_reference_fit(spark, data_dir):
    cells = totals.get_local_hour_cells(load_monthly_cube(spark, data_dir)).collect()
    volume = Counter()
    for cell in cells:
        volume[cell.lang, cell.true_hour] += cell["count"]

    expected = []
    for category in {cell.drink_type for cell in cells} - {None}:
        lang_mentions, hour_mentions = Counter(), Counter()
        for cell in cells:
            if cell.drink_type == category:
                lang_mentions[cell.lang] += cell["count"]
                hour_mentions[cell.true_hour] += cell["count"]
        hour_effects = dict.fromkeys(range(24), 1.0)
        for _ in range(20):
            lang_effects = {
                lang: n / sum(volume[lang, h] * hour_effects[h] for h in hour_effects)
                for lang, n in lang_mentions.items()
            }
            hour_effects = {
                h: n
                / sum(volume[lang, h] * lang_effects[lang] for lang in lang_effects)
                for h, n in hour_mentions.items()
            }
        expected += [
            (category, hour, hour_mentions[hour], effect)
            for hour, effect in hour_effects.items()
        ]

    assert_rows(QUERIES["language_hour_effects"](spark, data_dir), expected)
