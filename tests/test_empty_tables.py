"""Test that every query runs on empty tables."""

import pytest

from siptally.plans.catalog import QUERIES
from tests.awkward_tables import DRINK_TERMS

# These queries return rows for days, entries or totals even when the input is empty.
FIXED_ROW_COUNTS = {
    "archive_file_audit": 184,
    "archive_to_summaries": 1,
    "builtin_bilingual_term_counts": 48,
    "builtin_multilingual_term_counts": 240,
    "cube_totals": 1,
    "document_term_counts": 12,
    "known_offset_totals": 1,
    "lexicon_coverage": len(DRINK_TERMS),
    "overall_mention_rate": 1,
    "profile_comparison": 3,
    "restate_after_term_changes": len({entry[:2] for entry in DRINK_TERMS}),
    "sampled_mention_estimate": len({entry[1] for entry in DRINK_TERMS}),
    "tokenizer_recall_gain": len({entry[:2] for entry in DRINK_TERMS}),
    "total_mentions": 1,
    "total_volume": 1,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(query_result, empty_dir, name):
    _, rows = query_result(name, empty_dir)
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
