import re

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from siptally.llm.token_counts import PieceAutomaton, count_tokens, read_vocabulary
from tests.helpers import physical_plan, table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    make_numbered_documents,
    with_conflicting_columns,
)

PIECES = st.sets(st.text("abé", min_size=1, max_size=4), max_size=14)
WORD_PATTERN = r"[0-9A-Za-z\x80-\U0010FFFF]+|[^\x20\x09-\x0D]"


def count_greedy_pieces(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word[max(map(len, matches)) :], count + 1
    return count


@given(PIECES, PIECES, st.lists(st.text("abé", min_size=1, max_size=12), max_size=20))
@settings(deadline=None, max_examples=300)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words
):
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    for word in [
        *words,
        *(
            a + b + c
            for a in initial_pieces
            for b in continuation_pieces
            for c in ("", "a")
        ),
    ]:
        assert automaton.count(word.encode()) == count_greedy_pieces(
            word, initial_pieces, continuation_pieces
        )


def test_counts_match_wordpiece_tokenizer(spark, sample_dir, tokenizer_dir):
    initial_pieces, continuation_pieces = read_vocabulary(
        str(tokenizer_dir / "piece_bpe_32k.model")
    )
    pieces = dict.fromkeys(
        ["[UNK]", *initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    )
    model = WordPiece(
        dict(zip(pieces, range(len(pieces)))), max_input_chars_per_word=10**6
    )
    texts = [row["text"] for row in table_rows(sample_dir, "documents")[:150]]
    texts += [*EDGE_CASE_TEXTS[:-1], "a\U000e0041b, and more"]
    expected = []
    for words in (re.findall(WORD_PATTERN, text or "") for text in texts):
        ids = [token.id for word in words for token in model.tokenize(word)]
        expected.append((len(words), len(ids), ids.count(0)))

    counts_df = count_tokens(
        make_numbered_documents(spark, texts),
        PieceAutomaton(initial_pieces, continuation_pieces),
    )
    assert [
        (row.n_words, row.n_tokens, row.n_unknown)
        for row in collect_sorted_by_id(counts_df)
    ] == expected
    assert expected[-1][2] == 1 and "Exchange" not in physical_plan(counts_df)


def test_handles_vocabulary_file_long_words_and_edge_case_rows(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\nw\n!\n##able\n##w\n##www\n")
    automaton = PieceAutomaton(*read_vocabulary(str(tmp_path / "vocab.txt")))
    rows = [(1, "UNable! able"), (1, "UNable! able"), (2, "w" * 300_002), (None, None)]
    actual = collect_sorted_by_id(
        count_tokens(
            with_conflicting_columns(documents(spark, rows), "n_tokens"),
            automaton,
            True,
        )
    )
    assert [(r.n_tokens, r.n_unknown) for r in actual] == [
        (4, 1),
        (4, 1),
        (100_002, 0),
        (0, 0),
    ]
    assert preserves_conflicting_columns(actual)
    assert count_tokens(make_numbered_documents(spark, []), automaton).collect() == []
