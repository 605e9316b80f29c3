"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Longest-match-first tokenization normally backtracks after every piece. Here the vocabulary is a
trie with failure links: each node stores how many pieces are complete when the next byte does not
match, and the node at which matching resumes (Song et al., "Fast WordPiece tokenization",
2021). Each byte is read once, and only a count is kept.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from siptally.llm.arrays import sums
from siptally.llm.batches import with_computed_columns, share
from siptally.llm.words import NOT_ALPHANUMERIC, Words

# The two trie roots: one for word-initial pieces and one for continuation pieces.
_START, _BETWEEN = 0, 1
_NO_STATE = -1

# Each distinct word is tokenized once per slice, so larger slices avoid more repeated work.
_SLICE_BYTES = 6 << 20


class PieceAutomaton:
    """A WordPiece matching automaton built from word-initial and continuation pieces."""

    def __init__(self, initial: Iterable[str], continuation: Iterable[str]):
        self.children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(_START, piece) for piece in initial}
        terminal_nodes |= {self._insert(_BETWEEN, piece) for piece in continuation}
        self.failure = [_NO_STATE] * len(self.children)
        self.popped = [0] * len(self.children)

        queue = deque([_START, _BETWEEN])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                link = (
                    (_BETWEEN, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, byte)
                )
                self.failure[node], self.popped[node] = link
                queue.append(node)

    def _insert(self, node: int, piece: str) -> int:
        for byte in piece.encode():
            node = self.children[node].setdefault(byte, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches; return the next node and popped piece count."""
        n_popped = 0
        while True:
            n_popped = n_popped + self.popped[node]
            node = self.failure[node]
            if node == _NO_STATE:
                return _NO_STATE, 0
            if byte in self.children[node]:
                return self.children[node][byte], n_popped

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a UTF-8 word, or 0 if greedy matching fails."""
        children = self.children
        failure = self.failure
        popped = self.popped
        node, n_pieces = _START, 0
        for byte in word:
            while byte not in children[node]:
                n_pieces = n_pieces + popped[node]
                node = failure[node]
                if node == _NO_STATE:
                    return 0
            node = children[node][byte]
        while node > _BETWEEN:
            n_pieces = n_pieces + popped[node]
            node = failure[node]
        return n_pieces if node == _BETWEEN else 0


def read_vocabulary(path: str) -> tuple[list[str], list[str]]:
    """Read the word-initial and continuation pieces from a vocabulary file.

    A ``.model`` file is a SentencePiece model, where ``▁`` marks an initial piece and any single
    character may also start a word. Any other file has one piece per line, with continuation pieces
    prefixed by ``##``.
    """
    if not path.endswith(".model"):
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        continuation = [piece[2:] for piece in pieces if piece.startswith("##")]
        return [piece for piece in pieces if not piece.startswith("##")], continuation
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(f(i) for f in special_token_checks)
    ]
    continuation = [piece for piece in pieces if not piece.startswith("▁")]
    initial = [piece[1:] for piece in pieces if piece.startswith("▁")]
    return initial + [piece for piece in continuation if len(piece) == 1], continuation


def count_tokens(
    docs: DataFrame, automaton: PieceAutomaton, lower: bool = False
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full ``text``, without a shuffle.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word. There
    is no word length limit, and a word that cannot be tokenized counts as one unknown token.
    ``lower`` lowercases ASCII letters only. Null or empty texts get zero counts, and rows are
    processed independently. Empty input returns an empty DataFrame. Other columns are preserved
    unless they share a name with an output column.
    """
    automaton_bc = share(docs.sparkSession, automaton)

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"], lower=lower, lone=NOT_ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        count_lookup = np.fromiter(
            map(automaton_bc.value.count, encoded.dictionary.to_pylist()), np.int64
        )
        piece_counts = count_lookup[encoded.indices.to_numpy()]
        n_unknown = sums(piece_counts == 0, words.bounds)
        n_tokens = sums(piece_counts, words.bounds) + n_unknown
        return {"n_words": words.counts, "n_tokens": n_tokens, "n_unknown": n_unknown}

    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_computed_columns(docs, count_batch, schema, limit=_SLICE_BYTES)
