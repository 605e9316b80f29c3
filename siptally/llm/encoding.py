"""Encode texts as token ids using a ``tokenizers`` vocabulary."""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siptally.llm.arrays import lengths_to_offsets, from_lists, to_lists
from siptally.llm.words import Words

# Per-worker token cache size, in words. Once it is full, uncached words are re-encoded per slice.
REMEMBERED_WORDS = 2_000_000
_LONGEST_REMEMBERED = 64
_WORDS_PER_CALL = 256

# A simple word consists of Latin-1 letters, optionally followed by these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_MARKS = ".,;:!?"
_PROBE = "One  word,\tthen\n\nit's 42 MORE\u00a0\u0301 . Été!? "


class TextEncoder:
    """Encodes texts without special tokens, and appends ``end_id`` to each.

    ``by_word`` enables a per-worker cache so that each distinct word is tokenized once, producing
    the same ids several times faster. It requires a tokenizer that lowercases, drops whitespace,
    and never merges across whitespace or from a letter into punctuation.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool = False):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id, self.by_word = end_id, by_word
        max_token_id = max(end_id, *self.tokenizer.get_vocab().values())
        self.dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
        self._words = pa.array([], pa.large_binary())
        self._ids = self._encode_words(self._words)

        probe = pa.array([_PROBE])
        if by_word and not np.array_equal(
            self._wordwise(probe)[0], self._whole(probe)[0]
        ):
            raise ValueError(
                "this tokenizer keeps case or white space; it cannot work by word"
            )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text as little-endian integers of ``dtype``."""
        ids, offsets = self._wordwise(texts) if self.by_word else self._whole(texts)
        ids_with_eos = np.insert(ids, offsets[1:], self.end_id)
        return np.split(ids_with_eos, (offsets + np.arange(len(offsets)))[1:-1])

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode
        ids = [
            encode(text, add_special_tokens=False).ids
            for text in _to_string_list(texts)
        ]
        return np.fromiter(chain(*ids), self.dtype), lengths_to_offsets(
            [len(seq) for seq in ids]
        )

    def _wordwise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def encode_raw_words(raw_words: pa.Array) -> pa.ListArray:
            return to_lists(
                *_encode_by_word(_pretokenize_words(raw_words), self._recall)
            )

        return _encode_by_word(texts, encode_raw_words)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        # Probe with the large cache so that the hash table is built on the smaller input.
        cache_indices = np.full(len(words) + 1, -1)
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[word_indices] = np.arange(len(word_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(word_indices) + np.arange(len(cache_misses))

        new_words = words.take(cache_misses)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays([self._ids, new_ids]).take(cache_indices[:-1])
        if len(self._words) < REMEMBERED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _LONGEST_REMEMBERED
            )
            self._words = pa.concat_arrays(
                [self._words, new_words.filter(is_cacheable)]
            )
            self._ids = pa.concat_arrays([self._ids, new_ids.filter(is_cacheable)])
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = [np.zeros(0, self.dtype)]
        counts = [np.zeros(0, np.int64)]
        strings = _to_string_list(words)
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.dtype))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return to_lists(np.concatenate(ids), lengths_to_offsets(np.concatenate(counts)))


def _to_string_list(texts: pa.Array) -> list[str]:
    return (
        texts.cast(pa.large_string())
        .fill_null("")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _encode_by_word(
    texts: pa.Array, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct words with ``encode_fn`` and return flat token ids and per-text offsets."""
    words = Words(texts)
    encoded = words.to_arrow().dictionary_encode()
    ids, offsets = from_lists(encode_fn(encoded.dictionary).take(encoded.indices))
    return ids, offsets[words.bounds]


def _pretokenize_words(words: pa.Array) -> pa.Array:
    """Normalise simple words, e.g. ``Tea,`` to ``tea ,``, and leave other words unchanged."""
    words = words.cast(pa.string())
    is_simple = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_MARKS}]*$")
    letters = pc.utf8_lower(pc.ascii_rtrim(words, _MARKS))
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    return pc.if_else(
        is_simple, pc.binary_join_element_wise(letters, punctuation, " "), words
    )
