"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siptally.llm.arrays import lengths_to_offsets, mix, concat_ranges, to_lists

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_GAP, _LETTER, _LONE = range(3)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, stored as byte ranges of a single buffer.

    A word is a run of bytes not in ``separators``, or any single byte in ``lone``. If ``lower`` is
    set, ASCII letters are lowercased.

    Attributes:
        data: All texts in UTF-8, joined by a separator.
        origins: The start offset of each text in ``data``.
        starts, lengths: The byte range of each word in ``data``.
        bounds: Word offsets; text ``i`` has the words in ``bounds[i]:bounds[i + 1]``.
        counts: The number of words in each text.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
        lone: bytes = b"",
    ):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        encoded = texts.fill_null("").cast(pa.large_binary())
        sep = separators[:1]
        text_list = to_lists(encoded, np.array([0, len(encoded)]))
        joined = pc.binary_join(text_list, pa.scalar(sep, pa.large_binary()))[
            0
        ].as_buffer()
        # Pad the buffer so that an 8-byte read from any offset in a word stays in bounds.
        joined = sep.join([b"", joined, sep * 8])
        self.data = joined.lower() if lower else joined
        self.origins = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1) + 1

        table = (
            _GAP if c in separators else _LONE if c in lone else _LETTER
            for c in range(256)
        )
        self._kinds = kinds = np.frombuffer(joined.translate(bytes(table)), np.uint8)
        boundaries = (
            np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == _LONE)) + 1
        )
        word_idx = np.flatnonzero(kinds[boundaries[:-1]])
        self.starts = boundaries[word_idx]
        self.lengths = boundaries[word_idx + 1] - self.starts
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._kinds != _GAP]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self, width: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``width`` bytes."""
        lengths = self.lengths if width is None else np.minimum(self.lengths, width)
        hashes = mix(self._read(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = mix(
            self._read(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
        )
        np.add.at(hashes, word_idx, mix(chunk_hashes + offsets.view(np.uint64)))
        return mix(hashes)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]


def gram_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash the n-gram of ``size`` words at each position, zero-padding past the last word."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    ngrams = np.full(len(hashes), seed, np.uint64)
    for offset in range(size):
        ngrams += padded[offset : offset + len(hashes)]
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
        ngrams ^= ngrams >> np.uint64(32)
    return ngrams
