"""Noisy labelling functions (voters) for toxicity, based on lexicons and regex patterns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siptally.llm.arrays import mix, lookup_sorted
from siptally.llm.words import NOT_ALPHANUMERIC, Words

# Abusive words by theme and language. These bootstrap the model; more are mined from labelled rows.
SEED_LEXICONS = {
    "ridicule": "cretin dimwit dumb dumbass fool halfwit idiot idiots imbecile moron morons stupid",
    "contempt": "coward creep freak jerk loser losers pathetic ugly useless worthless",
    "disgust": "disgusting filth filthy garbage parasite repulsive scum trash vermin vile",
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucker fucking prick shit",
    "german": "abschaum arschloch blödmann dummkopf mistkerl scheiße trottel versager vollidiot",
    "french": "abruti connard connasse crétin débile imbécile merde ordure salaud salope",
    "spanish": "cabrón escoria estúpida estúpido gilipollas idiota imbécil mierda pendejo",
}

# RE2 patterns that match abusive writing styles.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such |just |nothing but )?(?:an?|so) ",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill|hurt|destroy|hate) your?(?:self)?\b",
    "masked_word": r"[A-Za-z][*#$@]{2,}[A-Za-z]",
    "shouting": r"[A-Z]{4}!!",
}

# A cue is a whole word (None), or a prefix of this many bytes used as a stem to match inflections.
CUE_WIDTHS = (None, 4, 6)

# Minimum hits per word for one lexicon to vote, and for all lexicons combined to mark a text dense.
NOTICEABLE, DENSE = 0.001, 0.005

# Sliding window size in words. Longer texts also use the hit rate of their densest window.
WINDOW_WORDS = 1_000

# A token of Unicode noncharacters that marks where a pattern matched.
_MATCH_SENTINEL = "\ufdd0\ufdd1"


def tokenize_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on non-alphanumeric ASCII characters."""
    return Words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def cue_hashes(words: Words) -> list[np.ndarray]:
    """Hash every word at each of the ``CUE_WIDTHS``, salting by width to keep them distinct."""
    return [mix(words.hashes(width) + np.uint64(width or 0)) for width in CUE_WIDTHS]


def _max_hits_per_window(
    words: Words, hits: np.ndarray, keys: np.ndarray | None = None
) -> np.ndarray:
    """Return each text's peak count of ``hits``, or distinct ``keys``, in ``WINDOW_WORDS`` words."""
    text_idx = np.searchsorted(words.bounds, hits, "right") - 1
    positions = hits + WINDOW_WORDS * text_idx
    # Each hit starts a window, and counts in all windows from ``first_window`` through its own.
    first_window = np.searchsorted(positions, positions - WINDOW_WORDS, "right")
    if keys is not None:
        order = np.argsort(keys, kind="stable")
        is_duplicate = keys[order[1:]] == keys[order[:-1]]
        np.maximum.at(
            first_window, order[1:][is_duplicate], order[:-1][is_duplicate] + 1
        )
    window_counts = np.cumsum(
        np.bincount(first_window, minlength=len(hits))
    ) - np.arange(len(hits))
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, text_idx, window_counts)
    return max_counts


def _max_matches_per_window(
    texts: pa.Array, pattern: str, counts: np.ndarray
) -> np.ndarray:
    """Return each text's peak number of ``pattern`` matches in ``WINDOW_WORDS`` words.

    ``counts`` holds the total matches per text. Each match is treated as one word.
    """
    max_counts = counts.copy()
    multi_match_rows = np.flatnonzero(counts > 1)
    if len(multi_match_rows):
        words = tokenize_words(
            pc.replace_substring_regex(
                texts.take(multi_match_rows), pattern, f" {_MATCH_SENTINEL} "
            )
        )
        (sentinel_hash,) = tokenize_words(pa.array([_MATCH_SENTINEL])).hashes()
        max_counts[multi_match_rows] = _max_hits_per_window(
            words, np.flatnonzero(words.hashes() == sentinel_hash)
        )
    return np.minimum(max_counts, counts)


@dataclass(frozen=True)
class VoterFeatures:
    """Votes and evidence with one row per text, plus the texts' word hashes and offsets."""

    votes: np.ndarray
    evidence: np.ndarray
    word_hashes: np.ndarray
    bounds: np.ndarray


class Voters:
    """One voter per lexicon and pattern, plus four that aggregate over all lexicons.

    Each voter either votes for the class given by its ``polarity`` or abstains.
    """

    def __init__(
        self,
        lexicons: Mapping[str, Sequence[str]],
        mined_lexicons: Mapping[str, np.ndarray],
        patterns: Mapping[str, str],
    ):
        lexicon_cues = {
            name: cue_hashes(tokenize_words(pa.array(words, pa.string())))[0]
            for name, words in lexicons.items()
        }
        lexicon_cues.update(mined_lexicons)
        self.names = [
            *lexicon_cues,
            *patterns,
            "repeated_abuse",
            "varied_abuse",
            "no_abuse",
            "rare_abuse",
        ]
        if len(self.names) > 62:
            raise ValueError("at most 62 voters fit in a vote pattern")
        self.polarity = np.array([1] * (len(self.names) - 2) + [-1, -1])
        self._patterns = list(patterns.values())
        self._lists = len(lexicon_cues)
        self._cues = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *lexicon_cues.values()])
        )
        # Lexicon membership bitmask per cue. Lookup misses resolve to the extra last entry.
        self._members = np.zeros(len(self._cues) + 1, np.int64)
        for bit, cues in enumerate(lexicon_cues.values()):
            self._members[np.searchsorted(self._cues, cues)] |= 1 << bit

    def poll(self, texts: pa.Array) -> VoterFeatures:
        """Apply every voter to each full text and to its densest window."""
        words = tokenize_words(texts)
        num_texts = len(texts)
        cues = cue_hashes(words)
        bitmasks = np.bitwise_or.reduce(
            [self._members[lookup_sorted(self._cues, c)] for c in cues]
        )
        hit_idx = np.flatnonzero(bitmasks)
        text_idx = np.searchsorted(words.bounds, hit_idx, "right") - 1
        hits = [
            np.bincount(text_idx, bitmasks[hit_idx] >> bit & 1, num_texts)
            for bit in range(self._lists)
        ]
        hits += [
            pc.count_substring_regex(texts, p).fill_null(0).to_numpy()
            for p in self._patterns
        ]
        total_hits = np.bincount(text_idx, minlength=num_texts)
        first_idx = np.unique(
            cues[0][hit_idx] + text_idx.view(np.uint64), return_index=True
        )[1]
        distinct_hits = np.bincount(text_idx[first_idx], minlength=num_texts)

        counts = np.column_stack([*hits, total_hits, distinct_hits])
        peaks = [
            _max_hits_per_window(words, hit_idx[bitmasks[hit_idx] >> b & 1 == 1])
            for b in range(self._lists)
        ]
        peaks += [
            _max_matches_per_window(texts, *args)
            for args in zip(self._patterns, hits[self._lists :])
        ]
        peaks += [
            _max_hits_per_window(words, hit_idx),
            _max_hits_per_window(words, hit_idx, cues[0][hit_idx]),
        ]
        rates = counts / np.maximum(words.counts, 1)[:, None]
        rates = np.maximum(rates, np.column_stack(peaks) / WINDOW_WORDS)
        is_dense = rates[:, -2] >= DENSE
        agg_votes = [
            is_dense & (total_hits > 1),
            is_dense & (distinct_hits > 2),
            total_hits == 0,
            (total_hits > 0) & ~is_dense,
        ]
        votes = np.column_stack([rates[:, :-2] >= NOTICEABLE, *agg_votes])
        evidence = np.column_stack(
            [votes, np.minimum(rates / (4 * DENSE), 1) * (counts > 1)]
        )
        return VoterFeatures(votes, evidence, cues[0], words.bounds)
