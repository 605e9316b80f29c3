"""Detect and remove benchmark contamination in training documents.

Normalised benchmark items are compiled into a suffix automaton that scans each document in one
pass. A benchmark too large for one automaton is hash-partitioned into shards. Each shard adds a
scan of the documents, but only the matches from earlier shards are materialised and joined.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.llm.arrays import offsets_to_parent_indices, concat_ranges, run_start_mask
from siptally.llm.batches import with_computed_columns, share
from siptally.llm.suffix_automaton import SuffixAutomaton
from siptally.llm.tables import KEY, join_as_struct, key_columns, store
from siptally.llm.words import NOT_ALPHANUMERIC, Words

_MATCHES_SCHEMA = "spans array<struct<start: int, stop: int>>, items array<string>, longest_match bigint"
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, {_MATCHES_SCHEMA}, contaminated boolean, clean_text string"
_UNKNOWN = -1


@dataclass
class _BenchmarkMatches:
    """Benchmark matches found in one document."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    items: set[str | None] = field(default_factory=set)
    longest_match: int = 0


class _BenchmarkShard:
    """A shard of benchmark items, indexed in a suffix automaton."""

    def __init__(self, names: Sequence[str | None], texts: pa.Array, window: int):
        words = _normalise(texts)
        encoded = words.to_arrow().dictionary_encode()
        word_ids = encoded.indices.to_pylist()
        items = [
            (name, word_ids[a:b]) for name, (a, b) in zip(names, pairwise(words.bounds))
        ]
        self.vocabulary = encoded.dictionary
        self.shortest = min([window, *(len(item) for _, item in items if item)])
        self.automaton = SuffixAutomaton(items, window)

    def find(self, words: Words) -> dict[int, _BenchmarkMatches]:
        """Return matches keyed by row index, omitting rows without any."""
        word_ids = (
            pc.index_in(words.to_arrow(), self.vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        # An out-of-vocabulary word resets the automaton, so skip runs shorter than any window.
        row_indices = offsets_to_parent_indices(words.bounds)
        in_vocab = word_ids != _UNKNOWN
        run_starts = np.flatnonzero(run_start_mask(row_indices, in_vocab))
        run_lengths = np.diff(run_starts, append=len(word_ids))
        is_candidate = in_vocab[run_starts] & (run_lengths >= self.shortest)
        word_indices = concat_ranges(
            run_starts[is_candidate], run_lengths[is_candidate] + 1
        )
        stream = np.append(word_ids, _UNKNOWN)[word_indices]
        stream[np.cumsum(run_lengths[is_candidate] + 1) - 1] = _UNKNOWN

        matches_by_row: dict[int, _BenchmarkMatches] = defaultdict(_BenchmarkMatches)
        row_match_ids = set()
        for position, window_length, match_length, match_id in self.automaton.scan(
            stream.tolist()
        ):
            row = int(row_indices[word_indices[position]])
            stop = int(word_indices[position] - words.bounds[row]) + 1
            matches_by_row[row].spans.append((stop - window_length, stop))
            matches_by_row[row].longest_match = max(
                matches_by_row[row].longest_match, match_length
            )
            row_match_ids.add((row, match_id))
        for row, match_id in row_match_ids:
            matches_by_row[row].items.update(self.automaton.names[match_id])
        return matches_by_row


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    span_limit: int = 13,
    coverage_limit: float = 0.05,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Find and remove n-gram overlap between each ``text`` and ``benchmark``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Texts are scanned in full and split into
    words on non-alphanumeric ASCII characters, with ASCII letters lowercased. A window is
    ``window`` consecutive words of an item, or the entire item if it is shorter. Adds:

    * ``n_words``, the word count;
    * ``n_hit`` and ``spans``, the number and ranges of words covered by matching windows;
    * ``items``, the sorted ids of the matched items, as strings;
    * ``longest_match``, the length of the longest run of one item's words that ends in a window;
    * ``contaminated``, whether matches cover at least ``coverage_limit`` of the words;
    * ``clean_text``, the text with spans of at least ``span_limit`` words removed, or with all
      spans removed if the document is contaminated.

    Null and empty texts have no words, in both inputs. An item with a null id still matches but is
    not listed, and duplicate ids are listed once. Documents are processed independently. Each
    automaton indexes about ``shard_bytes`` of items and uses roughly 100 times that in memory, on
    the driver and in each Python worker; the shard size does not affect the result.
    Empty input produces empty output. Other columns pass through unless a result overwrites them.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    min_coverage = Fraction(str(coverage_limit))
    n_shards, load_shard = _shard_benchmark(benchmark, window, shard_bytes)
    texts = docs.select(*key_columns(), "text")
    shard_matches = []
    for shard_id in range(1, n_shards):
        shard = load_shard(shard_id)
        scanned = with_computed_columns(
            texts, _make_scanner(shard, span_limit, min_coverage), _MATCHES_SCHEMA
        )
        shard_matches.append(
            store(scanned.filter("size(spans) > 0").drop("text").distinct(), "hits")
        )
        shard.destroy()

    scan = _make_scanner(load_shard(0), span_limit, min_coverage)
    if shard_matches:
        matches_agg = F.expr(
            "collect_list(struct(spans, items, longest_match)) AS earlier"
        )
        joined, matches_col = join_as_struct(
            docs, reduce(DataFrame.union, shard_matches).groupBy(*KEY).agg(matches_agg)
        )
        input_cols = ["text", F.col(matches_col)["earlier"].alias("earlier")]
        result = with_computed_columns(joined, scan, _RESULT_SCHEMA, input_cols).drop(
            matches_col
        )
    else:
        result = with_computed_columns(docs, scan, _RESULT_SCHEMA)
    return result.withColumn("clean_text", F.coalesce("clean_text", "text"))


def _normalise(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, lower=True)


def _shard_benchmark(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> tuple[int, Callable[[int], Broadcast]]:
    """Return the shard count for the benchmark's size and a function that broadcasts one shard."""
    items = benchmark.selectExpr("CAST(item_id AS string) AS name", "text").distinct()
    (total_bytes,) = items.selectExpr(
        "coalesce(sum(octet_length(concat_ws(' ', name, text))), 0)"
    ).first()
    n_shards = max(1, math.ceil(total_bytes / shard_bytes))

    def load_shard(shard_id: int) -> Broadcast:
        shard_items = items.filter(
            f"pmod(xxhash64(name, text), {n_shards}) = {shard_id}"
        ).toArrow()
        return share(
            benchmark.sparkSession,
            _BenchmarkShard(
                shard_items["name"].to_pylist(), shard_items["text"], window
            ),
        )

    return n_shards, load_shard


def _make_scanner(
    shard: Broadcast, span_limit: int, min_coverage: Fraction
) -> Callable:
    def scan(batch: pa.RecordBatch) -> dict:
        words = _normalise(batch["text"])
        n_rows = len(batch)
        matches_by_row = shard.value.find(words)
        if "earlier" in batch.schema.names:
            _add_previous_matches(matches_by_row, batch["earlier"].to_pylist())
        defaults = {
            "n_hit": 0,
            "spans": [],
            "items": [],
            "longest_match": 0,
            "contaminated": False,
        }
        result = {
            name: [value] * n_rows
            for name, value in {**defaults, "clean_text": None}.items()
        }
        for row, matches in matches_by_row.items():
            spans = _merge_spans(matches.spans)
            n_hit = sum(stop - start for start, stop in spans)
            contaminated = n_hit >= min_coverage * int(words.counts[row])
            spans_to_remove = [
                (a, b) for a, b in spans if contaminated or b - a >= span_limit
            ]
            result["n_hit"][row] = n_hit
            result["spans"][row] = spans
            result["items"][row] = sorted(matches.items - {None})
            result["longest_match"][row] = matches.longest_match
            result["contaminated"][row] = contaminated
            result["clean_text"][row] = _remove_spans(
                batch["text"][row], words, row, spans_to_remove
            )
        return {"n_words": words.counts, **result}

    return scan


def _add_previous_matches(
    matches_by_row: dict[int, _BenchmarkMatches], previous: list[list[dict] | None]
) -> None:
    for row, shard_matches in enumerate(previous):
        for matches in shard_matches or ():
            matches_by_row[row].spans += [
                (span["start"], span["stop"]) for span in matches["spans"]
            ]
            matches_by_row[row].items.update(matches["items"])
            matches_by_row[row].longest_match = max(
                matches_by_row[row].longest_match, matches["longest_match"]
            )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(
    text: pa.Scalar, words: Words, row: int, spans: list[tuple[int, int]]
) -> str:
    """Remove the word ``spans``, including separators within each span, from the original text."""
    text_bytes = text.as_buffer().to_pybytes()
    word_offset = words.bounds[row]
    segments, position = [], 0
    for start, stop in spans:
        segments.append(
            text_bytes[
                position : words.starts[word_offset + start] - words.origins[row]
            ]
        )
        last_word = word_offset + stop - 1
        position = (
            words.starts[last_word] + words.lengths[last_word] - words.origins[row]
        )
    return b"".join([*segments, text_bytes[position:]]).decode(errors="replace")
