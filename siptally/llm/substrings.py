"""Exact substring deduplication across a corpus, using seed-and-extend matching.

1. Each window of ``min_words`` words selects its minimum-hash n-gram as its *anchor*
   (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows select the same anchor,
   and adjacent windows usually do too, so only about one word in seven is shuffled.
2. Each occurrence of an anchor is joined to its first occurrence to form a *seed*. A passage with a
   million copies therefore produces a million pairs rather than a quadratic number.
3. Seeds on the same diagonal form a *run*. The words for both sides of a run are fetched from the
   two documents and compared, extending the match as far as possible in both directions.
4. A window that differs from the first occurrence of its anchor can only equal another unmatched
   window. These few windows are compared with each other, which makes the result exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    list_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    sums,
    to_lists,
)
from siptally.llm.batches import with_computed_columns, arrow_schema, map_texts
from siptally.llm.tables import (
    KEY,
    join_as_struct,
    find_hot_keys,
    key_columns,
    store,
    store_with_metrics,
)
from siptally.llm.words import Words, gram_hashes
from siptally.operators.joins import hot_keys, salted_join

# Words per source document block. Each block is fetched once, no matter how many runs match it.
BLOCK_WORDS = 128

_KEY_SCHEMA = "rank_id bigint, text_hash bigint"
_ANCHORS_SCHEMA = f"anchor bigint, {_KEY_SCHEMA}, start int, windows int, lead int"
_SOURCE_KEYS = ["source_id", "source_hash", "block"]
_REQUEST_COLUMNS = [*_SOURCE_KEYS, "start", "length", "skip"]
_PASSAGES_SCHEMA = f"""
    {_KEY_SCHEMA}, source_id bigint, source_hash bigint, block int, start int, length int, skip int,
    words array<bigint>
"""
_COMPARISONS_SCHEMA = (
    f"{_KEY_SCHEMA}, start int, stop int, matched boolean, high bigint, low bigint"
)
_RESULT_SCHEMA = """
    n_words bigint, n_removed bigint, repeats array<struct<start: int, stop: int>>, kept_text string
"""


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared without normalisation. An occurrence is earlier
    if it starts in an earlier document or earlier in the same one, based on the original input. Adds
    ``n_words``, ``n_removed``, ``repeats`` (maximal zero-based word ranges with an exclusive
    ``stop``) and ``kept_text`` (the remaining words joined by single spaces).

    A null text has no words. Rows with the same ``doc_id`` and ``text`` count as one document, not
    as repeats of each other. Null ids sort last, and ties are broken by text hash. ``anchor_words``
    only affects performance: shorter anchors are fewer but produce more spurious matches.
    Empty input returns an empty DataFrame. Other columns are preserved unless they share a name
    with an output column.
    """
    if not 1 <= anchor_words <= min_words < 1 << 16:
        raise ValueError("need 1 <= anchor_words <= min_words < 65536")
    texts = docs.select(*key_columns(), "text")
    anchors = map_texts(
        texts, partial(_winnow, window=min_words, gram=anchor_words), _ANCHORS_SCHEMA
    )
    comparisons = _extend_runs(texts, _seed_runs(anchors, min_words), min_words)
    spans = (
        _find_repeated_spans(comparisons)
        .groupBy(*KEY)
        .agg(F.expr("collect_set(struct(start, stop)) spans"))
    )
    joined, struct_col = join_as_struct(docs, store(spans, "spans"))
    inputs = [
        F.make_valid_utf8("text").alias("text"),
        F.col(struct_col)["spans"].alias("spans"),
    ]
    return with_computed_columns(joined, _remove_spans, _RESULT_SCHEMA, inputs).drop(
        struct_col
    )


def _winnow(batch: pa.RecordBatch, window: int, gram: int) -> dict:
    """Select anchors by winnowing.

    Each anchor is selected by ``windows`` consecutive windows, the first of which begins at
    ``start``. ``lead`` is the anchor's offset from ``start``.
    """
    words = Words(batch["text"])
    ngrams = gram_hashes(words.hashes(), gram)
    # Pack each n-gram's window offset into the low bits so the minimum also gives its position.
    offset_mask = np.uint64(0xFFFF)
    ranks = ngrams & ~offset_mask
    min_ranks = ranks.copy()
    for offset in range(1, window - gram + 1):
        np.minimum(
            min_ranks[:-offset],
            ranks[offset:] | np.uint64(offset),
            out=min_ranks[:-offset],
        )

    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    anchor_positions = starts + (min_ranks[starts] & offset_mask).view(np.int64)
    group_starts = np.flatnonzero(run_start_mask(anchor_positions))
    row_indices = np.searchsorted(words.bounds, starts[group_starts], "right") - 1
    return {
        **{key: batch[key].take(row_indices) for key in KEY},
        "anchor": ngrams[anchor_positions[group_starts]].view(np.int64),
        "start": starts[group_starts] - words.bounds[row_indices],
        "windows": np.diff(group_starts, append=len(starts)),
        "lead": anchor_positions[group_starts] - starts[group_starts],
    }


def _seed_runs(anchors: DataFrame, window: int) -> DataFrame:
    """Return the word ranges to compare with a source document block, at word offset ``skip``."""
    shared_anchors = store(
        anchors.groupBy("anchor").count().filter("count > 1"), "shared-anchors"
    )
    skewed_keys = find_hot_keys(shared_anchors, "anchor")
    seeds = store(
        salted_join(anchors, shared_anchors, ["anchor"], skewed_keys, "left_semi"),
        "seeds",
    )

    seeds = seeds.withColumn(
        "place", F.expr("struct(rank_id, text_hash, start + lead AS word)")
    )
    first_occurrences = seeds.groupBy("anchor").agg(F.min("place").alias("origin"))
    pairs = salted_join(seeds, first_occurrences, ["anchor"], skewed_keys).filter(
        "place != origin"
    )
    diagonals = pairs.groupBy(
        *KEY,
        F.expr("origin.rank_id AS source_id"),
        F.expr("origin.text_hash AS source_hash"),
        F.expr(f"CAST(origin.word DIV {BLOCK_WORDS} AS int) AS block"),
        F.expr("origin.word - place.word AS shift"),
    ).agg(
        F.expr("min(start) AS start"),
        F.expr(f"max(start + windows) + {window - 1} AS stop"),
    )
    skip_expr = f"start + shift - (block * {BLOCK_WORDS} - {window}) AS skip"
    return store(
        diagonals.selectExpr(
            *KEY, *_SOURCE_KEYS, "start", "stop - start length", skip_expr
        ),
        "runs",
    )


def _extend_runs(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Fetch both sides of every run in one pass over the texts, and compare them."""
    blocks = runs.select(*_SOURCE_KEYS).distinct()
    blocks = blocks.selectExpr(
        "source_id AS rank_id",
        "source_hash AS text_hash",
        *_SOURCE_KEYS,
        f"block * {BLOCK_WORDS} - {window} AS start",
        f"{BLOCK_WORDS + 2 * window} AS length",
    )
    requests = runs.unionByName(blocks, allowMissingColumns=True)
    requests_by_doc = requests.groupBy(*KEY).agg(
        F.collect_list(F.struct(*_REQUEST_COLUMNS)).alias("requests")
    )
    passages, (skewed_keys,) = store_with_metrics(
        map_texts(
            texts.join(store(requests_by_doc, "requests"), KEY),
            _fetch_word_hashes,
            _PASSAGES_SCHEMA,
        ),
        "passages",
        hot_keys(*_SOURCE_KEYS),
    )
    source_blocks = (
        passages.filter("skip IS NULL")
        .selectExpr(*_SOURCE_KEYS, "words AS earlier")
        .distinct()
    )
    pairs = salted_join(
        passages.filter("skip IS NOT NULL"), source_blocks, _SOURCE_KEYS, skewed_keys
    )
    aligned = pairs.selectExpr(
        *KEY, "start", "words", "slice(earlier, skip + 1, length) earlier"
    )
    batch_schema = arrow_schema(_COMPARISONS_SCHEMA)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(_compare(batch, window), batch_schema)

    return aligned.mapInArrow(compare_batches, _COMPARISONS_SCHEMA)


def _fetch_word_hashes(batch: pa.RecordBatch) -> dict:
    """Return the word hashes for each requested range, zero-padding positions outside the text."""
    words = Words(batch["text"])
    requests = batch["requests"].flatten()
    row_indices = offsets_to_parent_indices(list_offsets(batch["requests"]))
    lengths = requests.field("length").to_numpy()
    positions = concat_ranges(requests.field("start").to_numpy(), lengths)
    doc_indices = np.repeat(row_indices, lengths)
    in_bounds = (positions >= 0) & (positions < words.counts[doc_indices])
    hashes = np.zeros(len(positions), np.uint64)
    hashes[in_bounds] = words.hashes()[
        (positions + words.bounds[doc_indices])[in_bounds]
    ]
    return {
        **{key: batch[key].take(row_indices) for key in KEY},
        **{name: requests.field(name) for name in _REQUEST_COLUMNS},
        "words": to_lists(hashes, lengths_to_offsets(lengths)),
    }


def _compare(batch: pa.RecordBatch, window: int) -> dict:
    """Return each run's maximal ``matched`` spans and a 128-bit hash of each unmatched window."""
    words, offsets = from_lists(batch["words"])
    cumulative_mismatches = lengths_to_offsets(words != from_lists(batch["earlier"])[0])
    window_counts = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    run_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
    matched = cumulative_mismatches[starts + window] == cumulative_mismatches[starts]

    group_starts = np.flatnonzero(run_start_mask(run_indices, matched) | ~matched)
    row_indices = run_indices[group_starts]
    span_starts = starts[group_starts]
    start = batch["start"].to_numpy()[row_indices] + span_starts - offsets[row_indices]
    high, low = (
        gram_hashes(words.view(np.uint64), window, seed)[span_starts] for seed in (1, 2)
    )
    return {
        **{key: batch[key].take(row_indices) for key in KEY},
        "start": start,
        "stop": start + np.diff(group_starts, append=len(starts)) + window - 1,
        "matched": matched[group_starts],
        "high": high.view(np.int64),
        "low": low.view(np.int64),
    }


def _find_repeated_spans(comparisons: DataFrame) -> DataFrame:
    """Return the matched spans and any unmatched windows that duplicate an earlier one."""
    comparisons, (skewed_keys,) = store_with_metrics(
        comparisons, "findings", hot_keys("high", "low")
    )
    unmatched = comparisons.filter("NOT matched").select(
        "high", "low", F.struct(*KEY, "start", "stop").alias("place")
    )
    first_occurrences = unmatched.groupBy("high", "low").agg(
        F.expr("min(place) origin"), F.expr("count(*) n")
    )
    first_occurrences = store(first_occurrences.filter("n > 1"), "first-windows")
    duplicates = salted_join(
        unmatched, first_occurrences, ["high", "low"], skewed_keys
    ).filter("place != origin")
    return (
        comparisons.filter("matched")
        .select(*KEY, "start", "stop")
        .union(duplicates.select("place.*"))
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    """Merge the overlapping ``spans`` of each text and remove the words they cover."""
    words = Words(batch["text"])
    spans = batch["spans"].flatten()
    doc_offsets = words.bounds[offsets_to_parent_indices(list_offsets(batch["spans"]))]
    start_counts, stop_counts = (
        np.bincount(
            doc_offsets + spans.field(endpoint).to_numpy(),
            minlength=len(words.starts) + 1,
        )
        for endpoint in ("start", "stop")
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0
    doc_indices = offsets_to_parent_indices(words.bounds)
    n_removed = sums(is_removed, words.bounds)

    group_starts = np.flatnonzero(run_start_mask(doc_indices, is_removed))
    span_starts = group_starts[is_removed[group_starts]]
    span_lengths = np.diff(group_starts, append=len(is_removed))[
        is_removed[group_starts]
    ]
    start = span_starts - words.bounds[doc_indices[span_starts]]
    repeats = pa.StructArray.from_arrays(
        [start, start + span_lengths], ["start", "stop"]
    )
    remaining_words = to_lists(
        words.to_arrow().filter(~is_removed),
        lengths_to_offsets(words.counts - n_removed),
    )
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "repeats": to_lists(repeats, np.searchsorted(span_starts, words.bounds)),
        "kept_text": pc.binary_join(
            remaining_words, pa.scalar(b" ", pa.large_binary())
        ),
    }
