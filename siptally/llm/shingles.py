"""Word shingle sets and exact candidate filters for Jaccard similarity search.

Nearly all document pairs are at Jaccard distance 1, so pivot-based partitioning cannot separate
them. Before computing any distances, the sets are grouped into blocks without losing similar pairs.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    mix,
    offsets_to_parent_indices,
    lookup_sorted,
    concat_ranges,
    run_start_mask,
    sums,
    to_lists,
)
from siptally.llm.batches import with_computed_columns, map_texts
from siptally.llm.tables import KEY, find_hot_keys, store, store_with_metrics
from siptally.llm.words import Words, gram_hashes
from siptally.operators.joins import broadcast_if_small, hot_keys, salted_join

BUCKET_SHINGLES = 500_000


class ShingleSets:
    """The distinct shingle hashes for a batch of texts, sorted within each text.

    A text with fewer than ``size`` words produces a single shingle containing all of its words.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts, lower=True)
        padding = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        lengths = words.counts + padding
        counts = np.maximum(lengths - size + 1, 0)
        hashes = gram_hashes(padded, size)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        distinct_mask = run_start_mask(hashes, offsets_to_parent_indices(offsets))
        self.values = hashes[distinct_mask]
        self.sizes = sums(distinct_mask, offsets)
        self.bounds = lengths_to_offsets(self.sizes)

    def ids(self) -> np.ndarray:
        """Return a 64-bit hash of each set, or 0 for an empty set."""
        return sums(mix(self.values), self.bounds).view(np.int64)

    def probed(self, threshold: Fraction) -> np.ndarray:
        """Return a mask that samples shingles by hash, at a rate above what a similar set can lack."""
        sample_rate = min(1, Fraction(8, 5) * (1 - threshold) + Fraction(1, 50))
        return self.values <= np.uint64(int(sample_rate * (2**64 - 1)))


def describe_sets(texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Replace ``text`` with its ``set_id``, ``n_shingles`` and ``n_probed``."""

    def compute_set_stats(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets(batch["text"], size)
        n_probed = sums(sets.probed(threshold), sets.bounds)
        return {"set_id": sets.ids(), "n_shingles": sets.sizes, "n_probed": n_probed}

    schema = "set_id bigint, n_shingles bigint, n_probed bigint"
    return with_computed_columns(texts, compute_set_stats, schema).drop("text")


def find_candidate_sets(
    texts: DataFrame,
    distinct_sets: DataFrame,
    total_probed: int,
    size: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``shingles`` of each distinct set, pruning sets that provably have no match.

    A set has no match if more than ``1 - threshold`` of its shingles are unique to it. Most sets
    can be pruned using only the probed shingles, which are shuffled as packed 32-bit hashes. A hash
    collision only makes a shingle appear shared, so it cannot cause a false negative.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(4 * num_partitions, math.ceil(total_probed / BUCKET_SHINGLES))
    bucket_fn = partial(
        _bucket_shingles, size=size, threshold=threshold, buckets=buckets
    )
    schema = "bucket bigint, tokens array<int>, owners array<bigint>"
    bucketed = map_texts(texts.select("text"), bucket_fn, schema, limit=6 << 20)
    overlaps = bucketed.groupBy("bucket").applyInArrow(
        _emit_overlapping_set_ids, "set_id bigint"
    )
    scaled_unique_count = f"(n_probed - coalesce(count, 0)) * {threshold.denominator}"
    candidates = distinct_sets.join(
        overlaps.groupBy("set_id").count(), "set_id", "left"
    ).filter(
        f"{scaled_unique_count} <= n_shingles * {threshold.denominator - threshold.numerator}"
    )
    candidates = store(candidates.select("first.*", "set_id", "n_shingles"), "sociable")

    def compute_shingles(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets(batch["text"], size)
        return {"shingles": to_lists(sets.values, sets.bounds)}

    candidate_texts = texts.join(broadcast_if_small(candidates), KEY).select(
        "set_id", "n_shingles", "text"
    )
    sets = with_computed_columns(
        candidate_texts.dropDuplicates(["set_id"]),
        compute_shingles,
        "shingles array<bigint>",
    )
    return store(sets.drop("text"), "sets")


def _bucket_shingles(
    batch: pa.RecordBatch, size: int, threshold: Fraction, buckets: int
) -> dict:
    """Hash-partition a batch's probed shingles and their set ids into one row per bucket."""
    sets = ShingleSets(batch["text"], size)
    set_ids = sets.ids()
    is_first = np.zeros(len(set_ids), bool)
    is_first[np.unique(set_ids, return_index=True)[1]] = True
    probe_mask = sets.probed(threshold) & np.repeat(is_first, sets.sizes)
    tokens = sets.values[probe_mask]
    owner_ids = np.repeat(set_ids, sets.sizes)[probe_mask]

    # Salt shingles shared within the batch to avoid skew from very common ones. Keep one unsalted
    # entry with no owner so that sets in other batches can still match it.
    sorted_tokens = np.sort(tokens)
    shared_tokens = np.unique(sorted_tokens[~run_start_mask(sorted_tokens)])
    salt_mask = lookup_sorted(shared_tokens, tokens) >= 0
    tokens[salt_mask] = mix(tokens[salt_mask] + set_ids.view(np.uint64).sum())
    tokens = np.concatenate([tokens, shared_tokens])
    owner_ids = np.concatenate([owner_ids, np.zeros(len(shared_tokens), np.int64)])

    bucket_ids = (mix(tokens) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids[order])), len(order))
    return {
        "bucket": bucket_ids[order[offsets[:-1]]],
        "tokens": to_lists(tokens[order].astype(np.int32), offsets),
        "owners": to_lists(owner_ids[order], offsets),
    }


def _emit_overlapping_set_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a set's id once for each shingle in this bucket that it shares with another set."""
    tokens = np.zeros(0, np.int32)
    owner_ids = np.zeros(0, np.int64)
    for batch in batches:
        tokens = np.concatenate([tokens, from_lists(batch["tokens"])[0]])
        owner_ids = np.concatenate([owner_ids, from_lists(batch["owners"])[0]])
        order = np.argsort(tokens)
        tokens = tokens[order]
        owner_ids = owner_ids[order]
        offsets = np.append(np.flatnonzero(run_start_mask(tokens)), len(tokens))
        is_new_pair = run_start_mask(tokens, owner_ids)
        is_shared = sums(is_new_pair, offsets) > 1
        emit_mask = (
            is_new_pair & np.repeat(is_shared, np.diff(offsets)) & (owner_ids != 0)
        )
        yield pa.record_batch({"set_id": owner_ids[emit_mask]})
        # Keep one entry per shingle for the next batch, clearing its owner if already emitted.
        tokens = tokens[offsets[:-1]]
        owner_ids = np.where(is_shared, 0, owner_ids[offsets[:-1]])


def prefix_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group sets by prefix filtering so that every similar pair shares a block (Xiao et al., 2008).

    With shingles sorted by ascending frequency, the first one that two similar sets share is within
    the first ``1 - t`` of the larger set and the first ``(1 - t) / (1 + t)`` of the smaller.
    Returns ``block``, ``set_id``, ``n_shingles`` and ``leader``, the block's representative member.
    Blocks with identical members are deduplicated.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    postings = sets.selectExpr("set_id", "n_shingles", "explode(shingles) AS block")
    counts = store(
        postings.groupBy("block").count().filter("count > 1"), "shingle-counts"
    )
    postings_with_counts = salted_join(
        postings, counts, ["block"], find_hot_keys(counts, "block")
    )
    shared_shingles = postings_with_counts.groupBy("set_id", "n_shingles").agg(
        F.expr("sort_array(collect_list(struct(count, block))).block AS shared")
    )
    # Shingles unique to a set sort first, which shortens both prefixes.
    long_prefix_len = f"size(shared) - (n_shingles * {numerator} - 1) DIV {denominator}"
    short_prefix_len = f"size(shared) - (n_shingles * {2 * numerator} - 1) DIV {numerator + denominator}"
    prefixes = shared_shingles.selectExpr(
        "set_id",
        "n_shingles",
        f"{short_prefix_len} AS shorter",
        f"posexplode(slice(shared, 1, CAST(greatest({long_prefix_len}, 0) AS int))) AS (position, block)",
    ).selectExpr("block", "set_id", "n_shingles", "position < shorter AS early")
    prefixes, (skewed_keys,) = store_with_metrics(
        prefixes, "prefixes", hot_keys("block")
    )

    blocks = (
        prefixes.groupBy("block")
        .agg(
            F.expr("count(*) AS members"),
            F.expr("bit_xor(xxhash64(set_id)) AS roster"),
            F.expr("min(set_id) AS leader"),
            F.expr("bool_or(early) AS early"),
        )
        .filter("members > 1 AND early")
        .groupBy("members", "roster", "leader")
        .agg(F.expr("min(block) AS block"))
    )
    blocks = store(blocks.select("block", "leader"), "leaders")
    return store(
        salted_join(prefixes.drop("early"), blocks, ["block"], skewed_keys), "blocks"
    )
