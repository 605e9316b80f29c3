"""Toxicity scoring with weak supervision.

1. If labelled rows are available, mine extra lexicons of words and stems that indicate toxicity.
2. Apply all lexicons and patterns to every document as labelling functions (``voters``).
3. Fit a generative model on the vote pattern counts to estimate voter accuracies and correlations
   (``label_model``), which gives each document a probabilistic label.
4. Train a linear classifier on those labels, using hashed words and voter evidence as features. It
   generalizes to words that no voter covers, and it alone produces the final score.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    mix,
    offsets_to_parent_indices,
    run_start_mask,
    to_lists,
)
from siptally.llm.batches import with_computed_columns, map_texts, share
from siptally.llm.label_model import LabelModel, fit_label_model, sigmoid
from siptally.llm.linear import SparseMatrix, fit_logistic
from siptally.llm.tables import store, store_with_metrics
from siptally.llm.voters import (
    PATTERNS,
    SEED_LEXICONS,
    VoterFeatures,
    Voters,
    cue_hashes,
    tokenize_words,
)
from siptally.llm.words import gram_hashes

WORD_FEATURES = 1 << 18

# Lexicon mining: the cap on a cue's count per text, and its minimum share in toxic texts.
_MAX_REPEATS, _MIN_PRECISION = 3, 0.7
# Split mined words across several voters so that the label model can observe their agreement.
_WORD_VOTERS = 3
_BANDS = 4
_WORD_PENALTY, _EVIDENCE_PENALTY = 1.0, 0.02
_VALID_TEXT_SQL = "make_valid_utf8(text) AS text"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model: the voters, the label model and the classifier weights."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

        Both depend only on the row's full ``text``. Null text is scored as an empty string.
        Empty input gives empty output. Other columns pass through unless named like an output.
        """
        shared_model = share(docs.sparkSession, self)

        def predict(batch: pa.RecordBatch) -> dict:
            model = shared_model.value
            scores = sigmoid(
                _build_features(model.voters.poll(batch["text"])).times(model.weights)
            )
            return {
                "score": scores,
                "predicted": (scores >= threshold).astype(np.int32),
            }

        return with_computed_columns(
            docs, predict, "score double, predicted int", [F.expr(_VALID_TEXT_SQL)]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] | None = None,
    patterns: Mapping[str, str] = PATTERNS,
    max_labelled: int = 20_000,
    max_cues: int = 100_000,
    training_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Fit a model on the ``text`` of ``docs`` and optional ``labels`` (``doc_id``, ``toxic``).

    The label model uses all documents. At most ``max_labelled`` labels are used, to mine at most
    ``max_cues`` words and stems. The classifier is fitted on about ``training_bytes`` of distinct
    texts with their posterior labels. Both samples are hash-based, so reruns are deterministic.

    Label rows containing nulls are dropped. Multiple labels for a document are resolved by majority
    vote, with ties counted as toxic. If there is no training text, every score is 0.5.
    """
    if lexicons is None:
        lexicons = {name: words.split() for name, words in SEED_LEXICONS.items()}
    texts = docs.selectExpr(_VALID_TEXT_SQL, "CAST(NULL AS double) AS toxic")
    mined_lexicons = {}
    all_texts = texts
    if labels is not None:
        examples = _select_training_examples(docs, labels, max_labelled)
        all_texts = texts.unionByName(examples)
        mined_lexicons = _mine_lexicons(examples, max_cues)
    voters = Voters(lexicons, mined_lexicons, patterns)
    label_model, total_bytes = _fit_label_model(all_texts, voters)

    in_sample = (
        F.pmod(
            F.xxhash64("text"), F.lit(max(1, math.ceil(total_bytes / training_bytes)))
        )
        == 0
    )
    sample = texts.filter(in_sample).select("text").distinct()
    return ToxicityModel(
        voters, label_model, _fit_classifier(sample, voters, label_model)
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, whose rare words would be mined as cues."""
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.expr("round(avg(CAST(toxic AS double))) AS toxic"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(limit)
    labelled = docs.selectExpr("doc_id", _VALID_TEXT_SQL).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    labelled = labelled.select("text", "toxic").distinct()
    with_bands = with_computed_columns(labelled, _band_hashes, "bands array<bigint>")
    with_bands = store(
        with_bands.withColumn("id", F.xxhash64("text", "toxic")), "examples"
    )
    min_ids = (
        with_bands.withColumn("band", F.explode("bands"))
        .groupBy("band", "toxic")
        .min("id")
    )
    deduped_ids = (
        min_ids.groupBy(F.col("min(id)").alias("id"))
        .count()
        .filter(F.col("count") == _BANDS)
    )
    return store(
        with_bands.join(deduped_ids, "id", "left_semi").select("text", "toxic"),
        "examples",
    )


def _band_hashes(batch: pa.RecordBatch) -> dict:
    """Compute LSH bands of two MinHash values each; near-duplicates usually share a band."""
    words = tokenize_words(batch["text"])
    text_idx = offsets_to_parent_indices(words.bounds)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], 2), 0)
    trigrams = gram_hashes(padded, 3)[np.arange(len(text_idx)) + 2 * text_idx]
    signatures = np.full((2 * _BANDS, len(batch)), 2**64 - 1, np.uint64)
    for seed, min_hashes in enumerate(signatures):
        np.minimum.at(min_hashes, text_idx, mix(trigrams + np.uint64(seed)))
    bands = (signatures[::2] + signatures[1::2]).T + np.arange(_BANDS, dtype=np.uint64)
    return {"bands": to_lists(bands.ravel(), _BANDS * np.arange(len(batch) + 1))}


def _count_cues(batch: pa.RecordBatch) -> dict:
    """Count each cue's occurrences in the toxic and clean texts of a batch."""
    words = tokenize_words(batch["text"])
    text_idx = offsets_to_parent_indices(words.bounds)
    labels = batch["toxic"].to_numpy()
    parts = []
    for width_idx, cues in enumerate(cue_hashes(words)):
        _, first_idx, repeats = np.unique(
            cues + text_idx.view(np.uint64), return_index=True, return_counts=True
        )
        unique_cues, cue_idx = np.unique(cues[first_idx], return_inverse=True)
        toxic, weight = labels[text_idx[first_idx]], np.minimum(repeats, _MAX_REPEATS)
        counts = [
            np.bincount(cue_idx, weight * mask, len(unique_cues))
            for mask in (toxic, 1 - toxic)
        ]
        parts.append(
            [np.full(len(unique_cues), width_idx), unique_cues.view(np.int64), *counts]
        )
    return dict(
        zip(["width", "cue", "toxic", "clean"], map(np.concatenate, zip(*parts)))
    )


def _mine_lexicons(examples: DataFrame, limit: int) -> dict[str, np.ndarray]:
    """Select toxic cues with a likelihood-ratio test, corrected for multiple comparisons."""
    partial_counts = map_texts(
        examples, _count_cues, "width int, cue bigint, toxic double, clean double"
    )
    class_sums = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    counts, (num_cues, toxic_total, clean_total) = store_with_metrics(
        partial_counts.groupBy("width", "cue").agg(*class_sums),
        "cues",
        F.count("*"),
        *class_sums,
    )
    if not toxic_total or not clean_total:
        return {}
    base_rate = toxic_total / (toxic_total + clean_total)
    likelihood_ratio = f"""
        toxic * ln(toxic / (toxic + clean) / {base_rate!r}D)
        + if(clean = 0, 0, clean * ln(clean / (toxic + clean) / {1 - base_rate!r}D))
    """
    is_candidate = f"toxic > {_MAX_REPEATS} AND toxic >= (toxic + clean) * {max(_MIN_PRECISION, base_rate)}"
    candidates = counts.filter(is_candidate).withColumn(
        "evidence", F.expr(likelihood_ratio)
    )
    candidates = candidates.filter(F.col("evidence") >= math.log(num_cues))
    top_cues = candidates.orderBy(F.desc("evidence"), "cue").limit(limit).toArrow()
    cues = top_cues["cue"].to_numpy().view(np.uint64)
    widths = top_cues["width"].to_numpy()
    voter_ids = np.where(
        widths == 0, (cues % np.uint64(_WORD_VOTERS)).astype(int), -widths
    )
    return {
        f"mined_{'stems' if voter_id < 0 else 'words'}_{abs(voter_id)}": cues[
            voter_ids == voter_id
        ]
        for voter_id in np.unique(voter_ids)
    }


def _pack_votes(votes: np.ndarray) -> np.ndarray:
    return votes @ (1 << np.arange(votes.shape[1]))


def _unpack_votes(packed: pa.ChunkedArray, voters: Voters) -> np.ndarray:
    return packed.to_numpy()[:, None] >> np.arange(len(voters.names)) & 1 == 1


def _fit_label_model(texts: DataFrame, voters: Voters) -> tuple[LabelModel, int]:
    """Fit the label model on the votes for all texts, and return it with the corpus size in bytes.

    Only aggregates per vote pattern are collected, so the number of voters bounds the row count.
    """

    def compute_votes(batch: pa.RecordBatch) -> dict:
        return {"votes": _pack_votes(voters.poll(batch["text"]).votes)}

    size_expr = F.expr("sum(coalesce(octet_length(text), 0) + 100) AS size")
    grouped = with_computed_columns(texts, compute_votes, "votes bigint").groupBy(
        "votes", "toxic"
    )
    vote_stats = grouped.agg(F.expr("count(*) AS n"), size_expr).toArrow()
    vote_stats = vote_stats.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    counts = vote_stats["n"].to_numpy()
    labels = vote_stats["toxic"].to_numpy()
    model = fit_label_model(
        _unpack_votes(vote_stats["votes"], voters), counts, labels, voters.polarity
    )
    return model, int(vote_stats["size"].to_numpy()[np.isnan(labels)].sum())


def _build_features(voter_features: VoterFeatures) -> SparseMatrix:
    """Build the feature matrix: L2-normalized hashed words, an intercept and voter evidence."""
    num_rows = len(voter_features.votes)
    buckets = (voter_features.word_hashes % np.uint64(WORD_FEATURES)).view(np.int64)
    flat_idx = np.sort(
        offsets_to_parent_indices(voter_features.bounds) * WORD_FEATURES + buckets
    )
    rows, columns = np.divmod(flat_idx[run_start_mask(flat_idx)], WORD_FEATURES)
    values = 1 / np.sqrt(np.bincount(rows)[rows])
    dense = np.column_stack([np.ones(num_rows), voter_features.evidence])
    dense_rows, dense_columns = np.nonzero(dense)
    return SparseMatrix(
        num_rows,
        np.concatenate([rows, dense_rows]),
        np.concatenate([columns, WORD_FEATURES + dense_columns]),
        np.concatenate([values, dense[dense_rows, dense_columns]]),
    )


def _fit_classifier(
    sample: DataFrame, voters: Voters, label_model: LabelModel
) -> np.ndarray:
    def featurize(batch: pa.RecordBatch) -> dict:
        voter_features = voters.poll(batch["text"])
        features = _build_features(voter_features)
        order = np.argsort(features.rows, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(features.rows, minlength=features.height)
        )
        return {
            "target": label_model.posterior(voter_features.votes),
            "slots": to_lists(features.columns[order], offsets),
            "amounts": to_lists(features.values[order].astype(np.float32), offsets),
        }

    featurized = with_computed_columns(
        sample, featurize, "target double, slots array<int>, amounts array<float>"
    )
    table = featurized.withColumn("text", F.xxhash64("text")).toArrow().sort_by("text")
    (columns, offsets), (values, _) = from_lists(table["slots"]), from_lists(
        table["amounts"]
    )
    features = SparseMatrix(
        len(table), offsets_to_parent_indices(offsets), columns.astype(np.int64), values
    )
    num_dense_features = 1 + voters.poll(pa.array([""])).evidence.shape[1]
    penalties = np.repeat(
        [_WORD_PENALTY, _EVIDENCE_PENALTY], [WORD_FEATURES, num_dense_features]
    )
    return fit_logistic(features, table["target"].to_numpy(), penalties)
