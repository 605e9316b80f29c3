"""Corpus queries over the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Each query takes a Spark session and the data directory. Queries that can be expressed in SQL are
followed by their DuckDB equivalent.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.llm.decontamination import decontaminate
from siptally.llm.encoding import TextEncoder
from siptally.llm.jaccard import JaccardJoin
from siptally.llm.main_text import extract_main_text
from siptally.llm.mixing import Mixture, calibrate, tempered_weights
from siptally.llm.pii import replace_personal_data
from siptally.llm.substrings import remove_repeated_passages
from siptally.llm.tables import store_with_metrics
from siptally.llm.token_counts import PieceAutomaton, count_tokens, read_vocabulary
from siptally.llm.token_store import read_token_store, write_token_store
from siptally.llm.topics import Topics, fit_topics, with_word_vectors
from siptally.llm.toxicity import ToxicityModel, fit_toxicity
from siptally.sources.scratch import make_scratch_path

# The Spark config entry for the pseudonymization key. The default is public, so use it only for testing.
SURROGATE_KEY_SETTING = "spark.siptally.surrogate.secret"
_TRIAL_KEY = "trial"

# The fraction of all words retained in the balanced corpus.
KEPT_SHARE = 0.5

_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 3 = 1, false)"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows seen earlier in the corpus; return per-document counts and a hash."""
    result = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return result.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) kept_sha256"
    )


REPEATED_PASSAGES_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS n
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING
        )
    ), repeats AS (
        SELECT doc_id, place FROM windows WHERE n = 20
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
    ), removed AS (
        SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
    ), kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
        FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
        sha256(coalesce(text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)
"""


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _TRIAL_KEY)
    result = replace_personal_data(read_corpus_table(spark, data_dir), key)
    kinds_sql = "array_join(entity_kinds, ',') AS entity_kinds"
    return result.selectExpr("doc_id", "text", "n_entities", kinds_sql)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.75 on 5-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir)).components()


_LOWER_ASCII = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWER_ASCII}, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), words AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM split
    ), shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING
        ) AS shingle
        FROM words QUALIFY place <= greatest(n - 4, 1)
    ), sizes AS (
        SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
    ), shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Each document's greedy word pieces under the vocabulary of ``piece_bpe_32k.model``."""
    vocabulary = read_vocabulary(_tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    result = count_tokens(
        read_corpus_table(spark, data_dir), PieceAutomaton(*vocabulary)
    )
    return result.select("doc_id", "n_words", "n_tokens", "n_unknown")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontaminate(read_corpus_table(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS bigint) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = rf"""
    WITH texts AS (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    ), split AS (
        SELECT is_item, id,
            regexp_extract_all({_LOWER_ASCII}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts
    ), words AS (
        SELECT is_item, id, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM split
    ), ahead AS (
        SELECT *, list(word) OVER (
            PARTITION BY is_item, id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING
        ) AS passage
        FROM words
    ), hits AS (
        SELECT d.id, i.id::VARCHAR AS item,
            unnest(range(d.place, d.place + len(i.passage))) AS place
        FROM ahead d JOIN ahead i ON d.word = i.word AND d.passage[:len(i.passage)] = i.passage
        WHERE NOT d.is_item AND i.is_item AND i.place <= greatest(i.n - 12, 1)
    ), totals AS (
        SELECT id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item)) AS items
        FROM hits GROUP BY id
    )
    SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
        coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
        coalesce(20 * hit >= len(words), false) AS contaminated
    FROM split LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a model on ``docs`` with two thirds of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(f"NOT {_HELD_OUT}"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir)
    scored = train_toxicity_model(spark, docs, data_dir).score(docs)
    return scored.selectExpr("doc_id", f"{_HELD_OUT} AS held_out", "score", "predicted")


def balance_corpus(
    docs: DataFrame, sample_fraction: float = KEPT_SHARE
) -> tuple[DataFrame, Topics, Mixture]:
    """Fit topics and calibrate sampling rates to square-root shares by source, language and topic.

    The sample contains ``sample_fraction`` of all tokens. A level with too few tokens for its
    target share is kept in full, and the shortfall is redistributed to the others.

    Word counts approximate token counts. The returned DataFrame has each document's ``doc_id``,
    ``source``, ``lang``, ``topic`` and ``n_words``, and the ``identity`` hash used for sampling.
    """
    identity = F.xxhash64("doc_id", "text").alias("identity")
    vectors = with_word_vectors(
        docs.select("doc_id", "source", "lang", "text", identity)
    )
    vectors, (total_words,) = store_with_metrics(
        vectors.drop("text"), "word-vectors", F.sum("n_words")
    )
    targets = {
        name: tempered_weights(vectors, name, "n_words") for name in ("source", "lang")
    }
    topics = fit_topics(
        vectors, sorted(row.level for row in targets["lang"].dropna().collect())
    )
    profiles = topics.assign(vectors).drop("vector")
    targets["topic"] = tempered_weights(profiles, "topic", "n_words")
    return (
        profiles,
        topics,
        calibrate(profiles, targets, "n_words", sample_fraction * (total_words or 0)),
    )


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and ``selected`` flag for the balanced corpus."""
    profiles, _, mixture = balance_corpus(read_corpus_table(spark, data_dir))
    return mixture.sample(profiles, identity=F.col("identity")).drop("identity")


def pack_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as ids of ``word_bpe_49k.json`` with the end id 1, and read them back.

    The store goes to ``folder``, or else to scratch space. Returns each document's place, length
    and checksum in it.
    """
    spark = docs.sparkSession
    output_dir = output_dir or make_scratch_path(spark, "token-store")
    tokenizer_path = _tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    write_token_store(
        docs, output_dir, TextEncoder(tokenizer_path, end_id=1, by_word=True)
    )
    return read_token_store(spark, output_dir, with_ids=False)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a compressed token store and read back each document's metadata."""
    return pack_tokens(read_corpus_table(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS bigint) AS n_chars"
    )
