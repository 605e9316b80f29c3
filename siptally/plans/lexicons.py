"""Lexicon queries: custom dictionaries, term changes, coverage gaps and candidate terms."""

from pyspark.sql import DataFrame, SparkSession

from siptally.jobs import intake, upkeep
from siptally.lexicon import Lexicon
from siptally.operators import (
    dictionaries,
    hand_checks,
    lexicon_changes,
    lexicon_quality,
    vocabulary,
)
from siptally.operators.matching import count_entries
from siptally.plans import sql
from siptally.plans.inputs import load_posts_and_lexicon
from siptally.sources.scratch import make_scratch_path
from siptally.sources.tables import read_table

# Articles and conjunctions in four languages.
FUNCTION_WORDS = [
    ("en", "article", "the"),
    ("en", "article", "a"),
    ("en", "conjunction", "and"),
    ("es", "article", "el"),
    ("es", "article", "la"),
    ("es", "conjunction", "y"),
    ("fr", "article", "le"),
    ("fr", "article", "la"),
    ("fr", "conjunction", "et"),
    ("de", "article", "der"),
    ("de", "article", "die"),
    ("de", "conjunction", "und"),
]


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count function words in the long-form texts of the ``documents`` table."""
    documents = read_table(spark, data_dir, "documents")
    counts = count_entries(documents, Lexicon.from_rows(spark, FUNCTION_WORDS))
    return counts.withColumnsRenamed({"drink_type": "category", "posts": "documents"})


DOCUMENT_TERM_COUNTS_SQL = f"""
    SELECT lang, drink_type AS category, term, count(doc_id) AS mentions,
        count(DISTINCT doc_id) AS documents
    FROM {sql.lexicon_values(FUNCTION_WORDS)} LEFT JOIN (
        SELECT doc_id, lang, unnest(string_split(lower(text), ' ')) AS term FROM documents
    ) USING (lang, term)
    GROUP BY ALL
"""


def custom_dictionary_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ``custom_terms`` and compute the language share report for each dictionary."""
    terms = read_table(spark, data_dir, "custom_terms")
    entries = intake.validate_dictionaries(
        terms, make_scratch_path(spark, "rejected-terms")
    )
    return dictionaries.compute_dictionary_share(
        read_table(spark, data_dir, "posts"), entries
    )


CUSTOM_DICTIONARY_SHARE_SQL = f"""
    WITH {sql.matching_ctes()},
    entries AS (
        SELECT DISTINCT dict_name, lang, category, trim(lower(term), ' ') AS term FROM custom_terms
        WHERE lang <> '' AND category <> '' AND regexp_full_match(term, ' *[^ ]+ *')
    ),
    found AS (SELECT row_id, dict_name, category FROM tokens JOIN entries USING (lang, term))
    SELECT dict_name, lang, category, count(*) AS count,
        sum(count(*)) OVER (PARTITION BY dict_name, lang)::BIGINT AS num, count / num AS percentage
    FROM p JOIN (SELECT DISTINCT dict_name, lang FROM entries) USING (lang)
    LEFT JOIN found USING (row_id, dict_name)
    GROUP BY dict_name, lang, category
    QUALIFY category IS NOT NULL
"""


def phrase_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of multi-word dictionary terms, which single-token matching misses."""
    return dictionaries.count_phrase_mentions(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "custom_terms"),
    )


PHRASE_MENTIONS_SQL = """
    WITH phrases AS (
        SELECT DISTINCT dict_name, lang, category, regexp_extract_all(lower(term), '[^ ]+') AS parts
        FROM custom_terms WHERE lang <> '' AND category <> '' AND len(parts) > 1
    ),
    texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, lang, regexp_extract_all(lower(text), '[^ ]+') words
        FROM posts
    ),
    places AS (
        SELECT row_id, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
    SELECT dict_name, phrases.lang, category, array_to_string(parts, ' ') AS phrase,
        count(*) AS mentions, count(DISTINCT row_id) AS posts
    FROM phrases JOIN places ON places.lang = phrases.lang AND word = parts[1]
    JOIN texts USING (row_id)
    WHERE words[place:place + len(parts) - 1] = parts
    GROUP BY ALL
"""


def restate_after_term_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``term_changes`` into the stored lexicon and compare old and new mention counts."""
    posts, old_lexicon = load_posts_and_lexicon(spark, data_dir)
    table = upkeep.lexicon_table(
        spark, make_scratch_path(spark, "lexicon"), initial=old_lexicon
    )
    new_lexicon = upkeep.merge_term_changes(
        table, read_table(spark, data_dir, "term_changes")
    )
    return lexicon_changes.restate_mentions(posts, old_lexicon, new_lexicon)


_EDITS = """(
    SELECT lang, drink_type, term, op, changed_at, change_id FROM term_changes
    WHERE op IN ('add', 'remove')
    UNION ALL
    SELECT lang, drink_type, term, 'add', TIMESTAMP '-infinity', NULL FROM drink_terms
)"""

RESTATE_AFTER_TERM_CHANGES_SQL = f"""
    WITH {sql.matching_ctes()},
    entries AS (
        SELECT lang, drink_type, term, bool_or(change_id IS NULL) AS in_old,
            last(op ORDER BY changed_at, change_id) = 'add' AS in_new
        FROM {_EDITS} GROUP BY ALL
    )
    SELECT lang, drink_type, count(row_id) FILTER (in_old) AS old_mentions,
        count(row_id) FILTER (in_new) AS new_mentions,
        count(row_id) FILTER (NOT in_old) AS gained, count(row_id) FILTER (NOT in_new) AS lost
    FROM entries LEFT JOIN tokens USING (lang, term) WHERE in_old OR in_new GROUP BY ALL
"""


def mentions_as_of_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly mentions using the lexicon as of each post's creation time."""
    changes = read_table(spark, data_dir, "term_changes")
    return lexicon_changes.count_mentions_as_of(
        *load_posts_and_lexicon(spark, data_dir), changes
    )


MENTIONS_AS_OF_LEXICON_SQL = f"""
    WITH {sql.matching_ctes()}
    SELECT strftime(created_ts, '%Y-%m') AS month, lang, drink_type, count(*) AS mentions
    FROM (
        SELECT row_id, position, created_ts, lang, drink_type,
            last(op ORDER BY changed_at, change_id) AS op
        FROM tokens JOIN {_EDITS} USING (lang, term) JOIN p USING (row_id, lang)
        WHERE changed_at <= created_ts GROUP BY ALL
    )
    WHERE op = 'add' GROUP BY ALL
"""


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's share of its category's mentions, including unmatched entries."""
    return lexicon_quality.lexicon_coverage(*load_posts_and_lexicon(spark, data_dir))


LEXICON_COVERAGE_SQL = f"""
    WITH {sql.matching_ctes()}
    SELECT lang, drink_type, term, count(row_id) AS mentions, count(DISTINCT post_id) AS posts,
        count(DISTINCT user_id) AS authors,
        count(row_id) / nullif(sum(count(row_id)) OVER (PARTITION BY lang, drink_type), 0) AS share
    FROM (SELECT DISTINCT * FROM drink_terms)
    LEFT JOIN (tokens JOIN p USING (row_id, lang)) USING (lang, term)
    GROUP BY lang, drink_type, term
"""


def tokenizer_recall_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure mentions missed by space tokenization due to punctuation, newlines and accents."""
    return lexicon_quality.compare_tokenizer_recall(
        *load_posts_and_lexicon(spark, data_dir)
    )


TOKENIZER_RECALL_GAIN_SQL = rf"""
    WITH {sql.matching_ctes()},
    words AS (
        SELECT lang, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term FROM posts
    ),
    found AS (
        SELECT lang, drink_type, 'strict' AS way FROM mentions
        UNION ALL
        SELECT lang, drink_type, 'word' FROM words JOIN drink_terms USING (lang, term)
        UNION ALL
        SELECT lang, drink_type, 'folded'
        FROM (SELECT lang, strip_accents(term) AS term FROM words)
        JOIN (SELECT DISTINCT lang, drink_type, strip_accents(term) AS term FROM drink_terms)
            USING (lang, term)
    )
    SELECT lang, drink_type, count(*) FILTER (way = 'strict') AS strict_mentions,
        count(*) FILTER (way = 'word') AS word_mentions,
        count(*) FILTER (way = 'folded') AS folded_mentions
    FROM (SELECT DISTINCT lang, drink_type FROM drink_terms)
    LEFT JOIN found USING (lang, drink_type) GROUP BY ALL
"""


def misspelt_term_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words at edit distance 1 from a term, to detect typos in posts and in the lexicon."""
    return lexicon_quality.find_misspelling_candidates(
        *load_posts_and_lexicon(spark, data_dir)
    )


MISSPELT_TERM_CANDIDATES_SQL = rf"""
    WITH {sql.matching_ctes()},
    vocabulary AS (SELECT lang, term, count(*) AS n FROM tokens GROUP BY ALL),
    unlisted AS (
        SELECT lang, term AS candidate, n AS candidate_count
        FROM vocabulary ANTI JOIN drink_terms USING (lang, term)
        WHERE regexp_full_match(term, '\pL+')
    )
    SELECT lang, term, candidate, candidate_count, coalesce(n, 0) AS term_count
    FROM (SELECT DISTINCT lang, term FROM drink_terms WHERE length(term) >= 5)
    LEFT JOIN vocabulary USING (lang, term) JOIN unlisted USING (lang)
    WHERE (candidate[:2] = term[:2] OR candidate[-2:] = term[-2:]) AND list_bool_or([
        left(candidate, i) = left(term, i) AND (
            candidate[i + 2:] IN (term[i + 1:], term[i + 2:]) OR candidate[i + 1:] = term[i + 2:]
        ) FOR i IN range(length(term) + 1)
    ])
"""


def borrowed_term_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drink terms that go unmatched because they are only listed for other languages."""
    return lexicon_quality.find_cross_language_terms(
        *load_posts_and_lexicon(spark, data_dir)
    )


BORROWED_TERM_MENTIONS_SQL = f"""
    WITH {sql.matching_ctes()}
    SELECT lang, term, drink_type, count(*) AS occurrences, count(DISTINCT row_id) AS posts
    FROM tokens ANTI JOIN drink_terms USING (lang, term)
    JOIN (SELECT DISTINCT term, drink_type FROM drink_terms) USING (term)
    GROUP BY ALL
"""


def category_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten out-of-lexicon words by lift for each language and category."""
    return vocabulary.find_context_words(*load_posts_and_lexicon(spark, data_dir))


CATEGORY_CONTEXT_WORDS_SQL = f"""
    WITH {sql.matching_ctes(sql.UNIQUE_POSTS)},
    words AS (
        SELECT DISTINCT row_id, lang, term AS word
        FROM tokens ANTI JOIN drink_terms USING (lang, term) WHERE term <> ''
    ),
    types AS (SELECT DISTINCT row_id, lang, drink_type FROM mentions)
    SELECT lang, drink_type, word, together, word_posts,
        (together / word_posts) / (type_posts / all_posts) AS lift,
        row_number() OVER (
            PARTITION BY lang, drink_type ORDER BY together / word_posts DESC, together DESC, word
        )::INT AS rank
    FROM (
        SELECT lang, drink_type, word, count(*) AS together
        FROM words JOIN types USING (row_id, lang) GROUP BY ALL HAVING together >= 3
    )
    JOIN (SELECT lang, word, count(*) AS word_posts FROM words GROUP BY ALL) USING (lang, word)
    JOIN (SELECT lang, drink_type, count(*) AS type_posts FROM types GROUP BY ALL)
        USING (lang, drink_type)
    JOIN (SELECT lang, count(*) AS all_posts FROM p GROUP BY ALL) USING (lang)
    QUALIFY rank <= 10
"""


def lexicon_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover new slang in three passes by finding words that mostly co-occur with known terms."""
    new_terms = vocabulary.bootstrap_lexicon(
        *load_posts_and_lexicon(spark, data_dir), passes=3
    )
    return new_terms.withColumnRenamed("added_in", "round")


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 posts per entry for manual review."""
    return hand_checks.sample_matches(*load_posts_and_lexicon(spark, data_dir), size=20)


def term_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entry's precision (how often it refers to a drink) from ``sense_labels``."""
    labels = read_table(spark, data_dir, "sense_labels")
    return hand_checks.estimate_term_precision(
        *load_posts_and_lexicon(spark, data_dir), labels
    )


TERM_PRECISION_SQL = f"""
    WITH {sql.matching_ctes()},
    labels AS (
        SELECT post_id, avg(about_drink::INT) > 0.5 AS label
        FROM (SELECT DISTINCT * FROM sense_labels)
        GROUP BY post_id HAVING avg(about_drink::INT) <> 0.5
    )
    SELECT lang, drink_type, term, count(*) AS posts, count(label) AS labelled,
        count(*) FILTER (label) AS confirmed, avg(label::INT) AS "precision",
        count(*) * avg(label::INT) AS corrected_posts
    FROM (SELECT DISTINCT lang, drink_type, term, post_id FROM mentions)
    LEFT JOIN labels USING (post_id) GROUP BY lang, drink_type, term
"""
