"""Per-author drink recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.lexicon import ENTRY, Lexicon
from siptally.operators.authors import filter_known_authors
from siptally.operators.joins import broadcast_if_small
from siptally.operators.matching import find_terms
from siptally.operators.posts import deduplicate_posts
from siptally.sources.scratch import materialize

# Weight, in mentions, of the language-level prior used to smooth an author's preferences.
_PRIOR_MENTIONS = 8


def _build_author_features(usage: DataFrame) -> DataFrame:
    """Return each author's main ``lang``, ``mentions``, ``by_category`` and ``named`` terms."""
    return (
        usage.repartition("user_id")
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY user_id, lang) AS in_lang",
            "sum(count) OVER (PARTITION BY user_id, drink_type) AS in_category",
        )
        .groupBy("user_id")
        .agg(
            F.expr("min_by(lang, struct(-in_lang, lang)) AS lang"),
            F.expr("sum(count) AS mentions"),
            F.expr(
                "map_from_entries(collect_set(struct(drink_type, in_category))) AS by_category"
            ),
            F.expr("collect_set(term) AS named"),
        )
    )


def _build_candidate_terms(usage: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Collect each language's candidate terms into ``menu``, weighted by author count.

    ``prior`` is the category's share of the language; ``appeal`` is the term's share of the category.
    """
    author_counts = usage.groupBy(*ENTRY).agg(F.expr("count(*) AS authors"))
    category_weight = "sum(weight) OVER (PARTITION BY lang, drink_type)"
    return (
        lexicon.entries.join(author_counts, list(ENTRY), "left")
        .withColumn("weight", F.expr("nvl(authors, 0) + 0.5D"))
        .selectExpr(
            *ENTRY,
            f"{category_weight} / sum(weight) OVER (PARTITION BY lang) AS prior",
            f"weight / {category_weight} AS appeal",
        )
        .groupBy("lang")
        .agg(F.expr("collect_list(struct(term, drink_type, prior, appeal)) AS menu"))
    )


def recommend_drinks(posts: DataFrame, lexicon: Lexicon, top: int = 3) -> DataFrame:
    """For each author with mentions, return the ``top`` unmentioned terms in their main language.

    A term's ``score`` is the author's affinity for its category, shrunk towards the language-level
    prior, times the term's popularity within the category. Candidates are ranked in an array on
    the author's row to avoid building an author-by-term table.
    """
    matches = find_terms(filter_known_authors(posts), lexicon)
    mentions = deduplicate_posts(matches, "user_id", "lang", "term", "position").join(
        broadcast_if_small(lexicon.rows), ["lang", "term"]
    )
    usage = materialize(mentions.groupBy("user_id", *ENTRY).count(), "term-usage")
    affinity = f"""
        (nvl(by_category[entry.drink_type], 0) + {_PRIOR_MENTIONS} * entry.prior)
        / (mentions + {_PRIOR_MENTIONS})
    """
    ranked_candidates = f"""
        sort_array(transform(
            filter(menu, entry -> NOT array_contains(named, entry.term)),
            entry -> struct(-({affinity}) * entry.appeal AS loss, entry.term AS term)
        )) AS ranked
    """
    return (
        _build_author_features(usage)
        .join(
            broadcast_if_small(
                materialize(_build_candidate_terms(usage, lexicon), "menus")
            ),
            "lang",
        )
        .selectExpr("user_id", "lang", ranked_candidates)
        .selectExpr(
            "*",
            f"posexplode(slice(array_distinct(ranked.term), 1, {top:d})) AS (i, term)",
        )
        .selectExpr(
            "user_id",
            "i + 1 AS rank",
            "lang",
            "term",
            "-element_at(ranked.loss, int(array_position(ranked.term, term))) AS score",
        )
    )
