"""Track lexicon history from a change log.

Each change identifies an entry and has an ``op``, ``add`` or ``remove``, that takes effect at
``changed_at``. For changes with the same timestamp, the highest ``change_id`` takes precedence.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siptally.functions.clock import month_of
from siptally.lexicon import ENTRY, Lexicon
from siptally.operators.joins import broadcast_if_small
from siptally.operators.matching import count_entries, match_terms
from siptally.operators.posts import parse_post_timestamps


def build_validity_periods(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each entry's ``[valid_from, valid_to)`` periods. A null bound is open-ended.

    ``entries`` is the initial snapshot, before any changes.
    """
    events = changes.filter("op IN ('add', 'remove')").select(
        *ENTRY, "op", "changed_at", "change_id"
    )
    initial = entries.select(*ENTRY).distinct().withColumn("op", F.lit("add"))
    entry_window = Window.partitionBy(*ENTRY).orderBy("changed_at", "change_id")
    return (
        events.unionByName(initial, allowMissingColumns=True)
        .withColumn("previous_op", F.lag("op", default="remove").over(entry_window))
        .filter("op != previous_op")
        .withColumn("valid_to", F.lead("changed_at").over(entry_window))
        .filter("op = 'add'")
        .selectExpr(*ENTRY, "changed_at AS valid_from", "valid_to")
    )


def apply_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the active entries after applying all changes. This operation is idempotent."""
    return (
        build_validity_periods(entries, changes)
        .filter("valid_to IS NULL")
        .select(*ENTRY)
    )


def count_mentions_as_of(
    posts: DataFrame, lexicon: Lexicon, changes: DataFrame
) -> DataFrame:
    """Count mentions per month, language and category using the entries valid at post creation."""
    periods = build_validity_periods(lexicon.entries, changes)
    combined_lexicon = lexicon.extend(changes)
    return (
        parse_post_timestamps(match_terms(posts, combined_lexicon))
        .join(broadcast_if_small(periods), list(ENTRY))
        .filter(
            "nvl(valid_from <= created_ts, true) AND nvl(created_ts < valid_to, true)"
        )
        .groupBy(month_of("created_ts").alias("month"), "lang", "drink_type")
        .agg(F.expr("count(*) AS mentions"))
    )


def restate_mentions(
    posts: DataFrame, old_lexicon: Lexicon, new_lexicon: Lexicon
) -> DataFrame:
    """Count mentions per language and category under two lexicons in one pass over the posts.

    ``gained`` counts mentions of added entries, and ``lost`` counts mentions of removed entries.
    """
    membership = (
        old_lexicon.entries.withColumn("in_old", F.lit(True))
        .join(
            new_lexicon.entries.withColumn("in_new", F.lit(True)), list(ENTRY), "full"
        )
        .fillna(False)
    )
    combined_lexicon = old_lexicon.extend(new_lexicon.entries)
    return (
        count_entries(posts, combined_lexicon)
        .join(membership, list(ENTRY))
        .groupBy("lang", "drink_type")
        .agg(
            F.expr("sum(if(in_old, mentions, 0)) AS old_mentions"),
            F.expr("sum(if(in_new, mentions, 0)) AS new_mentions"),
            F.expr("sum(if(in_old, 0, mentions)) AS gained"),
            F.expr("sum(if(in_new, 0, mentions)) AS lost"),
        )
    )
