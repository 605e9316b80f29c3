"""Filter, project and preprocess posts for matching."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siptally.functions.clock import (
    parse_created_at,
    local_hour,
    offset_hours,
    utc_hour,
)
from siptally.functions.text import tokenize
from siptally.lexicon import Lexicon
from siptally.operators.joins import broadcast_if_small, fits_broadcast


def project_posts(posts: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Select ``keep``, then ``text``, ``lang``, ``created_at`` and the flattened ``utc_offset``."""
    offset_sql = "try_cast(user.utc_offset AS int) AS utc_offset"
    return posts.select(*keep, "text", "lang", "created_at", F.expr(offset_sql))


def prepare_posts(projected: DataFrame, pattern: str = " ") -> DataFrame:
    """Replace ``text`` with tokenized ``words`` and ``created_at`` with its UTC ``hour``."""
    derived_cols = {"words": tokenize("text", pattern), "hour": utc_hour("created_at")}
    return projected.withColumns(derived_cols).drop("text", "created_at")


def with_words(posts: DataFrame) -> DataFrame:
    """Add ``words`` from ``text``, unless the caller has already tokenized the posts."""
    return (
        posts
        if "words" in posts.columns
        else posts.withColumn("words", tokenize("text"))
    )


def with_local_hour(df: DataFrame) -> DataFrame:
    """Add ``offset_hours`` and the local ``true_hour`` to prepared posts or cube cells."""
    return df.withColumns(
        {
            "offset_hours": offset_hours("utc_offset"),
            "true_hour": local_hour("hour", "utc_offset"),
        }
    )


def filter_languages(df: DataFrame, languages: Iterable[str]) -> DataFrame:
    """Keep the rows whose ``lang`` exactly matches one of ``languages``."""
    return df.filter(F.col("lang").isin(*languages))


def filter_lexicon_languages(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep the rows in a language for which ``lexicon`` has entries."""
    if lexicon.languages is not None:
        return filter_languages(df, lexicon.languages)
    languages = lexicon.entries.select("lang").distinct()
    return df.join(broadcast_if_small(languages), "lang", "left_semi").select(
        *df.columns
    )


def filter_known_offset(df: DataFrame) -> DataFrame:
    """Keep the posts or cube cells with a non-null ``utc_offset``; 0 is a valid offset."""
    return df.filter("utc_offset IS NOT NULL")


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and keep the rows where it is not null, computing it once per row.

    Spark would push a plain filter down to the scan and evaluate ``value`` there a second time,
    even below an aggregation. Exploding zero or one element filters without predicate pushdown.
    """
    non_null_value = F.expr(f"explode(if({name} IS NULL, NULL, array({name})))")
    return df.withColumn(name, value).withColumn(name, non_null_value)


def parse_post_timestamps(posts: DataFrame) -> DataFrame:
    """Parse ``created_at`` into ``created_ts``, dropping posts where it is missing or malformed."""
    return with_non_null_column(posts, "created_ts", parse_created_at("created_at"))


def deduplicate_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Select ``post_id`` and ``columns`` once per post, assuming redeliveries are identical.

    Duplicates are combined before the shuffle, so a heavily duplicated post cannot cause skew.
    """
    return posts.select("post_id", *columns).distinct()


def join_post_columns(df: DataFrame, posts: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from ``posts`` to ``df`` with an inner join on ``post_id``.

    If the IDs in ``df`` are small enough to broadcast, other posts are dropped before the shuffle.
    """
    ids = df.select("post_id")
    post_details = posts.select("post_id", *columns)
    if fits_broadcast(ids):
        post_details = post_details.join(F.broadcast(ids), "post_id", "left_semi")
    return df.join(post_details.dropDuplicates(["post_id"]), "post_id")
