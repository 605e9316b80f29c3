"""Aggregate posts into cubes, and validate and merge cubes.

Each task pre-aggregates its own posts and only the partial counts are shuffled, so building a cube
costs one scan regardless of data skew across languages or hours.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siptally.functions.columns import null_if_empty
from siptally.functions.numbers import (
    DELIVERED_DIGITS,
    positive_count,
    strict_int,
    sum_or_zero,
)
from siptally.lexicon import BILINGUAL, FULL, Lexicon, Profile
from siptally.operators.matching import (
    explode_category_counts,
    explode_mentions,
    filter_matched_posts,
    tag_mentions,
)
from siptally.operators.posts import (
    filter_known_offset,
    filter_languages,
    filter_lexicon_languages,
    prepare_posts,
    project_posts,
    parse_post_timestamps,
)
from siptally.sources.scratch import materialize

CELL_KEYS = ("lang", "utc_offset", "hour")
CUBE_SCHEMA = (
    "drink_type string, lang string, utc_offset int, hour string, count bigint"
)


def _filter_by_profile(profile: Profile, df: DataFrame, lexicon: Lexicon) -> DataFrame:
    if profile.require_offset:
        df = filter_known_offset(df)
    if profile.languages is None:
        return filter_lexicon_languages(df, lexicon)
    return filter_languages(df, profile.languages)


def tag_posts(posts: DataFrame, lexicon: Lexicon, profile: Profile = FULL) -> DataFrame:
    """Filter posts by ``profile``, prepare them and tag them with their ``mentions``."""
    filtered_posts = _filter_by_profile(profile, project_posts(posts), lexicon)
    return tag_mentions(prepare_posts(filtered_posts), profile.restrict(lexicon))


def count_volume(tagged_posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``count`` per ``drink_type`` and ``keys``. Posts without mentions have a null type."""
    return explode_mentions(tagged_posts).groupBy("drink_type", *keys).count()


def mention_cube(
    posts: DataFrame,
    lexicon: Lexicon,
    profile: Profile = FULL,
    keys: Sequence[str] = CELL_KEYS,
) -> DataFrame:
    """Build a cube from batch or streaming posts, computing only the dimensions in ``keys``."""
    cube = count_volume(tag_posts(posts, lexicon, profile), keys)
    return cube if profile.keep_unmatched else filter_matched_cells(cube)


def count_mentions_and_posts(tagged_posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``mentions`` and matching post rows (``posts``) per ``keys`` and ``drink_type``."""
    return (
        explode_category_counts(filter_matched_posts(tagged_posts))
        .groupBy(*keys, "drink_type")
        .agg(F.expr("sum(n) AS mentions"), F.expr("count(*) AS posts"))
    )


def build_matched_cube(
    posts: DataFrame, lexicon: Lexicon, profile: Profile = BILINGUAL
) -> DataFrame:
    """Build a mentions-only cube from per-post counts. It has no denominator for shares."""
    counts = count_mentions_and_posts(tag_posts(posts, lexicon, profile), CELL_KEYS)
    return counts.selectExpr("drink_type", *CELL_KEYS, "mentions AS count")


def build_matched_and_post_cubes(
    posts: DataFrame,
    lexicon: Lexicon,
    profile: Profile = FULL,
    keys: Sequence[str] = CELL_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Build a mentions-only cube and a post-count cube in a single scan."""
    exploded = tag_posts(posts, lexicon, profile).selectExpr(
        *keys, "posexplode_outer(mentions) AS (position, drink_type)"
    )
    cells = exploded.groupBy("drink_type", *keys).agg(
        F.expr("count(*) AS count"), F.expr("count_if(nvl(position, 0) = 0) AS posts")
    )
    cells = materialize(cells, "cells")
    return filter_matched_cells(cells).drop("posts"), cells.selectExpr(
        *keys, "posts AS count"
    )


def build_daily_cube(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build a cube of counts by ``drink_type``, UTC creation ``day`` and ``lang``."""
    parsed_posts = parse_post_timestamps(filter_lexicon_languages(posts, lexicon))
    tagged_posts = tag_mentions(
        parsed_posts.withColumn("day", F.to_date("created_ts")), lexicon
    )
    return count_volume(tagged_posts, ["day", "lang"])


def compare_profiles(
    posts: DataFrame, lexicon: Lexicon, profiles: Sequence[Profile]
) -> DataFrame:
    """Return one row of totals per profile to compare the effects of their counting rules.

    ``volume`` is null for profiles that exclude posts without mentions.
    """
    agg_exprs = []
    for i, profile in enumerate(profiles):
        n = F.size(
            reduce(F.array_remove, profile.excluded_categories, F.col("mentions"))
        )
        agg_exprs += [F.count_if(n > 0).alias(f"matched_{i}"), F.sum(n).alias(f"n_{i}")]
    # Aggregate for all profiles in one pass, then filter by each profile's language and offset rules.
    tagged_posts = tag_mentions(project_posts(posts), lexicon)
    sums = tagged_posts.groupBy("lang", "utc_offset").agg(
        F.expr("count(*) AS posts"), *agg_exprs
    )
    sums = materialize(sums, "profile-sums")
    totals = [
        _filter_by_profile(profile, sums, lexicon)
        .agg(
            F.lit(profile.name).alias("profile"),
            sum_or_zero("posts").alias("posts_kept"),
            sum_or_zero(f"matched_{i}").alias("posts_matched"),
            sum_or_zero(f"n_{i}").alias("mentions"),
        )
        .selectExpr(
            "*",
            f"if({profile.keep_unmatched}, mentions + posts_kept - posts_matched, NULL) volume",
        )
        for i, profile in enumerate(profiles)
    ]
    return reduce(DataFrame.unionByName, totals)


def filter_matched_cells(cube: DataFrame) -> DataFrame:
    """Drop the cells that count posts without mentions."""
    return cube.filter("drink_type IS NOT NULL")


def sum_counts(cube: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Sum ``count`` by ``keys`` into column ``name``. Nulls are grouped like any other value."""
    return cube.groupBy(*keys).agg(F.sum("count").alias(name))


def union_cubes(*cubes: DataFrame) -> DataFrame:
    """Union cubes by column name without aggregating duplicate keys."""
    return reduce(DataFrame.unionByName, cubes)


def merge_cubes(*cubes: DataFrame) -> DataFrame:
    """Merge cubes by summing counts per key. The merge is commutative and associative."""
    return sum_counts(union_cubes(*cubes), ["drink_type", *CELL_KEYS])


def normalize_cube(
    raw_cube: DataFrame, count_digits: int = DELIVERED_DIGITS
) -> DataFrame:
    """Cast raw string columns to the cube schema. Empty and malformed values become null.

    ``hour`` is not parsed, and columns outside the cube schema pass through.
    """
    typed_columns = {
        "col": null_if_empty("col"),
        "lang": null_if_empty("lang"),
        "utc_offset": strict_int("utc_offset"),
        "hour": null_if_empty("hour"),
        "count": positive_count("count", count_digits),
    }
    return raw_cube.withColumns(typed_columns).withColumnRenamed("col", "drink_type")


def clean_cube(raw_cube: DataFrame, count_digits: int = DELIVERED_DIGITS) -> DataFrame:
    """Normalize a raw cube for reporting, keeping cells with a language and a valid count."""
    return normalize_cube(raw_cube, count_digits).filter(
        "lang IS NOT NULL AND count IS NOT NULL"
    )


def count_non_empty_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n_rows`` and each column's non-null, non-empty values as ``n_<column>``."""
    count_exprs = [
        F.count_if(F.length(column) > 0).alias(f"n_{column}") for column in columns
    ]
    return df.groupBy(*by).agg(F.expr("count(*) AS n_rows"), *count_exprs)


def with_validation_verdict(raw_cube: DataFrame) -> DataFrame:
    """Add ``verdict`` to raw cube rows: the first failed validation check, or ``ok``."""

    def is_malformed_int(column: str) -> Column:
        return (F.length(column) > 0) & F.isnull(strict_int(column))

    verdict = (
        F.when(F.expr("col = 'col' AND count = 'count'"), "header")
        .when(F.isnull(positive_count("count")), "bad_count")
        .when(F.isnull(null_if_empty("lang")), "no_lang")
        .when(is_malformed_int("utc_offset"), "bad_offset")
        .when(is_malformed_int("hour"), "bad_hour")
        .otherwise("ok")
    )
    return raw_cube.withColumn("verdict", verdict)
