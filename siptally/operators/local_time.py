"""Local-time shares that need post-level fields not stored in a cube."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siptally.functions.clock import seconds_interval, shift_hour
from siptally.functions.numbers import ratio
from siptally.lexicon import Lexicon
from siptally.operators.cube import count_volume, filter_matched_cells
from siptally.operators.joins import fits_broadcast
from siptally.operators.matching import explode_mentions, tag_mentions
from siptally.operators.posts import (
    filter_known_offset,
    filter_lexicon_languages,
    project_posts,
    parse_post_timestamps,
)
from siptally.operators.sequences import with_previous_value
from siptally.operators.shares import compute_category_share
from siptally.sources.scratch import materialize


def weekday_clock_share(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute category shares by the author's local ``weekday`` (Monday is 1) and ``local_hour``.

    The full UTC offset is added to the timestamp to handle half-hour zones and date boundaries.
    """
    eligible_posts = filter_known_offset(
        filter_lexicon_languages(project_posts(posts), lexicon)
    )
    localized = (
        parse_post_timestamps(eligible_posts)
        .withColumn("clock", F.col("created_ts") + seconds_interval("utc_offset"))
        .selectExpr(
            "lang", "text", "weekday(clock) + 1 AS weekday", "hour(clock) AS local_hour"
        )
    )
    keys = ["weekday", "local_hour"]
    shares = compute_category_share(
        count_volume(tag_mentions(localized, lexicon), keys), keys
    )
    return shares.selectExpr(
        "drink_type", *keys, "count AS mentions", "volume", "percentage"
    )


def compute_hour_share_with_filled_offsets(
    posts: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute local-hour shares, forward-filling missing UTC offsets per author.

    The offset may come from a post in any language, created at or before the same second.
    ``filled_mentions`` counts the mentions whose offset was filled.
    """
    timestamped = parse_post_timestamps(
        project_posts(posts, keep=["post_id", "user_id"])
    )
    tagged = tag_mentions(filter_lexicon_languages(timestamped, lexicon), lexicon)
    missing = tagged.filter("utc_offset IS NULL AND user_id IS NOT NULL")
    missing = missing.groupBy("user_id", "created_ts", "mentions").agg(
        F.expr("count(*) AS posts")
    )
    common_cols = ["created_ts", "utc_offset", "mentions"]
    filled = _forward_fill_offsets(
        materialize(missing, "gaps"), filter_known_offset(timestamped)
    )
    localized = (
        filter_known_offset(tagged)
        .selectExpr(*common_cols, "1L AS posts", "false AS filled")
        .union(filled.selectExpr(*common_cols, "posts", "true AS filled"))
        .withColumn("true_hour", shift_hour(F.hour("created_ts"), "utc_offset"))
    )
    counts = (
        explode_mentions(localized)
        .groupBy("drink_type", "true_hour")
        .agg(
            F.expr("sum(posts) AS mentions"),
            F.expr("sum(if(filled, posts, 0)) filled_mentions"),
        )
        .withColumn("volume", F.sum("mentions").over(Window.partitionBy("true_hour")))
    )
    return filter_matched_cells(counts).withColumn(
        "percentage", ratio("mentions", "volume")
    )


def _forward_fill_offsets(missing: DataFrame, known: DataFrame) -> DataFrame:
    """Forward-fill ``missing`` from each author's ``known`` offsets, dropping unfilled rows."""
    history = known.select("user_id", "created_ts", "post_id", "utc_offset")
    authors = missing.select("user_id").distinct()
    if fits_broadcast(authors):
        history = history.join(F.broadcast(authors), "user_id", "left_semi")
    events = history.distinct().unionByName(missing, allowMissingColumns=True)
    # Sort known offsets first so they can fill other posts created in the same second.
    events = events.withColumn("is_gap", F.isnull("utc_offset"))
    ordered = with_previous_value(
        events, "user_id", ["created_ts", "is_gap", "post_id"], "utc_offset"
    )
    fillable = ordered.filter("is_gap AND previous IS NOT NULL")
    return fillable.withColumn("utc_offset", F.col("previous"))
