"""Time zone inference from an author's posting hours and language.

Daily activity patterns are similar everywhere. The model learns an hourly activity profile in local
time and each language's distribution of authors over zones. An author's most likely zone is the one
that best aligns their UTC posting hours with that profile.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.functions.clock import HOURS_PER_DAY, offset_hours
from siptally.operators.authors import filter_known_authors
from siptally.operators.joins import broadcast_if_small
from siptally.operators.posts import (
    deduplicate_posts,
    project_posts,
    parse_post_timestamps,
)
from siptally.sources.scratch import materialize

ZONES = range(-12, 15)

# Pseudo-counts, in authors, that give unseen hours and zones a non-zero probability.
_HOUR_SMOOTHING = 0.5
_ZONE_SMOOTHING = 0.02
# Credit for a prediction that is one hour off, relative to an exact match.
_ADJACENT_ZONE_WEIGHT = 0.8


def aggregate_author_activity(posts: DataFrame) -> DataFrame:
    """Aggregate per author: ``posts``, UTC ``hours``, main ``lang`` and last reported zone (``label``)."""
    timestamped = parse_post_timestamps(
        project_posts(filter_known_authors(posts), keep=["post_id", "user_id"])
    )
    reported_offset = F.when(
        F.isnotnull("utc_offset"), F.struct("created_ts", "post_id", "utc_offset")
    )
    by_language = (
        deduplicate_posts(timestamped, "user_id", "lang", "created_ts", "utc_offset")
        .withColumn("hour", F.hour("created_ts"))
        .groupBy("user_id", F.expr("nvl(lang, '') AS lang"))
        .agg(
            F.expr("count(*) AS posts"),
            F.max(reported_offset).alias("stated"),
            *(
                F.expr(f"count_if(hour = {hour}) AS at_{hour}")
                for hour in range(HOURS_PER_DAY)
            ),
        )
    )
    hour_structs = ", ".join(
        f"struct({hour} AS hour, sum(at_{hour}) n)" for hour in range(HOURS_PER_DAY)
    )
    authors = by_language.groupBy("user_id").agg(
        F.expr("sum(posts) AS posts"),
        F.expr(f"filter(array({hour_structs}), h -> h.n > 0) AS hours"),
        F.expr("min_by(lang, struct(-posts, lang)) AS lang"),
        offset_hours(F.expr("max(stated).utc_offset")).alias("label"),
    )
    return materialize(authors, "author-activity")


def _fit_hourly_log_weights(training: DataFrame) -> list[float]:
    """Return each local hour's log weight, weighting authors equally regardless of post count."""
    weights = dict(
        training.selectExpr("label", "posts", "inline(hours)")
        .groupBy(F.expr(f"pmod(hour + label, {HOURS_PER_DAY})"))
        .agg(F.expr("sum(n / posts)"))
        .collect()
    )
    return [
        math.log(weights.get(hour, 0) + _HOUR_SMOOTHING)
        for hour in range(HOURS_PER_DAY)
    ]


def predict_zones(training: DataFrame, authors: DataFrame) -> DataFrame:
    """Add ``predicted``, a UTC offset in whole hours, to ``aggregate_author_activity`` output.

    Labels are read only from ``training``.
    """
    labelled = training.filter("label IS NOT NULL")
    zones_by_language = (
        labelled.filter(F.col("label").between(ZONES[0], ZONES[-1]))
        .groupBy("lang", "label")
        .count()
        .groupBy("lang")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(label, count))) AS zone_authors"
            )
        )
    )
    log_odds = f"""
        transform(sequence({ZONES[0]}, {ZONES[-1]}), zone -> aggregate(
            hours,
            ln(nvl(zone_authors[zone], 0) + {_ZONE_SMOOTHING}D),
            (total, h) -> total + h.n * rhythm[pmod(h.hour + zone, {HOURS_PER_DAY})]
        ))
    """
    adjacent_odds = f"{_ADJACENT_ZONE_WEIGHT}D * (nvl(get(odds, i - 1), 0) + nvl(get(odds, i + 1), 0))"
    return (
        authors.join(broadcast_if_small(zones_by_language), "lang", "left")
        .withColumn("rhythm", F.lit(_fit_hourly_log_weights(labelled)))
        .withColumn("log_odds", F.expr(log_odds))
        .withColumn("best", F.array_repeat(F.array_max("log_odds"), len(ZONES)))
        .withColumn(
            "odds", F.expr("zip_with(log_odds, best, (x, top) -> exp(x - top))")
        )
        .withColumn("gain", F.expr(f"transform(odds, (x, i) -> x + {adjacent_odds})"))
        .selectExpr(
            *authors.columns,
            f"int(array_position(gain, array_max(gain))) - 1 + {ZONES[0]} AS predicted",
        )
    )
