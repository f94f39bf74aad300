"""Hashtag reports: first use, co-use pairs, clusters and rolling opinion.

All read kept rows and count a tag once per post however often it repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.analytics import kept_rows, post_tags
from postpulse.operators.graph import connected_components


def tag_first_seen(posts: DataFrame) -> DataFrame:
    """Per tag: first day of use, posts on that day, posts overall."""
    per_day = post_tags(kept_rows(posts, "tags")).groupBy("tag_name", "event_date").agg(
        F.count(F.lit(1)).alias("posts")
    )
    return per_day.groupBy("tag_name").agg(
        F.min("event_date").alias("first_date"),
        F.min_by("posts", "event_date").alias("posts_first_day"),
        F.sum("posts").alias("total_posts"),
    )


def tag_pairs(tags) -> F.Column:
    """All pairs (a, b) with a < b of a post's distinct non-null tags.

    Pairs are built within one post, so their number is bounded by the post's
    own tag count, never by how many posts share a tag.
    """
    s = F.array_sort(F.array_distinct(F.filter(tags, lambda t: t.isNotNull())))
    return F.flatten(
        F.transform(
            s,
            lambda a, i: F.transform(
                F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Pairs of distinct tags used together: kept posts carrying both and their
    mean score. Names are exact; tag_a < tag_b in code point order."""
    kept = kept_rows(posts, "tags")
    pairs = kept.select("sentiment_score", F.explode(tag_pairs(F.col("tags"))).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("sentiment_score").alias("mean_score")
    )


def tag_sentiment_7day(posts: DataFrame, days: int = 7) -> DataFrame:
    """Per tag and day with posts: posts that day, and posts and mean score over
    the ``days`` calendar days ending that day."""
    per_day = post_tags(kept_rows(posts, "tags")).groupBy("tag_name", "event_date").agg(
        F.count(F.lit(1)).alias("posts_day"),
        F.sum("sentiment_score").alias("_sum"),
        F.count("sentiment_score").alias("_n"),
    )
    w = (
        Window.partitionBy("tag_name")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-(days - 1), 0)
    )
    n = F.sum("_n").over(w)
    return per_day.select(
        "tag_name", "event_date", "posts_day",
        F.sum("posts_day").over(w).alias("posts_7d"),
        F.when(n > 0, F.sum("_sum").over(w) / n).alias("mean_7d"),
    )


def tag_components(posts: DataFrame) -> DataFrame:
    """Clusters of tags linked by co-use on a kept post: each tag's component
    (least tag name in it) and the component's size.

    Each post links its tags to the post's least tag (a star, linear in the
    post's tags), so no pairwise edges are built; components then come from
    iterative label propagation on those distinct edges.
    """
    kept = kept_rows(posts, "tags")
    tags = F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))
    hubs = kept.select(tags.alias("tags"), F.array_min(tags).alias("hub"))
    stars = hubs.select("hub", F.explode("tags").alias("tag"))
    edges = stars.select(F.col("tag").alias("src"), F.col("hub").alias("dst")).distinct()
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("tag_name"), "component", "component_size"
    )


def tag_lift_daily(posts: DataFrame, days: int = 7) -> DataFrame:
    """Per tag and day with posts: the tag's share of the day's kept posts, its
    share over the ``days`` previous calendar days, and the lift (share over
    trailing share; null when the trailing share is zero or there is no prior
    day). A lift well above 1 flags a tag that is emerging.

    Daily counts are aggregated first; a tag's trailing sum is a range window
    over its own days, and the trailing daily totals spread each day's total to
    the following dates, so every step is bounded by days, never by posts.
    """
    kept = kept_rows(posts, "tags")
    per_tag = post_tags(kept).groupBy("tag_name", "event_date").agg(F.count(F.lit(1)).alias("posts"))
    totals = kept.groupBy("event_date").agg(F.count(F.lit(1)).alias("day_posts"))
    # Each day's total counts toward the ``days`` following dates.
    spread = totals.select(
        F.explode(F.sequence(F.date_add("event_date", 1), F.date_add("event_date", days))).alias("event_date"),
        "day_posts",
    ).groupBy("event_date").agg(F.sum("day_posts").alias("trailing_day_posts"))
    trailing_totals = totals.join(spread, "event_date", "left")
    w = Window.partitionBy("tag_name").orderBy(F.unix_date("event_date")).rangeBetween(-days, -1)
    trailing = F.coalesce(F.sum("posts").over(w), F.lit(0))
    share = F.col("posts") / F.col("day_posts")
    trailing_share = F.when(F.col("trailing_day_posts") > 0, F.col("_trailing") / F.col("trailing_day_posts"))
    return (
        per_tag.withColumn("_trailing", trailing)
        .join(trailing_totals, "event_date")
        .select(
            "tag_name", "event_date", "posts", share.alias("share"), trailing_share.alias("trailing_share"),
        )
        .withColumn("lift", F.when(F.col("trailing_share") > 0, F.col("share") / F.col("trailing_share")))
    )
