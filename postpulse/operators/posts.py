"""Post- and author-level reductions of the scored layer.

The scored layer repeats posts (redeliveries, days written twice). These
operators pick one row per key with an aggregate over an ordering struct:
``max`` over a struct compares field by field with nulls lowest, and its
partial aggregation collapses copies map-side, so a hot key never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.ids import id_order

# Which copy of a post wins: the greatest of these, nulls lowest.
KEPT_ORDER = [
    "event_date", "created_at", "favourites_count", "reblogs_count",
    "replies_count", "quotes_count", "sentiment_score",
]
# Remaining ties go to the greatest of these small columns, in this order, so
# every report over kept rows picks the same copy whatever else it projects.
TIE_BREAK = [
    "author_id", "author_acct", "author_name", "author_followers_count",
    "author_following_count", "author_statuses_count", "is_bot",
    "application_name", "visibility", "language",
]
KEPT_KEY_COLUMNS = ["post_id", *KEPT_ORDER, *TIE_BREAK]


def with_score_column(posts: DataFrame) -> DataFrame:
    """Adds a null ``sentiment_score`` when the layer has not been scored."""
    if "sentiment_score" in posts.columns:
        return posts
    return posts.withColumn("sentiment_score", F.lit(None).cast("double"))


def kept_posts(posts: DataFrame) -> DataFrame:
    """One row per non-null post_id: the copy greatest in (event_date, created_at,
    favourites, reblogs, replies, quotes), then greatest score, nulls lowest.

    Remaining ties go to the greatest of ``TIE_BREAK`` and then of the other
    columns, so the choice is deterministic and a merge of the same input is
    idempotent. Rows with a null post_id are not posts of the table and are
    left out.
    """
    posts = with_score_column(posts)
    ties = [c for c in TIE_BREAK if c in posts.columns]
    rest = [c for c in posts.columns if c not in KEPT_ORDER and c not in ties and c != "post_id"]
    fields = KEPT_ORDER + ties + rest
    ordered = F.struct(*[F.col(c) for c in fields])
    return (
        posts.filter(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(F.max(ordered).alias("_k"))
        .select("post_id", *[F.col(f"_k.{c}").alias(c) for c in fields])
        .select(*posts.columns)
    )


def current_authors(posts: DataFrame) -> DataFrame:
    """Exactly one row per author_id with the profile of their latest row, and
    ``posts``, the author's row count (repeats included).

    Latest: greatest event_date, created_at, post_id (longer is greater), then
    followers, statuses, following, name, acct, and bot before human.
    """
    order = F.struct(
        F.col("event_date"), F.col("created_at"), id_order("post_id").alias("pid"),
        F.col("author_followers_count"), F.col("author_statuses_count"),
        F.col("author_following_count"), F.col("author_name"), F.col("author_acct"),
        F.col("is_bot"),
    )
    profile = F.struct(*[F.col(c) for c in schemas.AUTHOR_COLUMNS[1:]])
    return (
        posts.filter(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.max(F.struct(order.alias("o"), profile.alias("p"))).alias("_a"),
             F.count(F.lit(1)).alias("posts"))
        .select("author_id", *[F.col(f"_a.p.{c}").alias(c) for c in schemas.AUTHOR_COLUMNS[1:]],
                "posts")
    )
