"""Posts about watched terms that nobody has answered in time.

All that is needed about a post fits in one small row per post, account and term, kept by
earliest times: when the account delivered the post, and when it first replied to it. Such
rows combine in any order, before the shuffle too, so a post with countless replies is no
large group, and answers that arrive before their post are found as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.analytics import clean_terms, post_match_keys, term_owners
from postpulse.operators.joins import join_side_table
from postpulse.operators.silver import ENGLISH, flatten_posts, parse_raw_status

REPLY_KEYS = ["post_id", "author_id", "term"]


def reply_times(bronze: DataFrame, terms: DataFrame) -> DataFrame:
    """Per post and account: when it first delivered the post (``delivered_at``) and first
    replied to it (``replied_at``), under a null term; further rows name the watched terms
    that the post is about. ``latest`` is the newest broker time. Works on streams too."""
    parent = parse_raw_status(F.col("value.raw"))["in_reply_to_id"]
    flat = flatten_posts(bronze.withColumn("parent_id", parent), ["timestamp", "parent_id"])
    about = F.when((F.col("language") == ENGLISH) & F.col("post_id").isNotNull(), post_match_keys(F.col("clean_content"), F.col("tags")))
    words = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(about, F.array().cast("array<string>")))
    at, never, no_term = F.col("timestamp"), F.lit(None).cast("timestamp"), F.lit(None).cast("string")

    def event(post, term, delivered, replied):
        return F.struct(post.alias("post_id"), term.alias("term"), delivered.alias("delivered_at"), replied.alias("replied_at"))

    reply = F.when(F.col("parent_id").isNotNull(), F.array(event(F.col("parent_id"), no_term, never, at)))
    own = F.transform(words, lambda word: event(F.col("post_id"), word, at, never))
    events = F.when(reply.isNull(), own).otherwise(F.concat(own, reply))
    rows = flat.select("author_id", "timestamp", F.inline(events))
    known = clean_terms(terms).withColumn("watched", F.lit(True))
    return (
        join_side_table(rows, known, "term", "left").filter("term IS NULL OR watched")
        .groupBy(*REPLY_KEYS)
        .agg(F.min("delivered_at").alias("delivered_at"), F.min("replied_at").alias("replied_at"), F.max("timestamp").alias("latest"))
    )


def unanswered_posts(times: DataFrame, terms: DataFrame, wait: dt.timedelta) -> DataFrame:
    """Per watched term, the posts about it that no other account answered within ``wait``
    of their delivery, once that time is over, with the term's owners. ``times`` is what
    ``reply_times`` returns."""
    # Replies of an account that delivered the post itself don't count.
    answer = F.when(F.col("delivered_at").isNull() | F.col("author_id").isNull(), F.col("replied_at"))
    posts = times.filter(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.min("delivered_at").alias("delivered_at"), F.min(answer).alias("answered_at"), F.collect_set("term").alias("terms")
    )
    due = posts.withColumn("due_at", F.col("delivered_at") + F.lit(wait))
    now = times.agg(F.max("latest")).scalar()
    late = due.filter((F.size("terms") > 0) & (F.col("due_at") < now) & (F.col("answered_at").isNull() | (F.col("answered_at") > F.col("due_at"))))
    found = late.select(F.explode("terms").alias("term"), "post_id", "delivered_at", "due_at")
    return join_side_table(found, term_owners(terms), "term").select("term", "post_id", "delivered_at", "due_at", "owners")
