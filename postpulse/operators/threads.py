"""Conversation threads: reply roots by pointer jumping, and thread summaries.

Roots are found by pointer doubling: every round each unresolved post jumps to
its ancestor's ancestor, so a chain of length L resolves in about log2(L)
rounds of one join each. Posts whose chain runs into a loop never resolve. The
same jumps take them all onto their loops; each loop is then cut at its least
post, and doubling resolves the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.config import ensure_checkpoint_dir
from postpulse.functions.ids import id_order
from postpulse.operators.analytics import label_counts
from postpulse.operators.graph import connected_components
from postpulse.operators.sentiment import with_text_scores

REPLY_COLUMNS = ("in_reply_to_id", "in_reply_to_account_id")


def reply_links(posts: DataFrame) -> DataFrame:
    """``post_id``, ``parent_id`` (the reply target, null when absent) and
    ``link``, the parent when it is one of the given posts."""
    parents = posts.select(F.col("post_id").alias("_pid")).distinct()
    joined = posts.join(parents, posts.parent_id == parents._pid, "left")
    return joined.select("post_id", "parent_id", F.col("_pid").alias("link"))


def _follow(links: DataFrame) -> DataFrame:
    """``post_id``, ``anc``, ``dist``, ``done``: the post where each chain of links
    ends and the links to it; ``done`` is false where the chain has no end.

    Posts of each distance up to the greatest exist on a chain, so when a round
    resolves none, no later one would. Each round reads the previous state twice;
    a reliable checkpoint keeps the plan from doubling.
    """
    state = links.select(
        "post_id",
        F.coalesce("link", "post_id").alias("anc"),
        F.when(F.col("link").isNull(), 0).otherwise(1).alias("dist"),
        F.col("link").isNull().alias("done"),
    ).checkpoint(eager=True)
    while not (open_ := state.filter(~F.col("done"))).isEmpty():
        look = state.select(
            F.col("post_id").alias("_a"), F.col("anc").alias("_aa"),
            F.col("dist").alias("_ad"), F.col("done").alias("_adone"),
        )
        stepped = open_.join(look, F.col("anc") == F.col("_a")).select(
            "post_id", F.col("_aa").alias("anc"),
            (F.col("dist") + F.col("_ad")).alias("dist"), F.col("_adone").alias("done"),
        ).checkpoint(eager=True)
        state = state.filter("done").unionByName(stepped)
        if stepped.filter("done").isEmpty():
            break
    return state


def thread_roots(posts: DataFrame) -> DataFrame:
    """Each post's conversation root. Input: one row per ``post_id`` with its
    ``parent_id``. Output: post_id, parent_id, root_id, depth, orphan.

    Links are followed only to posts in the input. A chain that returns to a
    visited post stops: its root is the least id on the loop (longer ids are
    greater) and depth the links needed to reach it. ``orphan`` is true when
    the root itself replies to something.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    links = reply_links(posts).cache()
    state = _follow(links)
    done = state.filter("done").select("post_id", F.col("anc").alias("root_id"), "dist")
    looped = _loop_roots(links, state.filter(~F.col("done")).select("post_id"))
    roots = done.unionByName(looped)
    root_parent = links.select(F.col("post_id").alias("_r"), F.col("parent_id").alias("_rp"))
    return (
        links.select("post_id", "parent_id")
        .join(roots, "post_id")
        .join(root_parent, F.col("root_id") == F.col("_r"), "left")
        .select(
            "post_id", "parent_id", "root_id", F.col("dist").cast("int").alias("depth"),
            F.col("_rp").isNotNull().alias("orphan"),
        )
    )


def _loop_roots(links: DataFrame, pending: DataFrame) -> DataFrame:
    """Roots of the ``pending`` posts, whose chains all end in a loop."""
    if pending.isEmpty():
        return pending.select("post_id", F.col("post_id").alias("root_id"), F.lit(0).alias("dist"))
    inside = links.join(pending, "post_id", "left_semi").select("post_id", "link").checkpoint(eager=True)
    jumps, before = inside.withColumnRenamed("link", "anc"), -1
    # The posts that jumps end on become fewer until only loops are left.
    while (left := jumps.select("anc").distinct().count()) != before:
        before = left
        further = jumps.select(F.col("post_id").alias("anc"), F.col("anc").alias("_next"))
        jumps = jumps.join(further, "anc").select("post_id", F.col("_next").alias("anc")).checkpoint(eager=True)
    members = jumps.select(F.col("anc").alias("post_id")).distinct()
    loops = inside.join(members, "post_id", "left_semi")
    least = connected_components(loops.select(id_order("post_id").alias("src"), id_order("link").alias("dst")))
    roots = least.select(F.col("component.id").alias("post_id"), F.lit(True).alias("_root")).distinct()
    opened = inside.join(roots, "post_id", "left").select(
        "post_id", F.when(F.col("_root").isNull(), F.col("link")).alias("link")
    )
    return _follow(opened).select("post_id", F.col("anc").alias("root_id"), "dist")


def thread_summary(roots: DataFrame, authors: DataFrame) -> DataFrame:
    """Per root: posts in the thread (root included), greatest depth, distinct
    non-null participants and the root's orphan flag."""
    rows = roots.join(authors, "post_id", "left")
    return rows.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_distinct("author_id").alias("participants"),
        F.max("orphan").alias("orphan"),
    )


def reply_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per account that was replied to: replies, distinct known repliers, and the mean
    and labels of the replies' word-valence scores.

    Input: clean posts, one row per post, with ``REPLY_COLUMNS``. Posts without an id
    and replies to oneself are left out; the post that is answered may be missing.
    """
    account = F.col("in_reply_to_account_id")
    replies = posts.filter(
        F.col("post_id").isNotNull() & F.col("in_reply_to_id").isNotNull() & account.isNotNull()
        & ~F.col("author_id").eqNullSafe(account)
    ).select(account.alias("account_id"), "author_id", "clean_content")
    scored = with_text_scores(replies, lexicon).withColumn("sentiment_score", F.col("lexicon_score"))
    positive, _, negative = label_counts()
    return scored.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("replies"), F.count_distinct("author_id").alias("repliers"),
        F.avg("sentiment_score").alias("mean_score"), positive, negative,
    )
