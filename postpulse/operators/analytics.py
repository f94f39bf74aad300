"""Reports over the scored layer: volume and opinion by day, hour, tag, author,
client, account type and watched term.

Unless stated otherwise a report reads the kept rows, one per post id
(``posts.kept_posts``). Every report is a hash aggregation with partial
(map-side) aggregation, so hot keys such as a viral tag or a bot account are
combined before the shuffle; top-k reports filter a ``row_number`` window, which
Spark turns into a per-partition group limit ahead of the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.labels import NEGATIVE_AT, POSITIVE_AT, sentiment_label
from postpulse.functions.text import outer_trim_token, whitespace_tokens
from postpulse.functions.time import utc_hour
from postpulse.operators.joins import join_side_table
from postpulse.operators.posts import KEPT_KEY_COLUMNS, current_authors, kept_posts, with_score_column


def score_col() -> Column:
    """The sentiment score column."""
    return F.col("sentiment_score")


def score_stats() -> list[Column]:
    """scored and mean_score over non-null scores."""
    return [F.count(score_col()).alias("scored"), F.avg(score_col()).alias("mean_score")]


def label_counts() -> list[Column]:
    """Counts of positive, neutral and negative scores; null scores count in none."""
    return [
        F.count_if(score_col() >= POSITIVE_AT).alias("positive"),
        F.count_if((score_col() > NEGATIVE_AT) & (score_col() < POSITIVE_AT)).alias("neutral"),
        F.count_if(score_col() <= NEGATIVE_AT).alias("negative"),
    ]


def labelled(posts: DataFrame) -> DataFrame:
    """Each row's post_id, event_date, score and label (every row, repeats kept)."""
    return posts.select(
        "post_id", "event_date", "sentiment_score", sentiment_label(score_col()).alias("label")
    )


_ORDER_COUNTERS = ["favourites_count", "reblogs_count", "replies_count", "quotes_count"]


def kept_rows(posts: DataFrame, *cols: str) -> DataFrame:
    """Kept rows of the small key and tie-break columns plus ``cols``: large
    columns (text, tags) are read only by the reports that use them."""
    posts = with_score_column(posts)
    need = [c for c in KEPT_KEY_COLUMNS if c in posts.columns]
    need += [c for c in cols if c not in need]
    return kept_posts(posts.select(*need))


def sentiment_daily(posts: DataFrame) -> DataFrame:
    """Per event_date: posts, scored, mean score and label counts of kept rows."""
    kept = kept_rows(posts)
    return kept.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("posts"), *score_stats(), *label_counts()
    )


def sentiment_hourly(posts: DataFrame) -> DataFrame:
    """Per UTC hour of creation: posts, scored, mean score and label counts.
    Rows without a creation time are skipped."""
    kept = kept_rows(posts)
    return (
        kept.filter(F.col("created_at").isNotNull())
        .groupBy(utc_hour("created_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("posts"), *score_stats(), *label_counts())
    )


def post_tags(kept: DataFrame) -> DataFrame:
    """(post row, tag_name) for each distinct non-null tag of each post."""
    return kept.withColumn(
        "tag_name", F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull())))
    )


def sentiment_by_tag(posts: DataFrame) -> DataFrame:
    """Per tag (exact name): kept posts carrying it, scored, mean score."""
    tagged = post_tags(kept_rows(posts, "tags"))
    return tagged.groupBy("tag_name").agg(F.count(F.lit(1)).alias("posts"), *score_stats())


def sentiment_by_author(posts: DataFrame) -> DataFrame:
    """Per author: kept posts, scored, mean score and engagement totals, with the
    profile from ``current_authors`` (one row per author, so nothing multiplies)."""
    kept = kept_rows(posts, "author_id").filter(F.col("author_id").isNotNull())
    totals = kept.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"), *score_stats(),
        F.sum(F.col("reblogs_count").cast("long")).alias("reblogs"),
        F.sum(F.col("favourites_count").cast("long")).alias("favourites"),
        F.sum(F.col("replies_count").cast("long")).alias("replies"),
        F.sum(F.col("quotes_count").cast("long")).alias("quotes"),
    )
    profiles = current_authors(posts).select(
        "author_id", "author_acct", "author_name", "author_followers_count"
    )
    return totals.join(profiles, "author_id", "left").select(
        "author_id", "author_acct", "author_name", "author_followers_count", "posts",
        "scored", "mean_score", "reblogs", "favourites", "replies", "quotes",
    )


def trending_tags_daily(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` tags on most kept posts (ties by name), with mean score."""
    per_day = (
        post_tags(kept_rows(posts, "tags"))
        .groupBy("event_date", "tag_name")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg(score_col()).alias("mean_score"))
    )
    w = Window.partitionBy("event_date").orderBy(F.desc("posts"), F.asc("tag_name"))
    return (
        per_day.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("event_date", "rank", "tag_name", "posts", "mean_score")
    )


def calendar_rollup(posts: DataFrame) -> DataFrame:
    """Volume and mean score at day, month, year and total level (one rollup)."""
    kept = kept_rows(posts).select(
        F.year("event_date").cast("long").alias("year"),
        F.month("event_date").cast("long").alias("month"),
        F.dayofmonth("event_date").cast("long").alias("day"),
        "sentiment_score",
    )
    levels = {0: "day", 1: "month", 3: "year", 7: "total"}
    gid = F.grouping_id()
    level = F.lit(None).cast("string")
    for g, name in levels.items():
        level = F.when(gid == g, F.lit(name)).otherwise(level)
    return (
        kept.rollup("year", "month", "day")
        .agg(F.count(F.lit(1)).alias("posts"), *score_stats(), level.alias("level"))
        .select("level", "year", "month", "day", "posts", "scored", "mean_score")
    )


def slice_posts(
    posts: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    tag: str | None = None,
    author_id: str | None = None,
) -> DataFrame:
    """Kept posts with start <= event_date < end, optionally carrying ``tag``
    (exact) and by ``author_id``; each post once, with the fact columns."""
    # The latest date wins among copies, so earlier rows can go before they are compared.
    recent = posts.filter(F.col("event_date") >= F.lit(start).cast("date"))
    kept = kept_rows(recent, *schemas.FACT_POST_COLUMNS, "tags")
    cond = (F.col("event_date") >= F.lit(start).cast("date")) & (
        F.col("event_date") < F.lit(end).cast("date")
    )
    if tag is not None:
        cond = cond & F.array_contains("tags", tag)
    if author_id is not None:
        cond = cond & (F.col("author_id") == author_id)
    return kept.filter(cond).select(*schemas.FACT_POST_COLUMNS)


#: Up to this many watched terms are written into the query that looks for them.
SHORT_TERM_LIST = 10_000


def clean_terms(terms: DataFrame, *keep: str) -> DataFrame:
    """Watched terms trimmed of outer white space and lower-cased, with the columns
    ``keep``; null and empty terms drop, repeats count once."""
    t = F.lower(F.regexp_replace(F.col("term"), r"(?U)^\s+|\s+$", ""))
    return terms.select(t.alias("term"), *keep).filter(F.col("term").isNotNull() & (F.col("term") != "")).distinct()


def post_match_keys(text: Column, tags: Column) -> Column:
    """The distinct lower-cased tokens and tags a post can match a term on."""
    tokens = F.transform(whitespace_tokens(text), lambda t: F.lower(outer_trim_token(t)))
    lowered_tags = F.transform(F.filter(F.coalesce(tags, F.array()), lambda t: t.isNotNull()), F.lower)
    return F.array_distinct(F.concat(tokens, lowered_tags))


def term_owners(terms: DataFrame) -> DataFrame:
    """Per watched term, the distinct ``owners`` to tell about it."""
    return clean_terms(terms, "owner").groupBy("term").agg(F.array_sort(F.collect_set("owner")).alias("owners"))


def term_matches(posts: DataFrame, terms: DataFrame, with_words: bool = False) -> DataFrame:
    """Kept posts with each watched term that they match, once each: ``term``,
    ``event_date`` and ``sentiment_score``, and on request ``words``, all that the post
    could match on. A post matches on a whole token of its text or a tag, ignoring case.

    With a short list of terms each text is reduced to those it holds before copies
    of a post are compared, so no text is shuffled but the words of matching posts."""
    known = clean_terms(terms)
    keys = words = post_match_keys(F.col("clean_content"), F.col("tags"))
    short = [row[0] for row in known.limit(SHORT_TERM_LIST + 1).collect()]
    if len(short) <= SHORT_TERM_LIST:
        keys = F.filter(keys, lambda key: key.isin(short))
    marked, columns = with_score_column(posts).withColumn("_terms", keys), ["_terms"]
    if with_words:
        marked, columns = marked.withColumn("words", F.when(F.size("_terms") > 0, words)), ["_terms", "words"]
    kept = kept_rows(marked, *columns)
    found = kept.select("event_date", "sentiment_score", *columns[1:], F.explode("_terms").alias("term"))
    return join_side_table(found, known, "term")


def brand_sentiment_daily(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Per watched term and day: kept posts matching it, scored and mean score."""
    return term_matches(posts, terms).groupBy("term", "event_date").agg(F.count(F.lit(1)).alias("posts"), *score_stats())


def brand_sentiment_alerts(posts: DataFrame, terms: DataFrame, days: int = 7, alert_at: float = 3.0) -> DataFrame:
    """Per watched term and day with scored posts: their number and mean score, the
    same over the ``days`` days before, and how far the day departs from them (Welch's
    statistic). From ``alert_at`` on, ``alert`` says 'drop' or 'rise'; ``owners``
    lists whom to tell.

    A score counts for its own day and as a base for the ``days`` after it; both are
    combined before the shuffle, so it carries a few rows per term and day."""
    ahead = F.when(F.col("event_date").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(days)))
    scores = (
        term_matches(posts, terms).filter(score_col().isNotNull())
        .withColumn("_ahead", F.explode(ahead))
        .select("term", F.date_add("event_date", F.col("_ahead")).alias("event_date"),
                F.when(F.col("_ahead") == 0, score_col()).alias("_own"), F.when(F.col("_ahead") > 0, score_col()).alias("_base"))
    )
    stats = scores.groupBy("term", "event_date").agg(
        F.count("_own").alias("scored"), F.avg("_own").alias("mean_score"),
        F.count("_base").alias("base_scored"), F.avg("_base").alias("base_mean"),
        F.var_samp("_own").alias("_own"), F.var_samp("_base").alias("_base"),
    ).filter("scored > 0")
    error = F.sqrt(F.col("_own") / F.col("scored") + F.col("_base") / F.col("base_scored"))
    z = F.when(error > 0, (F.col("mean_score") - F.col("base_mean")) / error)
    return join_side_table(stats.withColumn("z_score", z), term_owners(terms), "term", "left").select(
        "term", "event_date", "scored", "mean_score", "base_scored", "base_mean", "z_score",
        F.when(F.col("z_score") <= -alert_at, "drop").when(F.col("z_score") >= alert_at, "rise").alias("alert"), "owners",
    )


def brand_mood_drivers(posts: DataFrame, terms: DataFrame, k: int = 5) -> DataFrame:
    """Per watched term, day and direction, the ``k`` words and tags that move the mood
    most: ``effect`` is the mean score of the day's posts about the term minus the mean of
    those without the word. Words that all of them hold have none and are left out.

    One aggregation counts every word of a day and, under a null word, the day itself; the
    mean without a word is what remains of the day's sum."""
    found = term_matches(posts, terms, with_words=True).filter(score_col().isNotNull())
    words = F.concat(F.array(F.lit(None).cast("string")), F.filter("words", lambda w: w != ""))
    counts = (
        found.select("term", "event_date", "sentiment_score", F.explode(words).alias("word"))
        .groupBy("term", "event_date", "word").agg(F.count(F.lit(1)).alias("posts"), F.sum("sentiment_score").alias("score"))
    )
    days = counts.filter(F.col("word").isNull()).select("term", "event_date", F.col("posts").alias("all_posts"), F.col("score").alias("all_score"))
    rest = (F.col("all_score") - F.col("score")) / (F.col("all_posts") - F.col("posts"))
    effects = (
        counts.filter(F.col("word").isNotNull()).join(days, ["term", "event_date"]).filter("posts < all_posts")
        .withColumn("effect", F.round(F.col("all_score") / F.col("all_posts") - rest, 9)).filter("effect != 0")
        .withColumn("direction", F.when(F.col("effect") > 0, "up").otherwise("down"))
    )
    strongest = Window.partitionBy("term", "event_date", "direction").orderBy(F.desc(F.abs("effect")), "word")
    return effects.withColumn("rank", F.row_number().over(strongest)).filter(F.col("rank") <= k).select(
        "term", "event_date", "direction", "rank", "word", "posts", "effect"
    )


def bot_vs_human_daily(posts: DataFrame) -> DataFrame:
    """Per day and bot flag: kept posts, distinct authors, scored, mean score."""
    kept = kept_rows(posts, "is_bot", "author_id")
    return kept.groupBy("event_date", "is_bot").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("author_id").alias("authors"),
        *score_stats(),
    )


def client_app_daily(posts: DataFrame) -> DataFrame:
    """Per day and client application: kept posts, share of the day, mean score."""
    per_app = kept_rows(posts, "application_name").groupBy("event_date", "application_name").agg(
        F.count(F.lit(1)).alias("posts"), F.avg(score_col()).alias("mean_score")
    )
    day_total = F.sum("posts").over(Window.partitionBy("event_date"))
    return per_app.select(
        "event_date", "application_name", "posts",
        (F.col("posts") / day_total).alias("share"), "mean_score",
    )


def top_engaged_posts_daily(posts: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` kept posts with most engagement (reblogs + favourites +
    replies + quotes); ties go to the smaller post id."""
    kept = kept_rows(posts, "author_id")
    engagement = sum(F.col(c).cast("long") for c in _ORDER_COUNTERS)
    scored = kept.withColumn("engagement", engagement)
    w = Window.partitionBy("event_date").orderBy(
        F.desc("engagement"), F.length("post_id"), F.col("post_id")
    )
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("event_date", "rank", "post_id", "author_id", "engagement", "sentiment_score")
    )


def preview_posts(posts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest distinct rows: created_at desc (nulls last), post_id desc
    (longer greater, nulls last), favourites desc; numbered from 1.

    Exact duplicates share their ordering key, so the ``n`` greatest distinct
    keys (a top-k over three small columns) bound the candidates: only rows at
    or above the n-th key are deduplicated and ranked, never the whole table.
    """
    rows = with_score_column(posts).select(*schemas.ENRICHED_COLUMNS)
    key = F.struct(
        F.col("created_at").isNotNull().alias("has_time"), F.col("created_at").alias("t"),
        F.col("post_id").isNotNull().alias("has_id"), F.length("post_id").alias("len"), F.col("post_id").alias("id"),
        F.col("favourites_count").isNotNull().alias("has_fav"), F.col("favourites_count").alias("fav"),
    )
    keyed = rows.withColumn("_key", key)
    top_keys = keyed.select("_key").distinct().orderBy(F.desc("_key")).limit(n).agg(F.min("_key").alias("k")).first()
    if top_keys is None or top_keys["k"] is None:
        return rows.limit(0).select(F.lit(0).alias("rank"), *schemas.ENRICHED_COLUMNS)
    threshold = F.struct(*[F.lit(v).alias(f) for f, v in top_keys["k"].asDict().items()])
    candidates = keyed.filter(F.col("_key") >= threshold.cast(keyed.schema["_key"].dataType)).distinct()
    w = Window.orderBy(F.desc("_key"))
    return (
        candidates.orderBy(F.desc("_key")).limit(n)
        .withColumn("rank", F.row_number().over(w))
        .select("rank", *schemas.ENRICHED_COLUMNS)
    )


def repeated_text_posts(posts: DataFrame, min_authors: int = 3) -> DataFrame:
    """Normal forms of text (lower-case, white space collapsed) used by at least
    ``min_authors`` distinct accounts: authors, kept posts, first creation time."""
    from postpulse.functions.text import text_normal_form

    kept = kept_rows(posts, "clean_content", "author_id")
    forms = kept.select(
        text_normal_form("clean_content").alias("text"), "author_id", "created_at"
    ).filter(F.col("text") != "")
    return (
        forms.groupBy("text")
        .agg(F.count_distinct("author_id").alias("authors"), F.count(F.lit(1)).alias("posts"),
             F.min("created_at").alias("first_seen"))
        .filter(F.col("authors") >= min_authors)
    )


def author_posting_sessions(posts: DataFrame, gap_minutes: int = 30, block_hours: int = 24) -> DataFrame:
    """Bursts of activity per author: a kept post starts a new session when more
    than ``gap_minutes`` passed since the author's previous post. One row per
    session: first and last post time, posts, mean non-null score.

    Sessions are cut inside blocks of one author and ``block_hours`` of time
    (a ``lag`` window per block), then stitched: a block's first session
    continues the previous block's last session when the gap between them is
    within ``gap_minutes``, and session numbers are prefix sums over the
    author's blocks. No task sorts all posts of a prolific author.
    """
    kept = kept_rows(posts).filter(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
    gap_us = gap_minutes * 60 * 1_000_000
    t = F.unix_micros("created_at")
    rows = kept.select("author_id", t.alias("_t"), score_col().alias("_score")).withColumn(
        "_block", F.floor(F.col("_t") / F.lit(block_hours * 3_600_000_000)).cast("long")
    )
    in_block = Window.partitionBy("author_id", "_block").orderBy("_t")
    prev = F.lag("_t").over(in_block)
    runs = rows.withColumn(
        "_new", F.when(prev.isNull() | (F.col("_t") - prev > F.lit(gap_us)), 1).otherwise(0)
    ).withColumn("_j", F.sum("_new").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    local = runs.groupBy("author_id", "_block", "_j").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_n"),
        F.sum("_score").alias("_sum"), F.count("_score").alias("_scored"),
    )
    blocks = local.groupBy("author_id", "_block").agg(
        F.max("_j").alias("_runs"), F.min("_start").alias("_first"), F.max("_end").alias("_last")
    )
    by_author = Window.partitionBy("author_id").orderBy("_block")
    prev_last = F.lag("_last").over(by_author)
    blocks = blocks.withColumn(
        "_cont", F.when(prev_last.isNotNull() & (F.col("_first") - prev_last <= F.lit(gap_us)), 1).otherwise(0)
    ).withColumn(
        "_before",
        F.coalesce(F.sum(F.col("_runs") - F.col("_cont")).over(by_author.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    numbered = local.join(blocks.select("author_id", "_block", "_cont", "_before"), ["author_id", "_block"])
    session = F.col("_before") + F.col("_j") - F.col("_cont")
    return numbered.groupBy("author_id", session.alias("_session")).agg(
        F.timestamp_micros(F.min("_start")).alias("session_start"),
        F.timestamp_micros(F.max("_end")).alias("session_end"),
        F.sum("_n").alias("posts"),
        (F.sum("_sum") / F.sum("_scored")).alias("mean_score"),
    ).select("author_id", "session_start", "session_end", "posts", "mean_score")


def author_sentiment_drift(posts: DataFrame) -> DataFrame:
    """Per author and week (weeks start on Monday): kept posts, scored, mean
    score, and the change of the mean against the author's previous week with a
    mean, to spot accounts whose tone shifts.

    Weekly means are aggregated first; the comparison is a ``lag`` over each
    author's weeks, bounded by the number of weeks, not by posts.
    """
    kept = kept_rows(posts).filter(F.col("author_id").isNotNull())
    weekly = kept.groupBy("author_id", F.date_trunc("week", "event_date").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("posts"), *score_stats()
    )
    scored_weeks = Window.partitionBy("author_id").orderBy("week_start")
    previous = F.lag("mean_score").over(scored_weeks)
    with_prev = weekly.filter(F.col("mean_score").isNotNull()).select(
        "author_id", "week_start", previous.alias("previous_mean")
    )
    return weekly.join(with_prev, ["author_id", "week_start"], "left").select(
        "author_id", "week_start", "posts", "scored", "mean_score", "previous_mean",
        (F.col("mean_score") - F.col("previous_mean")).alias("change"),
    )
