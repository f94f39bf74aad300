"""Reports without reference SQL: sketches, samples, models, clusters, terms."""

import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from postpulse.operators import analytics
from postpulse.plans import scores
from tests import brute
from postpulse.operators.reference_sql import reference_sql
from tests.frames import duck


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return str(data_root / request.param)


def _kept(root):
    """Kept rows with every column, from the reference SQL's kept-row rule."""
    con = duck(root)
    sql = reference_sql("upsert_gold_posts").replace(
        "SELECT post_id, author_id, event_date, created_at, application_name, sentiment_score,\n       reblogs_count, favourites_count, replies_count, quotes_count, visibility, language\nFROM kept",
        "SELECT * FROM kept")
    return con.sql(sql).df()


def test_repeated_text_posts_on_built_rows(spark):
    # Made-up posts: one text shared by three accounts in varying case and spacing.
    rows = [
        ("1", "Buy  NOW\tcheap", "a", "2024-03-01 10:00:00"), ("2", "buy now cheap", "b", "2024-03-01 09:00:00"),
        ("3", " buy now CHEAP ", "c", None), ("4", "buy now cheap", "c", "2024-03-02 00:00:00"),
        ("5", "hello", "a", None), ("6", "hello", "b", None), ("7", "   ", "a", None),
        ("8", "   ", "b", None), ("9", "   ", "c", None),
    ]
    df = spark.createDataFrame(rows, "post_id string, clean_content string, author_id string, created_at string")
    df = df.select(
        "post_id", "clean_content", "author_id", F.col("created_at").cast("timestamp").alias("created_at"),
        F.lit("2024-03-01").cast("date").alias("event_date"), *[F.lit(0).alias(c) for c in
        ("favourites_count", "reblogs_count", "replies_count", "quotes_count")],
        F.lit(0.1).alias("sentiment_score"))
    got = analytics.repeated_text_posts(df).collect()
    assert [(r.text, r.authors, r.posts, str(r.first_seen)) for r in got] == [("buy now cheap", 3, 4, "2024-03-01 09:00:00")]


def test_quality_report(spark, root):
    got = {r.table_name: r for r in scores.quality_report(spark, root).collect()}
    pm = brute.read(root, "post_messages")
    keys = [None if k is None or len(k) == 0 else k.decode("utf-8", "replace") for k in pm.key]
    rows = len(pm)
    null_keys = sum(k is None for k in keys)
    distinct = len({k for k in keys if k is not None})
    whole = len({tuple(None if pd.isna(v) else v for v in r) for r in pm.itertuples(index=False)})
    m = got["post_messages"]
    assert (m.rows, m.null_keys, m.distinct_keys, m.duplicate_rows, m.exact_duplicates) == (
        rows, null_keys, distinct, rows - null_keys - distinct, rows - whole)
    newest = brute.utc(pm.timestamp.max())
    import datetime as dt
    assert m.age_seconds == math.floor((dt.datetime(2024, 4, 1) - newest).total_seconds())
    ep = brute.read(root, "enriched_posts")
    e = got["enriched_posts"]
    assert e.rows == len(ep) and e.null_keys == ep.post_id.isna().sum()
    assert e.distinct_keys == ep.post_id.nunique()
    assert e.exact_duplicates == len(ep) - len({tuple(
        tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else (None if pd.isna(v) else v)
        for v in r) for r in ep.itertuples(index=False)})


def test_sessions_split_only_beyond_the_gap(spark):
    # Made-up posts 30 minutes apart (same session), then 30 minutes and 1 second later (new session).
    rows = [("1", "a", "2024-03-01 10:00:00"), ("2", "a", "2024-03-01 10:30:00"), ("3", "a", "2024-03-01 11:00:01")]
    df = spark.createDataFrame(rows, "post_id string, author_id string, created_at string").select(
        "post_id", "author_id", F.col("created_at").cast("timestamp").alias("created_at"),
        F.lit("2024-03-01").cast("date").alias("event_date"), F.lit(None).cast("double").alias("sentiment_score"),
        *[F.lit(0).alias(c) for c in ("favourites_count", "reblogs_count", "replies_count", "quotes_count")])
    got = sorted((str(r.session_start), r.posts) for r in analytics.author_posting_sessions(df).collect())
    assert got == [("2024-03-01 10:00:00", 2), ("2024-03-01 11:00:01", 1)]


def test_sessions_stitch_across_blocks(spark):
    # Made-up posts every 20 minutes across midnight and across one-hour blocks.
    times = ["2024-03-01 23:20:00", "2024-03-01 23:40:00", "2024-03-02 00:00:00", "2024-03-02 00:20:00",
             "2024-03-02 01:00:01", "2024-03-02 01:20:00"]
    df = spark.createDataFrame([(str(i), "a", t) for i, t in enumerate(times)],
                               "post_id string, author_id string, created_at string").select(
        "post_id", "author_id", F.col("created_at").cast("timestamp").alias("created_at"),
        F.lit("2024-03-01").cast("date").alias("event_date"), F.lit(0.5).alias("sentiment_score"),
        *[F.lit(0).alias(c) for c in ("favourites_count", "reblogs_count", "replies_count", "quotes_count")])
    for block_hours in (24, 1):
        got = sorted((str(r.session_start), str(r.session_end), r.posts)
                     for r in analytics.author_posting_sessions(df, block_hours=block_hours).collect())
        assert got == [("2024-03-01 23:20:00", "2024-03-02 00:20:00", 4), ("2024-03-02 01:00:01", "2024-03-02 01:20:00", 2)]
