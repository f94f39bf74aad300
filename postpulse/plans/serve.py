"""Serving jobs: the gold star schema, merges and partition refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import config, schemas
from postpulse.operators import gold, merge
from postpulse.operators.analytics import kept_rows
from postpulse.sources.sinks import replace_dates, replace_table
from postpulse.sources.tables import read_table

GOLD_TABLES = ("dim_authors", "dim_date", "dim_tags", "fact_posts", "fact_post_tags")


def build_gold(spark: SparkSession, scored: DataFrame, out: str) -> DataFrame:
    """Replace the five gold tables under ``out`` from the scored layer and
    return one row of counts: posts, author snapshots, post-tag rows.

    The scored layer is named as a view (no copy); each table is one scan of
    it and is replaced in full, so reruns leave identical tables.
    """
    scored.createOrReplaceTempView("scored_posts")
    posts = spark.table("scored_posts")
    builders = {
        "dim_authors": gold.dim_authors, "dim_date": gold.dim_date, "dim_tags": gold.dim_tags,
        "fact_posts": gold.fact_posts, "fact_post_tags": gold.fact_post_tags,
    }
    for name in GOLD_TABLES:
        replace_table(builders[name](posts), f"{out}/{name}")
    read = {n: spark.read.parquet(f"{out}/{n}") for n in ("fact_posts", "dim_authors", "fact_post_tags")}
    return gold.gold_counts(read["fact_posts"], read["dim_authors"], read["fact_post_tags"])


def build_gold_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The star schema from ``enriched_posts``, with its counts."""
    out = out or config.job_dir(spark, "gold")
    return build_gold(spark, read_table(spark, root, "enriched_posts"), out)


def upsert_gold_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the scored layer into a post table keyed by post id; returns the table."""
    out = out or config.job_dir(spark, "posts")
    merge.upsert_posts(spark, read_table(spark, root, "enriched_posts"), out)
    return merge.read_posts_table(spark, out)


def refresh_date_partitions(
    spark: SparkSession,
    root: str,
    dates: tuple = ("2024-03-05", "2024-03-06", "2024-03-20"),
    out: str | None = None,
) -> DataFrame:
    """Rebuild the post fact table for ``dates`` only: read just those dates
    (the filter reaches the Parquet scan), recompute their fact rows and replace
    those partitions. Returns the target's rows for the dates."""
    out = out or config.job_dir(spark, "fact-posts")
    wanted = [dt.date.fromisoformat(d) if isinstance(d, str) else d for d in dates]
    scored = read_table(spark, root, "enriched_posts").filter(F.col("event_date").isin(wanted))
    replace_dates(gold.fact_posts(scored), out, wanted)
    return (
        spark.read.parquet(out).filter(F.col("event_date").isin(wanted)).select(*schemas.FACT_POST_COLUMNS)
    )


def author_history_scd2(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the scored layer into an author history table; returns the history."""
    out = out or config.job_dir(spark, "author-history")
    merge.merge_author_history(spark, read_table(spark, root, "enriched_posts"), out)
    return merge.read_history(spark, out)


def posts_with_author_version(spark: SparkSession, root: str) -> DataFrame:
    """Every post with its author's profile as it was when posted."""
    posts = read_table(spark, root, "enriched_posts")
    return merge.posts_with_author_version(posts, kept_rows(posts))
