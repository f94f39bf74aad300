"""The gold star schema: three dimensions and two facts over the scored layer.

Keys are natural (post_id, author_id, event_date, tag_name). The author
dimension keeps one row per distinct profile snapshot; joins that must not
multiply facts use ``current_authors`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators.posts import with_score_column


def drop_null_keys(table: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not null."""
    return table.filter(F.col(key).isNotNull())


def tagged_posts(posts: DataFrame) -> DataFrame:
    """Posts with at least one tag; empty and null tag arrays both go."""
    return posts.filter(F.coalesce(F.size("tags"), F.lit(0)) > 0)


def dim_authors(posts: DataFrame) -> DataFrame:
    """Distinct author snapshots (all seven author columns) with a known id."""
    return drop_null_keys(posts, "author_id").select(*schemas.AUTHOR_COLUMNS).distinct()


def date_parts(posts: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Year, month and day of month of a date column, as bigint."""
    d = F.col(date_col)
    return posts.select(
        d.alias("event_date"),
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
    )


def dim_date(posts: DataFrame) -> DataFrame:
    """Each day that has posts, with its year, month and day."""
    days = drop_null_keys(posts, "event_date").select("event_date").distinct()
    return date_parts(days)


def dim_tags(posts: DataFrame) -> DataFrame:
    """Each distinct tag name exactly as posted (case kept; a null name is a row)."""
    return posts.select(F.explode("tags").alias("tag_name")).distinct()


def fact_posts(posts: DataFrame) -> DataFrame:
    """One row per scored row: keys, time, client, score and engagement."""
    return with_score_column(posts).select(*schemas.FACT_POST_COLUMNS)


def fact_post_tags(posts: DataFrame) -> DataFrame:
    """One row per tag occurrence, with the post's date and score. Repeated and
    null names give rows; posts without tags give none."""
    scored = with_score_column(posts)
    return scored.select(
        "post_id", F.explode("tags").alias("tag_name"), "event_date", "sentiment_score"
    )


def gold_counts(fact: DataFrame, authors: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row with the sizes of the post fact, author dimension and bridge.

    The three tables are tagged and unioned as narrow one-column projections and
    counted in a single aggregate, so no join is needed to put the counts side by side.
    """
    tagged = (
        fact.select(F.lit(0).alias("_t"))
        .unionByName(authors.select(F.lit(1).alias("_t")))
        .unionByName(bridge.select(F.lit(2).alias("_t")))
    )
    return tagged.agg(
        F.count_if(F.col("_t") == 0).alias("posts"),
        F.count_if(F.col("_t") == 1).alias("authors"),
        F.count_if(F.col("_t") == 2).alias("post_tag_rows"),
    )
