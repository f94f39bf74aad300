"""Report jobs over the scored layer (``enriched_posts``) and its side tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import analytics, gold, posts, sentiment, tags
from postpulse.sources.tables import read_table


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "enriched_posts")


def sentiment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every scored row with its positive / neutral / negative label."""
    return analytics.labelled(_scored(spark, root))


def sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, mean sentiment and label counts of kept posts."""
    return analytics.sentiment_daily(_scored(spark, root))


def sentiment_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly (by creation time) volume, mean sentiment and label counts."""
    return analytics.sentiment_hourly(_scored(spark, root))


def sentiment_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mean sentiment per hashtag."""
    return analytics.sentiment_by_tag(_scored(spark, root))


def sentiment_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Posts, mean sentiment and engagement per account, with its current profile."""
    return analytics.sentiment_by_author(_scored(spark, root))


def trending_tags_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` hashtags per day."""
    return analytics.trending_tags_daily(_scored(spark, root), k)


def calendar_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Volume and mean sentiment by day, month, year and overall."""
    return analytics.calendar_rollup(_scored(spark, root))


def slice_posts(
    spark: SparkSession,
    root: str,
    start: dt.date | str = "2024-03-10",
    end: dt.date | str = "2024-03-17",
    tag: str | None = "fedisky",
    author_id: str | None = None,
) -> DataFrame:
    """Dashboard slice: kept posts in [start, end), for a tag and an account."""
    return analytics.slice_posts(_scored(spark, root), start, end, tag, author_id)


def brand_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume and mean sentiment per watched term."""
    return analytics.brand_sentiment_daily(_scored(spark, root), read_table(spark, root, "watch_terms"))


def brand_mood_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The words and tags that pull a day's mood about a watched term up or down most."""
    return analytics.brand_mood_drivers(_scored(spark, root), read_table(spark, root, "watch_terms"))


def brand_sentiment_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the mood about a watched term leaves that of the week before."""
    return analytics.brand_sentiment_alerts(_scored(spark, root), read_table(spark, root, "watch_terms"))


def bot_vs_human_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume and sentiment of bot accounts versus the rest."""
    return analytics.bot_vs_human_daily(_scored(spark, root))


def client_app_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily posts and share per client application."""
    return analytics.client_app_daily(_scored(spark, root))


def top_engaged_posts_daily(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most engaged posts per day."""
    return analytics.top_engaged_posts_daily(_scored(spark, root), k)


def preview_posts(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` newest distinct scored rows, ranked."""
    return analytics.preview_posts(_scored(spark, root), n)


def repeated_text_posts(spark: SparkSession, root: str) -> DataFrame:
    """Texts posted by three or more accounts."""
    return analytics.repeated_text_posts(_scored(spark, root))


def author_posting_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of posts per account separated by more than thirty minutes."""
    return analytics.author_posting_sessions(_scored(spark, root))


def author_sentiment_drift(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean sentiment per author and its change from the previous week."""
    return analytics.author_sentiment_drift(_scored(spark, root))


def current_authors(spark: SparkSession, root: str) -> DataFrame:
    """One row per author with their latest profile."""
    return posts.current_authors(_scored(spark, root))


def gold_dim_authors(spark: SparkSession, root: str) -> DataFrame:
    """Author snapshots dimension."""
    return gold.dim_authors(_scored(spark, root))


def gold_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension."""
    return gold.dim_date(_scored(spark, root))


def gold_dim_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag dimension."""
    return gold.dim_tags(_scored(spark, root))


def gold_fact_posts(spark: SparkSession, root: str) -> DataFrame:
    """Post fact table."""
    return gold.fact_posts(_scored(spark, root))


def gold_fact_post_tags(spark: SparkSession, root: str) -> DataFrame:
    """Post-tag bridge."""
    return gold.fact_post_tags(_scored(spark, root))


def tag_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First day of each hashtag."""
    return tags.tag_first_seen(_scored(spark, root))


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag pairs used together."""
    return tags.tag_cooccurrence(_scored(spark, root))


def tag_sentiment_7day(spark: SparkSession, root: str) -> DataFrame:
    """Rolling seven-day volume and sentiment per hashtag."""
    return tags.tag_sentiment_7day(_scored(spark, root))


def tag_lift_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of each tag against its trailing seven-day share."""
    return tags.tag_lift_daily(_scored(spark, root))


def tag_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of hashtags connected by co-use."""
    return tags.tag_components(_scored(spark, root))


def token_valence_score(spark: SparkSession, root: str) -> DataFrame:
    """Word-valence-only score of every scored row."""
    return sentiment.token_valence_scores(_scored(spark, root), read_table(spark, root, "sentiment_lexicon"))


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based compound score of every scored row's clean text, beside the
    score stored in the layer."""
    scored = _scored(spark, root).withColumnRenamed("sentiment_score", "stored_score")
    rescored = sentiment.score_sentiment(scored, read_table(spark, root, "sentiment_lexicon"))
    return rescored.select("post_id", "event_date", "clean_content", "stored_score", "sentiment_score")
