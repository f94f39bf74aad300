"""Streaming jobs run end to end over a folder of tables: each drains the
available input (``availableNow``), stops, and returns what its sink holds.
Checkpoints and outputs live under the shared root unless ``out`` is given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postpulse import config, schemas
from postpulse.operators import replies
from postpulse.sources.tables import read_layer, read_table, read_table_stream
from postpulse.streaming import jobs
from postpulse.streaming.sources import read_message_stream


def _land_bronze(spark: SparkSession, root: str, base: str) -> str:
    messages = read_message_stream(spark, {"folder": root, "table": "post_messages"})
    jobs.start_bronze(messages, f"{base}/bronze", f"{base}/_checkpoints/bronze", available_now=True).awaitTermination()
    return f"{base}/bronze"


def bronze_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land every message as a dated raw row; returns the raw layer."""
    base = out or config.job_dir(spark, "ingest")
    return read_layer(spark, _land_bronze(spark, root, base), schemas.BRONZE)


def silver_refine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw layer -> clean layer as a stream that drains and stops; returns it."""
    base = out or config.job_dir(spark, "refine")
    bronze_path = _land_bronze(spark, root, base)
    jobs.start_silver(
        jobs.read_bronze_stream(spark, bronze_path), f"{base}/silver", f"{base}/_checkpoints/silver"
    ).awaitTermination()
    return read_layer(spark, f"{base}/silver", schemas.SILVER).select(*schemas.SILVER_COLUMNS)


def dedupe_deliveries_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean posts without redeliveries within an hour of broker time."""
    base = out or config.job_dir(spark, "dedupe-stream")
    bronze_path = _land_bronze(spark, root, base)
    deduped = jobs.dedupe_stream(jobs.read_bronze_stream(spark, bronze_path))
    jobs.start_append(deduped, f"{base}/deduped", f"{base}/_checkpoints/dedupe").awaitTermination()
    return read_layer(spark, f"{base}/deduped").select(*schemas.SILVER_COLUMNS, "delivered_at")


def _scored_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_table_stream(spark, root, "enriched_posts", schemas.ENRICHED)


def _run_update_log(spark: SparkSession, agg: DataFrame, base: str, keys: list[str]) -> DataFrame:
    jobs.start_update_log(agg, f"{base}/updates", f"{base}/_checkpoints/agg", keys).awaitTermination()
    return jobs.latest_by_key(spark, f"{base}/updates", keys)


def stream_hourly_sentiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Live hourly volume and mean sentiment of scored posts."""
    base = out or config.job_dir(spark, "hourly")
    return _run_update_log(spark, jobs.hourly_sentiment_agg(_scored_stream(spark, root)), base, ["window_start"])


def stream_tag_counts_sliding(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Live hashtag counts over sliding one-hour windows every 15 minutes."""
    base = out or config.job_dir(spark, "tag-windows")
    agg = jobs.tag_counts_sliding_agg(_scored_stream(spark, root))
    return _run_update_log(spark, agg, base, ["window_start", "tag_name"])


def stream_author_latest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Live table of each author's current profile."""
    base = out or config.job_dir(spark, "author-latest")
    return _run_update_log(spark, jobs.author_latest_agg(_scored_stream(spark, root)), base, ["author_id"])


def stream_language_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly counts (broker time) of what the English filter drops."""
    base = out or config.job_dir(spark, "language-alerts")
    bronze_stream = jobs.bronze.bronze_rows(read_message_stream(spark, {"folder": root, "table": "post_messages"}))
    return _run_update_log(spark, jobs.language_alerts_agg(bronze_stream), base, ["window_start"])


def stream_silver_to_enriched(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score clean posts micro-batch by micro-batch as they are refined."""
    base = out or config.job_dir(spark, "score-stream")
    bronze_path = _land_bronze(spark, root, base)
    silver_stream = jobs.silver.silver_rows(jobs.read_bronze_stream(spark, bronze_path))
    jobs.start_scoring(
        spark, silver_stream, read_table(spark, root, "sentiment_lexicon"),
        f"{base}/enriched", f"{base}/_checkpoints/score",
    ).awaitTermination()
    return jobs.read_scored_batches(spark, f"{base}/enriched")


def stream_unanswered_posts(
    spark: SparkSession, root: str, wait: dt.timedelta = dt.timedelta(hours=6), out: str | None = None
) -> DataFrame:
    """Posts about watched terms that nobody answered within ``wait``, for the terms' owners."""
    base = out or config.job_dir(spark, "unanswered")
    terms = read_table(spark, root, "watch_terms")
    raw = jobs.read_bronze_stream(spark, _land_bronze(spark, root, base))
    return replies.unanswered_posts(_run_update_log(spark, replies.reply_times(raw, terms), base, replies.REPLY_KEYS), terms, wait)
