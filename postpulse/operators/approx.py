"""Approximate and sampled reports over kept rows.

Sketches are Spark's own mergeable aggregates: HyperLogLog++ for distinct
counts, the Greenwald-Khanna based ``percentile_approx`` for quantiles and
``approx_top_k`` for frequent items; all combine per partition before the shuffle and keep bounded state per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators.analytics import kept_rows, score_col

#: Base-2 logarithm of the registers in a sketch of a tag's authors.
REACH_SKETCH_BITS = 12


def approx_distinct_authors_daily(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event_date: estimated distinct non-null authors (HyperLogLog++ with
    relative standard deviation ``rsd``) and the exact row count."""
    return posts.groupBy("event_date").agg(
        F.approx_count_distinct("author_id", rsd).cast("double").alias("authors_estimate"),
        F.count(F.lit(1)).alias("posts"),
    )


def approx_score_quantiles_daily(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event_date with scores: their count and approximate median and 90th
    percentile (actual scores, rank error at most n / ``accuracy``)."""
    scored = posts.filter(score_col().isNotNull())
    q = F.percentile_approx(score_col(), [0.5, 0.9], accuracy)
    return scored.groupBy("event_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "event_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def heavy_tags(posts: DataFrame, min_share: float = 0.01, tracked: int = 16_000) -> DataFrame:
    """Tags whose count (once per row they appear in, exact names, nulls
    skipped) is about ``min_share`` or more of all such counts, with their share.

    One pass with a frequent-items sketch, which keeps ``tracked`` names however
    many there are: counts are exact up to that many distinct tags and else off by
    at most 3.5 / ``tracked`` of the total. The bar lies lower by 5%, so that no tag
    of ``min_share`` is missed.
    """
    tags = posts.select(F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag"))
    most = int(1.1 / min_share) + 1  # no more tags can reach the bar
    found = tags.agg(F.expr(f"approx_top_k(tag, {most}, {tracked})").alias("top"), F.count("tag").alias("total"))
    counts = found.select("total", F.inline("top").alias("tag_name", "count_estimate"))
    return counts.filter(F.col("count_estimate") >= 0.95 * min_share * F.col("total")).select(
        "tag_name", "count_estimate", (F.col("count_estimate") / F.col("total")).alias("share")
    )


def sample_posts(posts: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible sample of kept posts: a post is chosen when a hash of its
    post_id falls below ``fraction``, so the choice depends on the id alone and
    reruns give the same sample. Fact columns, each post once."""
    kept = kept_rows(posts)
    unit = (F.xxhash64(F.col("post_id"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))) / F.lit(2.0**63)
    return kept.filter(unit < F.lit(fraction)).select(*schemas.FACT_POST_COLUMNS)


def write_daily_reach(posts: DataFrame, path: str) -> None:
    """Store per tag and day the number of posts and a sketch of their authors, replacing
    the table at ``path``. ``posts`` holds one row per post."""
    tags = F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag_name")
    posts.select("event_date", "author_id", tags).groupBy("event_date", "tag_name").agg(
        F.count(F.lit(1)).alias("posts"), F.hll_sketch_agg("author_id", F.lit(REACH_SKETCH_BITS)).alias("authors")
    ).write.mode("overwrite").parquet(path)


def tag_reach(spark: SparkSession, path: str, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Posts and about how many different authors used each tag in each range of dates,
    from its first date up to, without, its last. Days' sketches are merged, so an author
    active on several days counts once, and no post is read. ``path`` is the table of
    ``write_daily_reach``. Returns ``range_start``, ``range_end``, ``tag_name``, ``posts``,
    ``authors_estimate`` (standard error 1.6%)."""
    wanted = F.array(*[F.struct(F.lit(a).alias("range_start"), F.lit(b).alias("range_end")) for a, b in dict.fromkeys(ranges)])
    inside = F.filter(wanted, lambda r: (F.col("event_date") >= r["range_start"]) & (F.col("event_date") < r["range_end"]))
    days = spark.read.parquet(path).select("tag_name", "posts", "authors", F.inline(inside))
    return days.groupBy("range_start", "range_end", "tag_name").agg(
        F.sum("posts").alias("posts"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("authors")), F.lit(0)).cast("double").alias("authors_estimate"),
    )
