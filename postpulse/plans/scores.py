"""Jobs comparing scorer versions and checking data quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import config
from postpulse.operators import quality, scorers
from postpulse.sources.sinks import write_dates
from postpulse.sources.tables import read_table, table_exists

#: Scorer versions from the best on.
VERSIONS = ("xfmr-0.3", "lex-1.1", "lex-1.0")


def compare_scorer_versions(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise label agreement and score gap between scorer versions."""
    return scorers.compare_scorer_versions(read_table(spark, root, "post_scores"))


def scorer_drift_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and version: posts scored, failures, mean score, positive share."""
    return scorers.scorer_drift_daily(read_table(spark, root, "post_scores"))


def serve_post_scores(
    spark: SparkSession, root: str, versions: tuple[str, ...] = VERSIONS
) -> DataFrame:
    """One official score per post, from the best scorer version that has one."""
    return scorers.serve_scores(read_table(spark, root, "enriched_posts"), read_table(spark, root, "post_scores"), versions)


def quality_report(spark: SparkSession, root: str, as_of: dt.datetime | str = "2024-04-01T00:00:00Z") -> DataFrame:
    """Key duplicates and freshness of the message log and the scored layer."""
    return quality.quality_report(
        read_table(spark, root, "post_messages"), read_table(spark, root, "enriched_posts"), as_of
    )


class MissingScores(RuntimeError):
    """A scorer version lacks posts and was not made the preferred one."""


def preferred_versions(spark: SparkSession, out: str, versions: tuple[str, ...] = VERSIONS) -> tuple[str, ...]:
    """The scorer versions from the best on: those of the last switch under ``out``, else ``versions``."""
    if not table_exists(spark, f"{out}/preferred"):
        return versions
    return tuple(spark.read.parquet(f"{out}/preferred").agg(F.max_by("versions", "since")).first()[0])


def switch_scorer_version(
    spark: SparkSession, root: str, version: str = "words-1.0", versions: tuple[str, ...] = VERSIONS, out: str | None = None
) -> DataFrame:
    """Score all kept posts by word valence as ``version``, store these scores under
    ``out/scores`` and show how each day's published figures move.

    The folder holds a partition for each version, beside the scores of ``post_scores``,
    which stay as they are; a second run replaces its own partition with the same rows. The
    version is preferred only once every post has its score."""
    out = out or config.job_dir(spark, "scorer")
    posts, stored = read_table(spark, root, "enriched_posts"), read_table(spark, root, "post_scores")
    new = scorers.word_scores(posts, read_table(spark, root, "sentiment_lexicon"))
    write_dates(scorers.stamp_scores(new, version, score_col="lexicon_score"), f"{out}/scores", "model_version")
    written = spark.read.parquet(f"{out}/scores").filter(F.col("model_version") == version).filter(F.col("score").isNotNull())
    if not posts.filter(F.col("post_id").isNotNull()).join(written, "post_id", "left_anti").isEmpty():
        raise MissingScores(f"{version} has not scored every post")
    order = (version, *[v for v in versions if v != version])
    if preferred_versions(spark, out, versions) != order:
        row = spark.range(1).select(F.array(*map(F.lit, order)).alias("versions"), F.current_timestamp().alias("since"))
        row.write.mode("append").parquet(f"{out}/preferred")
    return scorers.daily_changes(scorers.serve_scores(posts, stored, versions), written)
