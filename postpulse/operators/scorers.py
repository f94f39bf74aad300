"""Comparisons of sentiment scorer versions over stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.labels import sentiment_label
from postpulse.functions.time import utc_date
from postpulse.operators.analytics import kept_rows
from postpulse.operators.sentiment import with_text_scores


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per post and model version: the latest scored_at, ties to the
    greatest score (nulls lowest). Null scores are kept."""
    return (
        scores.groupBy("post_id", "model_version")
        .agg(F.max(F.struct("scored_at", "score")).alias("_s"))
        .select("post_id", "model_version", F.col("_s.scored_at").alias("scored_at"),
                F.col("_s.score").alias("score"))
    )


def compare_scorer_versions(scores: DataFrame) -> DataFrame:
    """Per pair of versions (a < b): posts scored by both, label agreement and
    mean absolute score gap.

    Pairs are formed inside each post's own list of versions, which is bounded
    by the number of scorer versions, then aggregated per pair.
    """
    latest = latest_scores(scores).filter(F.col("score").isNotNull())
    per_post = latest.groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.struct("model_version", "score"))).alias("v")
    )
    pairs = F.flatten(
        F.transform(
            F.col("v"),
            lambda a, i: F.transform(
                F.slice(F.col("v"), i + 2, F.greatest(F.size("v") - i - 1, F.lit(0))),
                lambda b: F.struct(
                    a["model_version"].alias("version_a"), b["model_version"].alias("version_b"),
                    (sentiment_label(a["score"]) == sentiment_label(b["score"])).alias("agree"),
                    F.abs(a["score"] - b["score"]).alias("diff"),
                ),
            ),
        )
    )
    exploded = per_post.select(F.explode(pairs).alias("p")).select("p.*")
    return exploded.groupBy("version_a", "version_b").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("agree").alias("agree"),
        (F.count_if("agree") / F.count(F.lit(1))).alias("agreement"),
        F.avg("diff").alias("mean_abs_diff"),
    )


def scorer_drift_daily(scores: DataFrame) -> DataFrame:
    """Per UTC day of scoring and model version: posts, failed (null) scores,
    mean score and share of positive scores."""
    latest = latest_scores(scores)
    s = F.col("score")
    return latest.groupBy(utc_date("scored_at").alias("score_date"), "model_version").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(s.isNull()).alias("failed"),
        F.avg(s).alias("mean_score"),
        F.when(F.count(s) > 0, F.count_if(s >= 0.05) / F.count(s)).alias("positive_share"),
    )


def stamp_scores(scored: DataFrame, version: str, scored_at=None, score_col: str = "sentiment_score") -> DataFrame:
    """Scores of a scorer run in the shape of stored scores (post_id,
    model_version, score, scored_at), so a new scorer can be compared with
    earlier versions by ``compare_scorer_versions``."""
    at = F.current_timestamp() if scored_at is None else F.lit(scored_at).cast("timestamp")
    return scored.filter(F.col("post_id").isNotNull()).select(
        "post_id", F.lit(version).alias("model_version"), F.col(score_col).alias("score"), at.alias("scored_at")
    )


def serve_scores(posts: DataFrame, scores: DataFrame, versions: tuple[str, ...]) -> DataFrame:
    """One official score per kept post: that of the first of ``versions`` that has
    one, else the score stored with the post. ``source`` names the version, or
    'stored'. Of a version's scores for a post only the latest counts, also if it is null."""
    latest = [
        F.max(F.when(F.col("model_version") == v, F.struct("scored_at", "score")))["score"].alias(f"_{k}")
        for k, v in enumerate(versions)
    ]
    given = scores.filter(F.col("model_version").isin(*versions)).groupBy("post_id").agg(*latest)
    joined = kept_rows(posts).join(given, "post_id", "left")
    choices = [(F.col(f"_{k}"), v) for k, v in enumerate(versions)] + [(F.col("sentiment_score"), "stored")]
    score = F.coalesce(*[c for c, _ in choices])
    source = F.coalesce(*[F.when(c.isNotNull(), v) for c, v in choices])
    return joined.select("post_id", "event_date", score.alias("score"), source.alias("source"), sentiment_label(score).alias("label"))


def word_scores(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Kept rows with ``lexicon_score``, the word valence of their text. Texts are scored
    before copies of a post are compared, so only their scores are shuffled for that."""
    return kept_rows(with_text_scores(posts, lexicon), "lexicon_score")


def daily_changes(served: DataFrame, new: DataFrame) -> DataFrame:
    """How each day's figures move from the ``served`` scores (see ``serve_scores``) to
    ``new`` ones (``post_id``, ``score``), of which every post has one. A post without an
    old label counts as changed."""
    both = served.join(new.select("post_id", F.col("score").alias("new_score")), "post_id")
    return both.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("posts"), F.count("score").alias("old_scored"), F.avg("score").alias("old_mean"),
        F.avg("new_score").alias("new_mean"), F.count_if(~F.col("label").eqNullSafe(sentiment_label(F.col("new_score")))).alias("label_changes"),
    )
