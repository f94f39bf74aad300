"""The clean (silver) layer: flat English posts without markup.

Refinement is a filter and one projection: the language filter runs before the
status JSON is parsed, the status is parsed once, and counters get their defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.text import normalize_text, strip_markup
from postpulse.functions.time import parse_created_at
from postpulse.operators.bronze import last_delivery

ENGLISH = "en"
COUNTERS = ["reblogs_count", "favourites_count", "replies_count", "quotes_count"]


def filter_language(bronze: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Rows whose declared language is exactly ``language`` (no detection)."""
    return bronze.filter(F.col("value.language") == F.lit(language))


def parse_raw_status(raw_text) -> F.Column:
    """The status object's counters, client, author counters, bot flag and tags.
    A null status is read as an empty object."""
    return F.from_json(F.coalesce(raw_text, F.lit("{}")), schemas.RAW_STATUS)


def flatten_posts(bronze: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Raw rows -> the 19 silver columns (plus ``extra`` raw columns kept as-is)."""
    extra = extra or []
    staged = bronze.select(
        "value", "event_date", *extra, parse_raw_status(F.col("value.raw")).alias("_raw")
    )
    counters = [F.coalesce(F.col(f"_raw.{c}"), F.lit(0)).alias(c) for c in COUNTERS]
    return staged.select(
        F.col("value.id").alias("post_id"),
        parse_created_at(F.col("value.created_at")).alias("created_at"),
        strip_markup(F.col("value.content")).alias("clean_content"),
        F.col("value.language").alias("language"),
        F.col("value.visibility").alias("visibility"),
        F.col("value.account.id").alias("author_id"),
        F.col("value.account.acct").alias("author_acct"),
        F.col("value.account.display_name").alias("author_name"),
        *counters,
        F.col("_raw.application.name").alias("application_name"),
        F.col("_raw.account.followers_count").alias("author_followers_count"),
        F.col("_raw.account.following_count").alias("author_following_count"),
        F.col("_raw.account.statuses_count").alias("author_statuses_count"),
        F.coalesce(F.col("_raw.account.bot"), F.lit(False)).alias("is_bot"),
        F.transform(
            F.coalesce(F.col("_raw.tags"), F.array().cast("array<struct<name:string,url:string>>")),
            lambda t: t["name"],
        ).alias("tags"),
        F.col("event_date"),
        *[F.col(c) for c in extra],
    )


def silver_rows(bronze: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Raw rows -> clean posts in ``language``; redeliveries stay."""
    return flatten_posts(filter_language(bronze, language))


def last_posts(bronze: DataFrame, language: str = ENGLISH, extra: tuple[str, ...] = ()) -> DataFrame:
    """The last delivery of each post id as ``post_id`` and ``post``, a struct of the
    silver columns and ``extra`` ones; ``post`` is null if that delivery isn't in ``language``.
    Copies in other languages take part in the choice without their text."""
    flat = flatten_posts(bronze, ["timestamp", "partition", "offset", *extra])
    post = F.when(F.col("language") == language, F.struct(*schemas.SILVER_COLUMNS, *extra))
    return last_delivery(flat, F.struct("post_id", post.alias("post")))


def dedupe_deliveries(bronze: DataFrame, language: str = ENGLISH, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean posts with each post id kept once, from its last delivery, and their
    ``extra`` raw columns.

    The last delivery is chosen before the language filter, so a post whose last
    copy is not in ``language`` yields no row even if an earlier copy was.
    """
    return last_posts(bronze, language, extra).filter(F.col("post").isNotNull()).select("post.*")


def normalized_messages(bronze: DataFrame) -> DataFrame:
    """One row per message with readable text (see ``normalize_text``)."""
    return bronze.select(
        "topic", "partition", "offset",
        F.col("value.id").alias("post_id"),
        normalize_text(F.col("value.content")).alias("text"),
    )
