"""Merges into keyed tables: a post table (latest copy wins) and an author
history with validity ranges (type-2 slowly changing dimension).

Plain Parquet has no MERGE statement, so a merge recomputes only what the
incoming rows touch and replaces exactly those partitions (dynamic partition
overwrite): days of the post table, hash buckets of the author history. The
reduction is cut from its source files with a reliable checkpoint before the overwrite, so a table can be
rewritten from itself and a lost executor recomputes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.config import ensure_checkpoint_dir
from postpulse.functions.ids import id_order
from postpulse.operators.analytics import kept_rows
from postpulse.operators.posts import kept_posts
from postpulse.sources.sinks import replace_dates, write_dates
from postpulse.sources.tables import table_exists

BUCKETS = 64


def author_bucket(buckets: int = BUCKETS) -> Column:
    """The bucket of an author: a stable hash modulo ``buckets``."""
    return F.pmod(F.xxhash64("author_id"), F.lit(buckets)).cast("int")


def upsert_posts(spark: SparkSession, incoming: DataFrame, path: str) -> None:
    """Merge scored rows into the post table at ``path``: matched post ids are
    updated when the incoming copy wins, new ids inserted; one row per post id.

    The table is partitioned by ``day``, the event date as text. A scan of ids alone
    finds the days that hold matched posts; only these and the incoming days are
    read and replaced, so a day's merge leaves most of the history as it is.
    The winner is the same ``kept_posts`` rule whatever the order of merges,
    so merging the same input again, or date by date in any order, converges
    to the same table.
    """
    ensure_checkpoint_dir(spark)
    day = F.coalesce(F.date_format("event_date", "yyyy-MM-dd"), F.lit("unknown"))
    rows = kept_rows(incoming).withColumn("day", day).checkpoint()
    touched, known = rows.select("day"), None
    if table_exists(spark, path):
        known = spark.read.schema(rows.schema).parquet(path)
        touched = touched.union(known.join(rows.select("post_id"), "post_id", "left_semi").select("day"))
    days = [row[0] for row in touched.distinct().collect()]  # as many as the calendar has
    if known is not None:
        rows = kept_posts(rows.unionByName(known.filter(F.col("day").isin(days)))).checkpoint()
    replace_dates(rows, path, days, "day")


def read_posts_table(spark: SparkSession, path: str) -> DataFrame:
    """The post table with the fact columns."""
    return spark.read.parquet(path).select(*schemas.FACT_POST_COLUMNS)


PROFILE = ["author_acct", "author_name", "author_followers_count", "author_following_count",
           "author_statuses_count", "is_bot"]
HISTORY_COLUMNS = ["author_id", "version", *PROFILE, "valid_from", "valid_to", "is_current"]


BLOCK_SECONDS = 600


def _order_key():
    """Order of an author's rows: event_date, created_at (nulls first), post_id
    (longer greater), then the profile values ascending, nulls first."""
    return F.struct(
        F.col("event_date"), F.col("created_at"), id_order("post_id").alias("pid"),
        *[F.col(c) for c in PROFILE],
    )


def _profile():
    return F.struct(*[F.col(c) for c in PROFILE])


def _numbered_runs(posts: DataFrame, block_seconds: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Runs of consecutive rows with one profile per author (exact duplicate rows count
    once): the rows with their block and run in it, those runs, and the blocks, from
    which ``_version`` numbers runs through.

    An author's rows are cut into blocks that are contiguous in row order (event
    date, then ``block_seconds`` of creation time; rows without a time first).
    Run boundaries are found inside each block with a ``lag`` window, so a task
    sorts one author-block, never all of a prolific author's rows. Blocks are
    then stitched in order: a block whose first profile equals the previous
    block's last profile continues that version, and version numbers are
    prefix sums of new runs over the author's blocks.
    """
    bucket = F.coalesce(
        F.floor(F.unix_seconds("created_at") / F.lit(block_seconds)), F.lit(-(2**62))
    ).cast("long")
    rows = (
        posts.filter(F.col("author_id").isNotNull())
        .select("author_id", "event_date", "created_at", "post_id", *PROFILE)
        .distinct()
        .withColumn("_k", _order_key())
        .withColumn("_block", F.struct(F.col("event_date"), bucket.alias("b")))
    )
    in_block = Window.partitionBy("author_id", "_block").orderBy("_k")
    prev = F.lag(_profile()).over(in_block)
    runs = rows.withColumn(
        "_new", F.when(prev.isNull() | ~_profile().eqNullSafe(prev), 1).otherwise(0)
    ).withColumn("_j", F.sum("_new").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    local = runs.groupBy("author_id", "_block", "_j").agg(
        F.min("_k").alias("_first"), F.max("_k").alias("_last"),
        *[F.first(c).alias(c) for c in PROFILE],
    )
    blocks = local.groupBy("author_id", "_block").agg(
        F.max("_j").alias("_runs"),
        F.min_by(_profile(), "_j").alias("_head"),
        F.max_by(_profile(), "_j").alias("_tail"),
    )
    by_author = Window.partitionBy("author_id").orderBy("_block")
    prev_tail = F.lag("_tail").over(by_author)
    blocks = blocks.withColumn(
        "_cont", F.when(prev_tail.isNotNull() & F.col("_head").eqNullSafe(prev_tail), 1).otherwise(0)
    ).withColumn(
        "_before",
        F.coalesce(F.sum(F.col("_runs") - F.col("_cont")).over(by_author.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return runs, local, blocks.select("author_id", "_block", "_cont", "_before")


def _with_version(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``version``, the number from 1 of each run among its author's."""
    version = (F.col("_before") + F.col("_j") - F.col("_cont")).cast("int")
    return runs.join(blocks, ["author_id", "_block"]).withColumn("version", version)


def profile_versions(posts: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """The versions of each author's profile, numbered from 1. Returns author_id,
    version, the profile, valid_from, and the order keys of the run's first and last rows."""
    _, local, blocks = _numbered_runs(posts, block_seconds)
    return _with_version(local, blocks).groupBy("author_id", "version").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        *[F.min_by(c, "_first").alias(c) for c in PROFILE],
    ).select("author_id", "version", *PROFILE, F.col("_first.event_date").alias("valid_from"), "_first", "_last")


def posts_with_author_version(posts: DataFrame, kept: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Each post of ``kept`` once, with the version of its author's profile that held when
    it was posted: the one whose run of rows in ``posts`` contains the post's, the last
    in order if there are several. The version and its profile are null where the author is.

    A post finds its version through its row's block and run, so neither an author's
    history nor their posts are ever sorted in one task.
    """
    rows, _, blocks = _numbered_runs(posts, block_seconds)
    found = _with_version(rows, blocks).groupBy("post_id", "author_id").agg(
        F.max_by(F.struct("version", *PROFILE), "_k").alias("_at")
    ).select(F.col("post_id").alias("_post"), F.col("author_id").alias("_author"), "_at")
    same = F.col("post_id").eqNullSafe(F.col("_post")) & (F.col("author_id") == F.col("_author"))
    return kept.select("post_id", "event_date", "author_id").join(found, same, "left").select(
        "post_id", "event_date", "author_id", "_at.version", *[f"_at.{c}" for c in PROFILE]
    )


def _link_versions(versions: DataFrame) -> DataFrame:
    """valid_to (the next version's valid_from) and is_current, by an equi-join
    of each version with version + 1 of the same author."""
    nxt = versions.select(
        "author_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    return versions.join(nxt, ["author_id", "version"], "left").select(
        "author_id", "version", *PROFILE, "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "_first", "_last",
    )


def author_history(posts: DataFrame) -> DataFrame:
    """The full author history computed from ``posts``."""
    return _link_versions(profile_versions(posts))


def merge_author_history(spark: SparkSession, posts: DataFrame, path: str) -> None:
    """Merge new rows into the history at ``path``.

    Beside the versions, the distinct rows they come from are kept with the few
    columns that matter. Rows can arrive in any order, also before versions that
    exist, so the authors' history is computed again from the kept and the new
    rows; a repeated merge changes nothing. Both tables are partitioned by a hash
    bucket of the author, and only buckets with new rows are read and replaced.
    """
    ensure_checkpoint_dir(spark)
    rows = posts.filter(F.col("author_id").isNotNull()).select("author_id", "event_date", "created_at", "post_id", *PROFILE)
    rows = rows.withColumn("bucket", author_bucket()).distinct()
    if table_exists(spark, f"{path}/rows"):
        touched = rows.select("bucket").distinct()
        known = spark.read.schema(rows.schema).parquet(f"{path}/rows").join(F.broadcast(touched), "bucket", "left_semi")
        rows = rows.unionByName(known).distinct()
    rows = rows.checkpoint(eager=True)
    versions = author_history(rows).withColumn("bucket", author_bucket())
    write_dates(versions, f"{path}/versions", "bucket")
    write_dates(rows, f"{path}/rows", "bucket")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The author history with its public columns."""
    return spark.read.parquet(f"{path}/versions").select(*HISTORY_COLUMNS)
