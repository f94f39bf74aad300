"""Regular incremental runs: the scored layer and the post facts take in the messages
that arrived since the last run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import config, schemas
from postpulse.operators import bronze, gold, sentiment, silver
from postpulse.sources.sinks import replace_dates
from postpulse.sources.tables import read_layer, read_table, table_exists

REPORT = "event_date date, rows_before long, added long, replaced long, removed long, rows_after long"
_LOADS = "load int, finished boolean, until long"


def _micros(time: dt.datetime) -> int:
    return (time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _log_load(spark: SparkSession, out: str, load: int, until: int, finished: bool) -> None:
    spark.range(1).select(
        F.lit(load).alias("load"), F.lit(finished).alias("finished"), F.lit(until).cast("long").alias("until")
    ).write.mode("append").parquet(f"{out}/loads")


def _stage(spark: SparkSession, messages: DataFrame, lexicon: DataFrame, out: str, load: int) -> None:
    """Write the report of a load and the new content of every date that it changes."""
    latest = silver.last_posts(bronze.bronze_rows(messages)).checkpoint()
    ids = latest.select("post_id").filter(F.col("post_id").isNotNull())
    fresh = latest.filter(F.col("post").isNotNull())
    before = spark.createDataFrame([], schemas.ENRICHED)
    if table_exists(spark, f"{out}/scored"):
        before = read_layer(spark, f"{out}/scored", schemas.ENRICHED)

    # A post found on a date both before and after is replaced; posts without an id are only added.
    old = before.select("event_date", "post_id").join(ids, "post_id", "left_semi").select("event_date", "post_id", F.lit(1).alias("old"), F.lit(0).alias("new"))
    new = fresh.select("post.event_date", "post_id", F.lit(0).alias("old"), F.lit(1).alias("new"))
    posts = old.unionByName(new).groupBy("event_date", "post_id").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    both = F.least("old", "new")
    changes = posts.groupBy("event_date").agg(
        F.sum(F.col("new") - both).alias("added"), F.sum(both).alias("replaced"), F.sum(F.col("old") - both).alias("removed")
    )
    rows = changes.join(before.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_before")), "event_date", "left").fillna(0, ["rows_before"])
    report = rows.withColumn("rows_after", F.col("rows_before") + F.col("added") - F.col("removed"))
    report.select("event_date", "rows_before", "added", "replaced", "removed", "rows_after").write.mode("overwrite").parquet(f"{out}/reports/{load}")

    kept = before.filter(F.col("event_date").isin(_changed_dates(spark, out, load))).join(ids, "post_id", "left_anti")
    scored = sentiment.score_sentiment(fresh.select("post.*"), lexicon)
    content = kept.select(*schemas.ENRICHED_COLUMNS).unionByName(scored.select(*schemas.ENRICHED_COLUMNS))
    content.hint("rebalance", F.col("event_date")).write.mode("overwrite").parquet(f"{out}/staged")


def _changed_dates(spark: SparkSession, out: str, load: int) -> list[dt.date]:
    """The dates that a staged load changes, as many as the calendar has at most."""
    return [row[0] for row in spark.read.schema(REPORT).parquet(f"{out}/reports/{load}").select("event_date").collect()]


def load_deliveries(
    spark: SparkSession, messages: DataFrame, lexicon: DataFrame, out: str, until: dt.datetime | None = None
) -> DataFrame:
    """Take the messages since the last load into ``out/scored`` and ``out/fact_posts`` and
    return, per date that changed, its rows before and after and the posts added, replaced
    and removed.

    A later delivery replaces its post, moves it if its date changed and removes it if it
    is no longer English. Only dates with such a post are rewritten.

    Loads go by broker time: each takes the messages from the end of the last load up to
    ``until``, by default all there are. On a live log, pass a time that lies back far enough
    for every message before it to have arrived.

    The new content of the dates is staged first, so a load that was stopped can be
    repeated: one that was staged is finished from there, any other starts anew. The staging
    folder is written over by the next load. One load at a time may run."""
    config.ensure_checkpoint_dir(spark)
    last = None
    if table_exists(spark, f"{out}/loads"):
        last = spark.read.schema(_LOADS).parquet(f"{out}/loads").agg(F.max(F.struct("load", "finished", "until"))).first()[0]
    if last is None or last["finished"]:
        load = last["load"] + 1 if last else 0
        since = messages.filter(F.col("timestamp") >= F.timestamp_micros(F.lit(last["until"]))) if last else messages
        end = _micros(until) if until else since.agg(F.max(F.unix_micros("timestamp")) + 1).first()[0]
        if end is None or (last and end <= last["until"]):
            return spark.createDataFrame([], REPORT)
        _stage(spark, since.filter(F.col("timestamp") < F.timestamp_micros(F.lit(end))), lexicon, out, load)
        _log_load(spark, out, load, end, finished=False)
    else:
        load, end = last["load"], last["until"]
    dates, staged = _changed_dates(spark, out, load), spark.read.schema(schemas.ENRICHED).parquet(f"{out}/staged")
    replace_dates(staged, f"{out}/scored", dates)
    replace_dates(gold.fact_posts(staged), f"{out}/fact_posts", dates)
    _log_load(spark, out, load, end, finished=True)
    return spark.read.schema(REPORT).parquet(f"{out}/reports/{load}")


def load_new_deliveries(
    spark: SparkSession, root: str, since: str = "2024-03-25T00:00:00+00:00", out: str | None = None
) -> DataFrame:
    """Bring the layers under ``out`` up to date with the message log. If they don't exist
    yet, the messages before ``since`` are loaded first; the report tells of the others."""
    out = out or config.job_dir(spark, "updates")
    messages, lexicon = read_table(spark, root, "post_messages"), read_table(spark, root, "sentiment_lexicon")
    if not table_exists(spark, f"{out}/loads"):
        load_deliveries(spark, messages, lexicon, out, dt.datetime.fromisoformat(since))
    return load_deliveries(spark, messages, lexicon, out)
