"""Streaming jobs.

Stateless stages (raw ingest, refinement, duplicate removal) append to
date-partitioned Parquet through the file sink, whose commit log makes each
micro-batch exactly-once and lets a restart read only unread input.

Stateful aggregates (hourly sentiment, sliding tag counts, live author
profiles, language alerts) run in update mode without a watermark, so late
rows still update their old window. Each micro-batch's updated groups are
written with ``foreachBatch`` into a partition named by the batch id (a replay
overwrites the same partition), and the live table is the newest row per key
across batches (``latest_by_key``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from postpulse import schemas
from postpulse.functions.time import utc_date
from postpulse.operators import bronze, posts, sentiment, silver
from postpulse.operators.analytics import score_col
from postpulse.sources.tables import read_layer


#: Folders that a live table takes turns in.
LIVE_COPIES = 3
#: Groups that ``dedupe_stream`` deals post ids into. A checkpoint holds its state by
#: these groups, so a changed number needs a new checkpoint.
STATE_GROUPS = 4096
#: Tasks, and so files, that a micro-batch of ``dedupe_stream`` deals each date to at most.
FILES_PER_DATE = 8


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_bronze(
    messages: DataFrame, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Land every message as a raw row, appended by event_date. With the
    default trigger the query runs micro-batches until stopped; late messages
    append to their own date (there is no watermark, nothing is dropped)."""
    writer = (
        bronze.bronze_rows(messages).writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint).partitionBy("event_date")
    )
    return _trigger(writer, available_now).start()


def read_bronze_stream(spark: SparkSession, path: str) -> DataFrame:
    """New raw-layer files as a stream, under the declared raw schema."""
    return spark.readStream.schema(schemas.BRONZE).parquet(path)


def start_silver(
    bronze_stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Refine raw rows into clean English posts, appended by event_date. By
    default it drains the backlog and stops; a rerun adds no rows."""
    writer = (
        silver.silver_rows(bronze_stream).writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint).partitionBy("event_date")
    )
    return _trigger(writer, available_now).start()


def dedupe_stream(
    bronze_stream: DataFrame, delay: dt.timedelta = dt.timedelta(hours=1), keep_state: dt.timedelta = dt.timedelta(days=7)
) -> DataFrame:
    """Clean English posts without redeliveries of a post id within ``delay``
    of broker time, plus ``delivered_at``.

    A new post is kept however far its broker time lies behind the newest one, as
    the watermark follows the time of arrival, which is never late. State per post
    id holds the spans of time over which its deliveries followed each other, dropped ones
    included, so a chain of redeliveries gives one row; it expires when none has arrived for
    ``keep_state``. Ids share ``STATE_GROUPS`` groups, as a call of Python for every id would
    take far longer than its work. Deliveries without an id or a broker time pass through.
    """
    english = silver.filter_language(bronze_stream)
    keyed = F.col("value.id").isNotNull() & F.col("timestamp").isNotNull()
    first = (
        english.filter(keyed)
        .select(
            F.col("value.id").alias("post_id"), F.unix_micros("timestamp").alias("at"), F.to_json("value").alias("envelope"),
            F.current_timestamp().alias("arrived"),
        )
        .withWatermark("arrived", "0 seconds")
        .withColumn("state_group", F.pmod(F.xxhash64("post_id"), F.lit(STATE_GROUPS)))
        .groupBy("state_group")
        .applyInPandasWithState(
            _first_deliveries(delay, keep_state), "at long, envelope string", "posts map<string,array<long>>", "append", "EventTimeTimeout"
        )
        .select(F.from_json("envelope", schemas.ENVELOPE).alias("value"), F.timestamp_micros("at").alias("timestamp"))
        .withColumn("event_date", utc_date(bronze.event_time(F.col("value.created_at"), F.col("timestamp"))))
    )
    kept = first.unionByName(english.filter(~keyed).select(*first.columns))
    clean = silver.flatten_posts(kept, extra=["timestamp"]).withColumnRenamed("timestamp", "delivered_at")
    part = F.pmod(F.xxhash64("post_id", "delivered_at", "clean_content"), F.lit(FILES_PER_DATE))
    return clean.repartition("event_date", part)


def _first_deliveries(delay: dt.timedelta, keep_state: dt.timedelta):
    """The state function of ``dedupe_stream``: keeps the deliveries of each post id in
    a group that lie more than ``delay`` from every other one, kept or not. The state
    maps an id to the time of its last arrival, then the start and end of each span."""
    micros, hold = delay // dt.timedelta(microseconds=1), keep_state // dt.timedelta(microseconds=1)

    def choose(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        now = state.getCurrentProcessingTimeMs()
        posts = {post: known for post, known in state.get[0].items() if known[0] + hold // 1000 >= now} if state.exists else {}
        for batch in batches:
            fresh = []
            ids, times = batch["post_id"].tolist(), batch["at"].tolist()
            for row in sorted(range(len(ids)), key=times.__getitem__):
                at, known = times[row], posts.get(ids[row], ())
                spans = list(zip(known[1::2], known[2::2], strict=True))
                near = [s for s in spans if s[0] - micros <= at <= s[1] + micros]
                if not near:
                    fresh.append(row)
                spans = [s for s in spans if s not in near]
                spans.append((min([at, *(s[0] for s in near)]), max([at, *(s[1] for s in near)])))
                newest = max(end for _, end in spans)
                posts[ids[row]] = [now, *(at for span in spans if span[1] >= newest - hold for at in span)]
            yield batch.iloc[fresh][["at", "envelope"]]
        state.update((posts,))
        state.setTimeoutTimestamp(now + hold // 1000)

    return choose


def start_append(df: DataFrame, path: str, checkpoint: str, partition_col: str | None = "event_date",
                 available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet with its own checkpoint."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if partition_col:
        writer = writer.partitionBy(partition_col)
    return _trigger(writer, available_now).start()


def start_update_log(
    agg: DataFrame, path: str, checkpoint: str, keys: list[str], available_now: bool = True, compact_every: int = 20
) -> StreamingQuery:
    """Run an aggregation in update mode as a live table keyed by ``keys``; each
    micro-batch's changed groups are written to ``path/copy=K/batch_id=N``.

    Every ``compact_every`` batches one batch writes the whole table into the next of
    ``LIVE_COPIES`` folders, in place of what was there, and those after it go beside it. So
    storage stays bounded, readers go through few batches, and one that started before has
    the time of ``compact_every`` batches to finish. A batch that is replayed after a restart
    overwrites its own folder and reads only the copy before."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        turn, within = divmod(batch_id, compact_every)
        copy = f"{path}/copy={turn % LIVE_COPIES}"
        if within or not turn:
            batch.write.mode("overwrite").parquet(f"{copy}/batch_id={batch_id}")
            return
        before = batch.sparkSession.read.parquet(f"{path}/copy={(turn - 1) % LIVE_COPIES}")
        table = _newest(before.unionByName(batch.withColumn("batch_id", F.lit(batch_id))), keys)
        table.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("batch_id").parquet(copy)

    writer = agg.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now).start()


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the newest batch."""
    cols = [c for c in log.columns if c not in ("batch_id", "copy")]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def latest_by_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The live table written by ``start_update_log``."""
    log = spark.read.parquet(path)
    newest = log.agg(F.max_by("copy", "batch_id")).first()[0]
    return _newest(log.filter(F.col("copy") == newest) if newest is not None else log, keys)


def hourly_sentiment_agg(scored_stream: DataFrame) -> DataFrame:
    """One-hour tumbling windows on creation time: posts, scored, mean score."""
    return (
        scored_stream.filter(F.col("created_at").isNotNull())
        .groupBy(F.window("created_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("posts"), F.count(score_col()).alias("scored"), F.avg(score_col()).alias("mean_score"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "posts", "scored", "mean_score")
    )


def tag_counts_sliding_agg(scored_stream: DataFrame, length: str = "1 hour", every: str = "15 minutes") -> DataFrame:
    """Sliding windows on creation time: rows carrying each tag (once per row)."""
    tags = F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull())))
    return (
        scored_stream.filter(F.col("created_at").isNotNull())
        .select("created_at", tags.alias("tag_name"))
        .groupBy(F.window("created_at", length, every).alias("w"), "tag_name")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag_name", "posts")
    )


def author_latest_agg(scored_stream: DataFrame) -> DataFrame:
    """Live author profiles: the same rule as ``posts.current_authors``, as a
    streaming aggregate (max over an ordering struct is order-independent)."""
    return posts.current_authors(scored_stream)


def language_alerts_agg(bronze_stream: DataFrame) -> DataFrame:
    """One-hour tumbling windows on broker time: deliveries, unparsed values,
    values not exactly in English, and kept English values."""
    v = F.col("value")
    any_field = reduce(lambda a, b: a | b, [v[f.name].isNotNull() for f in schemas.ENVELOPE.fields])
    no_fields = v.isNull() | ~any_field
    english = F.col("value.language") == F.lit("en")
    return (
        bronze_stream.groupBy(F.window("timestamp", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(no_fields).alias("unparsed"),
            F.count_if(~no_fields & ~F.coalesce(english, F.lit(False))).alias("not_english"),
            F.count_if(~no_fields & F.coalesce(english, F.lit(False))).alias("kept"),
        )
        .select(F.col("w.start").alias("window_start"), "deliveries", "unparsed", "not_english", "kept")
    )


def start_scoring(
    spark: SparkSession, silver_stream: DataFrame, lexicon: DataFrame, path: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each micro-batch of clean posts and write it idempotently to
    ``path/batch_id=N/event_date=...``: a replayed batch overwrites its own
    partition, so a restart neither loses nor repeats rows."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = sentiment.score_sentiment(batch, lexicon).select(*schemas.ENRICHED_COLUMNS)
        scored.write.mode("overwrite").partitionBy("event_date").parquet(f"{path}/batch_id={batch_id}")

    writer = silver_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_scored_batches(spark: SparkSession, path: str) -> DataFrame:
    """The scored layer written by ``start_scoring``."""
    return read_layer(spark, path).select(*schemas.ENRICHED_COLUMNS)


__all__ = [
    "start_bronze", "read_bronze_stream", "start_silver", "dedupe_stream", "start_append",
    "start_update_log", "latest_by_key", "hourly_sentiment_agg", "tag_counts_sliding_agg",
    "author_latest_agg", "language_alerts_agg", "start_scoring", "read_scored_batches"
]
