"""The raw (bronze) layer: decode, parse and date every delivered message.

Every message is kept, even when its value is not JSON: a broken value parses to
null fields and the row is dated by broker time. Nothing here shuffles; the whole
layer is one narrow projection that streams as well as it batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.json import whole_json
from postpulse.functions.time import parse_created_at, utc_date


def utf8_text(binary: Column | str) -> Column:
    """Bytes read as UTF-8 text; invalid sequences become U+FFFD."""
    c = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(c.cast("string"))


def parse_envelope(text: Column | str) -> Column:
    """The message envelope as a struct; text that isn't one JSON object gives null fields."""
    return F.coalesce(whole_json(text, schemas.ENVELOPE.simpleString()), F.from_json(F.lit("{}"), schemas.ENVELOPE))


def event_time(created_at_text: Column, broker_time: Column) -> Column:
    """The post's own creation time when it parses, else the broker's time."""
    return F.coalesce(parse_created_at(created_at_text), broker_time)


def bronze_rows(messages: DataFrame) -> DataFrame:
    """Messages -> raw rows: topic, partition, offset, timestamp, key as text,
    the parsed envelope, event_timestamp and its UTC event_date.

    Late messages are dated by their own creation time, so they land in the
    partition of the day the post was made; nothing is dropped.
    """
    value = parse_envelope(utf8_text("value"))
    parsed = messages.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text("key").alias("key"),
        value.alias("value"),
    )
    ts = event_time(F.col("value.created_at"), F.col("timestamp"))
    return parsed.withColumn("event_timestamp", ts).withColumn(
        "event_date", utc_date(F.col("event_timestamp"))
    )


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object, with nothing after it."""
    return whole_json(text, "struct<id:string>").isNotNull()


def quarantine_rows(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object once read as UTF-8, with a reason:
    'empty' (null or zero bytes), 'bad_utf8' (invalid byte sequences) or
    'not_json_object' (truncated or invalid JSON, or JSON that is not an object).
    """
    text = utf8_text("value")
    raw_text = F.col("value").cast("string")
    reason = (
        F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(raw_text), F.lit("bad_utf8"))
        .otherwise(F.lit("not_json_object"))
    )
    return messages.filter(~is_json_object(text)).select(
        "topic", "partition", "offset", "timestamp",
        utf8_text("key").alias("key"),
        F.col("value").alias("raw_value"),
        reason.alias("reason"),
    )


def last_delivery(deliveries: DataFrame, row: Column) -> DataFrame:
    """``row``, a struct, of the last delivery of each ``post_id`` by broker timestamp,
    then partition, then offset. Rows with a null id all pass through, each as a
    group of its own.

    Duplicates combine before the shuffle, so even a post id holding a large share of
    all rows never funnels its copies into one task. Only ``row`` and the order move,
    so callers name just what they need.
    """
    alone = F.when(F.col("post_id").isNull(), F.monotonically_increasing_id())
    keyed = deliveries.select(
        "post_id", alone.alias("_alone"), F.struct("timestamp", "partition", "offset").alias("_order"), row.alias("_row")
    )
    return keyed.groupBy("post_id", "_alone").agg(F.max_by("_row", "_order").alias("_row")).select("_row.*")
