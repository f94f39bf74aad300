"""Text search over posts: a stored inverted index, ranked by BM25.

The index holds one posting for each word of each post, in folders by a hash of the
word, so a query reads the folders of its words only and never a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.ids import id_order
from postpulse.functions.text import outer_trim_token, whitespace_tokens

WORD_FOLDERS = 64
#: How soon further occurrences of a word stop to matter, and how much the length of a post does.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def search_words(text: Column | str) -> Column:
    """Lower-cased tokens without outer marks, repeats included; null text has none."""
    words = F.transform(whitespace_tokens(text), lambda t: F.lower(outer_trim_token(t)))
    return F.coalesce(F.filter(words, lambda w: w != ""), F.array().cast("array<string>"))


def _folder(word: Column | str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_FOLDERS)).cast("int")


def write_index(posts: DataFrame, path: str) -> None:
    """Index ``posts``, one row per ``post_id`` with ``event_date`` and ``clean_content``,
    replacing the index at ``path``: ``postings`` and, in one row, ``totals``."""
    worded = posts.select("post_id", "event_date", search_words("clean_content").alias("words"))
    sized = worded.select("post_id", "event_date", F.size("words").alias("length"), "words")
    postings = sized.select("post_id", "event_date", "length", F.explode("words").alias("word")).groupBy(
        "word", "post_id", "event_date", "length"
    ).agg(F.count(F.lit(1)).alias("times"))
    static = {"partitionOverwriteMode": "static"}
    placed = postings.withColumn("folder", _folder("word")).repartition("folder", F.pmod(F.xxhash64("post_id"), F.lit(16)))
    placed.sortWithinPartitions("folder", "word").write.mode("overwrite").options(**static).partitionBy("folder").parquet(f"{path}/postings")
    sized.agg(F.count(F.lit(1)).alias("posts"), F.avg("length").alias("mean_length")).write.mode("overwrite").parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, queries: list[str], k: int = 20) -> DataFrame:
    """The ``k`` posts that match each query best, from the index at ``path``.

    A post matches if it holds a word of the query. Posts whose scores agree to nine
    decimals are listed by falling id. Repeated queries count once; a query without
    known words gives no rows. Returns ``query``, ``rank``, ``post_id``, ``event_date``,
    ``score``.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    pairs = asked.select("query", F.explode(F.array_distinct(search_words("query"))).alias("word")).withColumn("folder", _folder("word"))
    pairs = [tuple(r) for r in pairs.collect()]  # as many as the queries have words
    words, folders = sorted({p[1] for p in pairs}), sorted({p[2] for p in pairs})
    asked = spark.createDataFrame([p[:2] for p in pairs], "query string, word string")
    postings = spark.read.parquet(f"{path}/postings").filter(F.col("folder").isin(folders) & F.col("word").isin(words))
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    totals = spark.read.parquet(f"{path}/totals").first()
    rarity = F.log((totals["posts"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5) + 1)
    weights = asked.join(spread, "word").select("query", "word", rarity.alias("rarity"))
    relative = F.col("length") / F.lit(totals["mean_length"] or 1.0)
    damped = F.col("times") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * relative)
    part = F.col("rarity") * F.col("times") * (SATURATION + 1) / damped
    scored = postings.join(F.broadcast(weights), "word").groupBy("query", "post_id", "event_date").agg(F.sum(part).alias("score"))
    best = Window.partitionBy("query").orderBy(F.round("score", 9).desc(), id_order("post_id").desc())
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query", "rank", "post_id", "event_date", "score"
    )
