"""Results stay whole: tables in folders, long chains and loops, late rows, odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from postpulse.functions.text import normalize_text
from postpulse.operators import bronze, graph, merge, threads
from postpulse.streaming import runs


@pytest.mark.parametrize("job", ["bronze_ingest", "stream_hourly_sentiment", "stream_language_alerts"])
def test_streams_read_tables_of_part_files(spark, sf0001, scratch, job):
    for name in ("post_messages", "enriched_posts"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    one, parts = getattr(runs, job)(spark, sf0001), getattr(runs, job)(spark, scratch)
    assert one.count() == parts.count() > 0
    assert one.select(F.sum(F.xxhash64(*one.columns).cast("decimal(38,0)"))).first() == parts.select(
        F.sum(F.xxhash64(*one.columns).cast("decimal(38,0)"))
    ).first()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(f"{k:03}", f"{k + 1:03}") for k in range(299)] + [("x", "y")], "src string, dst string")
    found = {r["component"]: r["count"] for r in graph.connected_components(edges).groupBy("component").count().collect()}
    assert found == {"000": 300, "x": 2}


def test_a_long_chain_that_ends_in_a_loop(spark):
    links = {k: k - 1 for k in range(101, 400)} | {100: 104, 50: 50, 51: 50, 9: 10, 10: 9, 11: 9, 1: None, 2: 1, 3: 999}
    posts = spark.createDataFrame([(str(k), None if v is None else str(v)) for k, v in links.items()], "post_id string, parent_id string")
    found = {int(r["post_id"]): (int(r["root_id"]), r["depth"], r["orphan"]) for r in threads.thread_roots(posts).collect()}
    assert found == {k: (100, k - 100, True) for k in range(100, 400)} | {
        50: (50, 0, True), 51: (50, 1, True), 9: (9, 0, True), 10: (9, 1, True), 11: (9, 1, True), 1: (1, 0, False), 2: (1, 1, False), 3: (3, 0, True),
    }


def test_author_history_in_any_order(spark, sf0001, scratch):
    posts = spark.read.parquet(f"{sf0001}/enriched_posts.parquet")
    days = [r[0] for r in posts.select("event_date").distinct().orderBy(F.desc("event_date")).collect()]
    for part in (days[::3], days[1::3], days[2::3], days[:2]):
        merge.merge_author_history(spark, posts.filter(F.col("event_date").isin(part)), scratch)
    merged, whole = merge.read_history(spark, scratch), merge.author_history(posts).select(*merge.HISTORY_COLUMNS)
    assert merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty()


def test_numeric_references(spark):
    text = "&#9999999; &#x110000; &#00000038;amp; &#xD800; &#0; &#x0000000041; &#99999999999999999999;"
    assert spark.range(1).select(normalize_text(F.lit(text))).first()[0] == "� � &amp; � � A �"


def test_only_a_whole_json_value_counts(spark):
    good, bad = ['{"id":"1"}', ' {"id":"1"} '], ['{"id":"1"} junk', '{"id":"1"}] junk', '{"id":"1"}]} junk', '{"id":"1"},2] junk', '{"id":"1"},{"id":"2"}',
                                               '{"id":"1"},"x":1', '{"id":"1"', "[1]", "5", "null", "", None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string").select(
        "v", bronze.is_json_object(F.col("v")).alias("good"), bronze.parse_envelope("v")["id"].alias("id")
    ).collect()
    assert [r["v"] for r in rows if r["good"]] == good and [r["id"] for r in rows] == ["1", "1", *[None] * len(bad)]
