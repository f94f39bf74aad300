"""Streaming jobs: equal to batch, restarts add nothing, late rows are kept."""

import datetime as dt
import json
from collections import Counter, defaultdict
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import posts as post_ops
from postpulse.streaming import jobs, runs
from tests import brute
from tests.frames import assert_same

ROOT = "sf0.01"


def test_silver_refine_equals_batch_and_rerun_adds_nothing(spark, data_root, scratch):
    root = str(data_root / ROOT)
    got = runs.silver_refine(spark, root, out=scratch)
    assert_same(got, pd.DataFrame(brute.silver(root), columns=schemas.SILVER_COLUMNS))
    assert runs.silver_refine(spark, root, out=scratch).count() == got.count()


def test_dedupe_stream_properties(spark, data_root, scratch):
    root = str(data_root / ROOT)
    got = runs.dedupe_deliveries_stream(spark, root, out=scratch).toPandas()
    silver_ids = {r["post_id"] for r in brute.silver(root) if r["post_id"] is not None}
    assert silver_ids <= set(got.post_id.dropna())
    for pid, g in got.dropna(subset=["post_id"]).groupby("post_id"):
        times = sorted(g.delivered_at)
        assert all((b - a) > pd.Timedelta(hours=1) for a, b in zip(times, times[1:])), pid
    assert len(got) <= len(brute.silver(root))


def _scored(root):
    return brute.read(root, "enriched_posts")


def test_stream_hourly_equals_batch(spark, data_root, scratch):
    root = str(data_root / ROOT)
    got = runs.stream_hourly_sentiment(spark, root, out=scratch)
    ep = _scored(root)
    ep = ep[ep.created_at.notna()]
    agg = defaultdict(list)
    for r in ep.itertuples(index=False):
        agg[brute.utc(r.created_at).replace(minute=0, second=0, microsecond=0)].append(r.sentiment_score)
    rows = []
    for h, scores in agg.items():
        s = [x for x in scores if not pd.isna(x)]
        rows.append((h, h + dt.timedelta(hours=1), len(scores), len(s), sum(s) / len(s) if s else None))
    assert_same(got, pd.DataFrame(rows, columns=["window_start", "window_end", "posts", "scored", "mean_score"]))
    assert_same(runs.stream_hourly_sentiment(spark, root, out=scratch), got.toPandas())


def test_stream_tag_counts_sliding_equals_batch(spark, data_root, scratch):
    root = str(data_root / ROOT)
    got = runs.stream_tag_counts_sliding(spark, root, out=scratch)
    ep = _scored(root)
    counts = Counter()
    for r in ep[ep.created_at.notna()].itertuples(index=False):
        t = brute.utc(r.created_at)
        base = t.replace(minute=(t.minute // 15) * 15, second=0, microsecond=0)
        for k in range(4):
            start = base - dt.timedelta(minutes=15 * k)
            for tag in set(x for x in r.tags if x is not None):
                counts[(start, tag)] += 1
    want = pd.DataFrame([(s, s + dt.timedelta(hours=1), tag, n) for (s, tag), n in counts.items()],
                        columns=["window_start", "window_end", "tag_name", "posts"])
    assert_same(got, want)


def test_stream_author_latest_equals_current_authors(spark, data_root, scratch):
    root = str(data_root / ROOT)
    got = runs.stream_author_latest(spark, root, out=scratch)
    want = post_ops.current_authors(spark.read.parquet(f"{root}/enriched_posts.parquet"))
    assert_same(got, want.toPandas())


def test_stream_language_alerts_equals_batch(spark, data_root, scratch):
    root = str(data_root / ROOT)
    got = runs.stream_language_alerts(spark, root, out=scratch)
    agg = defaultdict(lambda: [0, 0, 0, 0])
    for r in brute.raw_rows(root):
        h = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        a = agg[h]
        a[0] += 1
        env = r["env"]
        fields = ("id", "created_at", "content", "account", "visibility", "language", "raw")
        if env is None or all(env.get(f) is None for f in fields):
            a[1] += 1
        elif env.get("language") == "en":
            a[3] += 1
        else:
            a[2] += 1
    want = pd.DataFrame([(h, *a) for h, a in agg.items()],
                        columns=["window_start", "deliveries", "unparsed", "not_english", "kept"])
    assert_same(got, want)


def _message(offset, ts, post_id, created, language="en"):
    env = {"id": post_id, "created_at": created, "content": "<p>fine day</p>",
           "account": {"id": "1", "acct": "a", "display_name": "A"}, "visibility": "public",
           "language": language, "raw": {"favourites_count": 1, "tags": [{"name": "t", "url": None}]}}
    return ("posts", 0, offset, ts, (post_id or "").encode(), json.dumps(env).encode())


def test_late_post_after_restart_lands_once_in_its_own_date(spark, scratch):
    # Made-up messages: two on time, then after a restart one created nine days earlier.
    folder = f"{scratch}/log"
    t0 = dt.datetime(2024, 3, 20, 12, 0)
    first = [_message(0, t0, "100", "2024-03-20T11:59:00Z"), _message(1, t0, "101", "2024-03-20T11:59:30Z")]
    spark.createDataFrame(first, schemas.MESSAGE).coalesce(1).write.parquet(f"{folder}/part1")
    out, ck = f"{scratch}/bronze", f"{scratch}/ck"
    q = jobs.start_bronze(
        spark.readStream.schema(schemas.MESSAGE).option("recursiveFileLookup", "true").parquet(folder),
        out, ck, available_now=True)
    q.awaitTermination()
    late = [_message(2, t0 + dt.timedelta(hours=1), "90", "2024-03-11T08:00:00Z")]
    spark.createDataFrame(late, schemas.MESSAGE).coalesce(1).write.parquet(f"{folder}/part2")
    q = jobs.start_bronze(
        spark.readStream.schema(schemas.MESSAGE).option("recursiveFileLookup", "true").parquet(folder),
        out, ck, available_now=True)
    q.awaitTermination()
    raw = spark.read.parquet(out)
    assert raw.count() == 3
    assert [r.event_date.isoformat() for r in raw.filter(F.col("offset") == 2).collect()] == ["2024-03-11"]


def test_stray_file_in_stream_sink_is_not_read(spark, data_root, scratch):
    root = str(data_root / "sf0.001")
    layer = runs.silver_refine(spark, root, out=scratch)
    n = layer.count()
    # A made-up stray file dropped into the sink's folder outside its commit log.
    stray = spark.createDataFrame([("x",)], "post_id string")
    stray.coalesce(1).write.parquet(f"{scratch}/stray-write")
    import glob
    import shutil
    part = glob.glob(f"{scratch}/stray-write/*.parquet")[0]
    shutil.copy(part, f"{scratch}/silver/event_date=2024-03-01/stray.parquet")
    from postpulse.sources.tables import read_layer
    assert read_layer(spark, f"{scratch}/silver", schemas.SILVER).count() == n


def test_continuous_ingest_processes_available_input(spark, data_root, scratch):
    root = str(data_root / "sf0.001")
    from postpulse.streaming.sources import read_message_stream
    messages = read_message_stream(spark, {"folder": root, "table": "post_messages"})
    q = jobs.start_bronze(messages, f"{scratch}/bronze", f"{scratch}/ck")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert spark.read.parquet(f"{scratch}/bronze").count() == spark.read.parquet(f"{root}/post_messages.parquet").count()


def test_dedupe_stream_state_survives_restart(spark, scratch):
    # Made-up deliveries: post 7 at t0, then after a restart its redelivery 30 minutes later and post 8.
    folder, out, ck = f"{scratch}/log", f"{scratch}/deduped", f"{scratch}/ck"
    t0 = dt.datetime(2024, 3, 20, 12, 0)

    def run():
        raw = jobs.bronze.bronze_rows(
            spark.readStream.schema(schemas.MESSAGE).option("recursiveFileLookup", "true").parquet(folder))
        jobs.start_append(jobs.dedupe_stream(raw), out, ck).awaitTermination()

    first = [_message(0, t0, "7", "2024-03-20T11:59:00Z")]
    spark.createDataFrame(first, schemas.MESSAGE).coalesce(1).write.parquet(f"{folder}/part1")
    run()
    later = [_message(1, t0 + dt.timedelta(minutes=30), "7", "2024-03-20T11:59:00Z"),
             _message(2, t0 + dt.timedelta(minutes=31), "8", "2024-03-20T12:30:00Z")]
    spark.createDataFrame(later, schemas.MESSAGE).coalesce(1).write.parquet(f"{folder}/part2")
    run()
    got = sorted((r.post_id, r.delivered_at) for r in spark.read.parquet(out).collect())
    assert got == [("7", t0), ("8", t0 + dt.timedelta(minutes=31))]


def test_dedupe_stream_keeps_new_posts_behind_the_newest(spark, scratch):
    # Made-up deliveries: after a post of noon, a new one three hours older and redeliveries of both.
    folder, out, ck = f"{scratch}/log", f"{scratch}/deduped", f"{scratch}/ck"
    noon, hour = dt.datetime(2024, 3, 20, 12, 0), dt.timedelta(hours=1)
    parts = [
        [(noon, "7")],
        [(noon - 3 * hour, "8"), (noon + hour / 2, "7"), (noon - 2.5 * hour, "8")],
        [(noon - 2.2 * hour, "8"), (noon + 2 * hour, "7"), (noon, None), (noon, None)],
    ]
    for k, part in enumerate(parts):
        rows = [_message(10 * k + n, at, post, "2024-03-20T08:00:00Z") for n, (at, post) in enumerate(part)]
        spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.parquet(f"{folder}/part{k}")
        raw = jobs.bronze.bronze_rows(
            spark.readStream.schema(schemas.MESSAGE).option("recursiveFileLookup", "true").parquet(folder))
        jobs.start_append(jobs.dedupe_stream(raw), out, ck).awaitTermination()
    got = sorted((r.post_id or "", r.delivered_at) for r in spark.read.parquet(out).collect())
    assert got == [("", noon), ("", noon), ("7", noon), ("7", noon + 2 * hour), ("8", noon - 3 * hour)]


def test_a_chain_of_redeliveries_gives_one_row(spark, scratch):
    # Made-up deliveries of one post, each within an hour of the one before, then one far behind.
    noon, folder = dt.datetime(2024, 3, 20, 12, 0), f"{scratch}/log"
    for k, minutes in enumerate([(0, 50), (100, -40), (260,)]):
        rows = [_message(10 * k + n, noon + dt.timedelta(minutes=m), "7", "2024-03-20T08:00:00Z") for n, m in enumerate(minutes)]
        spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.parquet(f"{folder}/part{k}")
        raw = jobs.bronze.bronze_rows(spark.readStream.schema(schemas.MESSAGE).option("recursiveFileLookup", "true").parquet(folder))
        jobs.start_append(jobs.dedupe_stream(raw), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    times = [r["delivered_at"] for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(times) == [noon, noon + dt.timedelta(minutes=260)]


def test_live_table_stays_small_across_restarts(spark, scratch):
    """Every second batch writes the whole table; older copies are written over."""
    rows = [[("steady", 1)] * (day == 1) + [("busy", day)] for day in range(1, 15)]
    live, folders = f"{scratch}/live", []
    for first, last in ((0, 1), (1, 2), (2, 9), (9, 14)):
        for day in range(first, last):
            spark.createDataFrame(rows[day], "name string, n int").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema("name string, n int").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        counts = stream.groupBy("name").agg(F.sum("n").alias("n"))
        jobs.start_update_log(counts, live, f"{scratch}/_checkpoint", ["name"], compact_every=2).awaitTermination()
        found = {r["name"]: r["n"] for r in jobs.latest_by_key(spark, live, ["name"]).collect()}
        assert found == {"steady": 1, "busy": sum(range(1, last + 1))}
        folders.append(len(list(Path(live).glob("copy=*/batch_id=*"))))
    assert max(folders) <= 2 * jobs.LIVE_COPIES


def test_dedupe_stream_shares_state_and_files(spark, scratch):
    # Made-up deliveries: 6,000 posts of one day, all delivered twice within the hour.
    t0 = dt.datetime(2024, 3, 20, 12, 0)
    rows = [_message(n, t0 + dt.timedelta(minutes=n // 6000), str(n % 6000), "2024-03-20T11:59:00Z") for n in range(12_000)]
    spark.createDataFrame(rows, schemas.MESSAGE).write.parquet(f"{scratch}/log")
    raw = jobs.bronze.bronze_rows(spark.readStream.schema(schemas.MESSAGE).parquet(f"{scratch}/log"))
    with_more_tasks = {"spark.sql.shuffle.partitions": "20"}
    before = {k: spark.conf.get(k) for k in with_more_tasks}
    try:
        for k, v in with_more_tasks.items():
            spark.conf.set(k, v)
        query = jobs.start_append(jobs.dedupe_stream(raw), f"{scratch}/out", f"{scratch}/ck")
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    got = [(r["post_id"], r["delivered_at"]) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(got) == sorted((str(n), t0) for n in range(6000))
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= jobs.STATE_GROUPS
    assert len(list(Path(f"{scratch}/out").glob("event_date=*/*.parquet"))) <= jobs.FILES_PER_DATE
