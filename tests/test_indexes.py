"""Search, tag reach and author versions against plain versions over all posts."""

import datetime as dt
import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postpulse.functions.text import outer_trim_token, whitespace_tokens
from postpulse.operators import merge, search
from postpulse.operators.analytics import kept_rows
from postpulse.plans import indexes, serve


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return str(data_root / request.param)


def test_search_equals_scoring_every_post(spark, root):
    tokens = F.transform(whitespace_tokens("clean_content"), lambda t: F.lower(outer_trim_token(t)))
    posts = kept_rows(spark.read.parquet(f"{root}/enriched_posts.parquet"), "clean_content").select("post_id", "event_date", tokens.alias("w")).collect()
    words = {r["post_id"]: [w for w in r["w"] if w] for r in posts}
    mean = sum(map(len, words.values())) / len(words)
    expected = []
    for query in indexes.QUERIES:
        scores = defaultdict(float)
        for word in set(query.lower().split()):
            holding = {p: w.count(word) for p, w in words.items() if word in w}
            rarity = math.log((len(words) - len(holding) + 0.5) / (len(holding) + 0.5) + 1)
            for p, f in holding.items():
                scores[p] += rarity * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(words[p]) / mean))
        best = sorted(scores, key=lambda p: (round(scores[p], 9), len(p), p), reverse=True)[:20]
        expected += [(query, k, p, pytest.approx(scores[p], abs=1e-9)) for k, p in enumerate(best, 1)]
    found = indexes.search_posts(spark, root).collect()
    assert sorted((r["query"], r["rank"], r["post_id"], r["score"]) for r in found) == sorted(expected, key=lambda r: r[:3])


def test_search_reads_only_the_words_it_needs(spark, scratch):
    posts = [("1", "The Quick fox"), ("2", None), ("3", " "), ("4", "quick, quick!"), ("5", "slow")]
    search.write_index(spark.createDataFrame([(p, dt.date(2024, 3, 1), t) for p, t in posts], "post_id string, event_date date, clean_content string"), scratch)
    ask = lambda *queries: [(r["query"], r["post_id"]) for r in search.search(spark, scratch, list(queries)).orderBy("query", "rank").collect()]
    assert ask("QUICK", "QUICK", "unknown", "", "fox slow") == [("QUICK", "4"), ("QUICK", "1"), ("fox slow", "5"), ("fox slow", "1")]
    assert ask("") == []


def test_tag_reach_is_near_the_exact_numbers(spark, root):
    posts = kept_rows(spark.read.parquet(f"{root}/enriched_posts.parquet"), "tags").select("event_date", "author_id", "tags").collect()
    expected = {}
    for start, end in (tuple(map(dt.date.fromisoformat, r)) for r in indexes.RANGES):
        for r in posts:
            if start <= r["event_date"] < end:
                for tag in set(r["tags"] or ()) - {None}:
                    known = expected.setdefault((start, end, tag), [0, set()])
                    known[0] += 1
                    known[1] |= {r["author_id"]} - {None}
    found = {(r["range_start"], r["range_end"], r["tag_name"]): r for r in indexes.tag_reach_by_range(spark, root).collect()}
    assert found.keys() == expected.keys()
    for key, (posts, authors) in expected.items():
        assert found[key]["posts"] == posts and abs(found[key]["authors_estimate"] - len(authors)) <= 0.1 * len(authors)


def _value(v):
    return None if v is None or isinstance(v, float) and pd.isna(v) else v


@pytest.mark.parametrize("block_seconds", [merge.BLOCK_SECONDS, 1])
def test_posts_have_the_version_that_held_when_posted(spark, root, block_seconds):
    table = spark.read.parquet(f"{root}/enriched_posts.parquet")
    rows = defaultdict(set)
    for r in table.select("author_id", "event_date", "created_at", "post_id", *merge.PROFILE).collect():
        low = lambda v: (v is not None, v if v is not None else 0)
        profile = tuple(_value(r[c]) for c in merge.PROFILE)
        pid = r["post_id"]
        rows[r["author_id"]].add((low(r["event_date"]), low(r["created_at"]), (pid is not None, len(pid or ""), pid or ""), tuple(map(low, profile)), pid, profile))
    at = {}
    for author, known in rows.items():
        version, before = 0, None
        for *_, pid, profile in sorted(known, key=lambda k: k[:4]):
            version += profile != before
            before = profile
            at[author, pid] = (version, *profile)
    kept = kept_rows(table)
    expected = {r["post_id"]: (r["event_date"], r["author_id"], *(at[r["author_id"], r["post_id"]] if r["author_id"] else [None] * 7)) for r in kept.collect()}
    found = merge.posts_with_author_version(table, kept, block_seconds).collect()
    assert len(found) == len(expected) and {r["post_id"]: tuple(r)[1:] for r in found} == expected
    history = merge.author_history(table).select("author_id", "version", *merge.PROFILE)
    named = serve.posts_with_author_version(spark, root).filter("version is not null").select(*history.columns).distinct()
    assert named.exceptAll(history).isEmpty()
