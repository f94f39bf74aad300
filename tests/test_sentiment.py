"""Scoring rules, scorer properties and column functions on rows built here."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postpulse.functions import ids, text, time
from postpulse.operators import sentiment
from tests.frames import assert_same

# A small made-up lexicon in the shape of the sentiment_lexicon table.
LEXICON = [
    ("good", "word", 1.9), ("bad", "word", -2.5), ("great", "word", 3.1), (":)", "emoticon", 2.0),
    ("very", "booster", 0.293), ("slightly", "dampener", -0.293), ("not", "negation", -0.74),
    ("but", "contrast", 1.5),
]


@pytest.fixture()
def lex(spark):
    return spark.createDataFrame(LEXICON, "token string, kind string, valence double")


def score_of(spark, lex, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, clean_content string")
    rows = sentiment.score_sentiment(df, lex).orderBy("id").collect()
    return [r.sentiment_score for r in rows]


def norm(s):
    return round(s / (s * s + 15) ** 0.5, 4)


def test_rules(spark, lex):
    good, very_good, slightly_good, not_good, caps, bang, contrast, emo, blank, none, ws = score_of(spark, lex, [
        "the update is good", "the update is very good", "the update is slightly good",
        "the update is not good", "the update is GOOD", "the update is good!!",
        "the idea is good but the app is bad", "love it :)", "", None, " \n\t ",
    ])
    assert good == norm(1.9)
    assert very_good == norm(1.9 + 0.293)
    assert slightly_good == norm(1.9 - 0.293)
    assert not_good == norm(1.9 * -0.74)
    assert caps == norm(1.9 + 0.733)
    assert bang == norm(1.9 + 2 * 0.292)
    assert contrast == norm(1.9 * 0.5 - 2.5 * 1.5)
    assert emo == norm(2.0)
    assert blank == none == ws == 0.0


def test_scores_bounded_and_equal_texts_equal(spark, data_root):
    root = str(data_root / "odd")
    posts = spark.read.parquet(f"{root}/enriched_posts.parquet")
    scored = sentiment.score_sentiment(posts, spark.read.parquet(f"{root}/sentiment_lexicon.parquet"))
    assert scored.count() == posts.count()
    assert scored.filter((F.col("sentiment_score") < -1) | (F.col("sentiment_score") > 1)
                         | F.col("sentiment_score").isNull()).count() == 0
    per_text = scored.groupBy("clean_content").agg(F.count_distinct("sentiment_score").alias("n"))
    assert per_text.filter("n > 1").count() == 0


def test_token_valence_matches_python(spark, data_root):
    import re
    root = str(data_root / "sf0.01")
    lexicon = pd.read_parquet(f"{root}/sentiment_lexicon.parquet")
    words = {r.token: r.valence for r in lexicon.itertuples() if r.kind == "word"}
    emos = {r.token: r.valence for r in lexicon.itertuples() if r.kind == "emoticon"}
    ep = pd.read_parquet(f"{root}/enriched_posts.parquet")
    rows = []
    for r in ep.itertuples(index=False):
        s, m = 0.0, 0
        for tok in re.split(r"\s+", r.clean_content or ""):
            if not tok:
                continue
            if tok in emos:
                s, m = s + emos[tok], m + 1
                continue
            w = re.sub(r"^[\W_]+|[\W_]+$", "", tok).lower()
            if w in words:
                s, m = s + words[w], m + 1
        score = round(s / (s * s + 15) ** 0.5, 4) if m else 0.0
        rows.append((r.post_id, r.event_date, m, score))
    want = pd.DataFrame(rows, columns=["post_id", "event_date", "matched", "lexicon_score"])
    from postpulse.plans import reports
    assert_same(reports.token_valence_score(spark, root), want)


def test_column_functions(spark):
    rows = [
        ("<p>so good</p><p>Really</p>", "so goodReally", "so good Really"),
        ("a &amp; b", "a &amp; b", "a & b"),
        ("1 < 2 and 3 > 2", "1  2", "1 2"),
        ("x &amp;lt; y &#39;q&#x27;&nbsp;z", "x &amp;lt; y &#39;q&#x27;&nbsp;z", "x &lt; y 'q' z"),
        ("<BR/>line<br />two<li class='x'>three</LI>", "linetwothree", "line two three"),
        (None, "", ""),
    ]
    df = spark.createDataFrame(rows, "c string, strip string, norm string")
    got = df.select(text.strip_markup("c").alias("s"), text.normalize_text("c").alias("n"), "strip", "norm").collect()
    for r in got:
        assert r.s == r.strip and r.n == r.norm


def test_ids_and_times(spark):
    df = spark.createDataFrame([("9", "10"), ("112", "111"), ("5", None)], "a string, b string")
    assert [r[0] for r in df.select(ids.id_greater(F.col("a"), F.col("b"))).collect()] == [False, True, None]
    ts = spark.createDataFrame(
        [("2024-01-01T23:30:00.123-02:00",), ("2024-03-01T00:17:02Z",), ("not-a-date",), ("2024-03-01T00:17:02",),
         ("2024-13-01T00:00:00Z",), (None,)], "s string")
    got = ts.select(time.utc_date(time.parse_created_at("s")).alias("d")).collect()
    assert [None if r.d is None else r.d.isoformat() for r in got] == ["2024-01-02", "2024-03-01", None, None, None, None]


def _flaky_scorer():
    # Made-up scorer for the test: fails on texts that mention "boom".
    def score(t):
        if "boom" in t:
            raise ValueError("cannot score")
        return len(t) / 100.0
    return score


def test_python_scorer_failures_get_the_default(spark):
    df = spark.createDataFrame([(1, "fine text"), (2, "boom"), (3, None), (4, "  "), (5, "ok")],
                               "id int, clean_content string")
    got = {r.id: r.sentiment_score for r in sentiment.enrich_with(df, _flaky_scorer).collect()}
    assert got == {1: 0.09, 2: 0.0, 3: 0.0, 4: 0.0, 5: 0.02}


def test_blank_and_tagged(spark):
    from postpulse.operators import gold
    df = spark.createDataFrame([(None, None), ("", []), (" \n", ["a"]), ("x", [None])],
                               "t string, tags array<string>")
    assert [r[0] for r in df.select(text.is_blank("t")).collect()] == [True, True, True, False]
    assert gold.tagged_posts(df).count() == 2


def test_stamped_scores_compare_with_stored(spark, data_root, lex):
    from postpulse.operators import scorers
    root = str(data_root / "sf0.001")
    posts = spark.read.parquet(f"{root}/enriched_posts.parquet")
    mine = scorers.stamp_scores(sentiment.score_sentiment(posts, lex), "rules-test", "2024-04-01 00:00:00")
    stored = scorers.stamp_scores(posts, "stored", "2024-04-01 00:00:00")
    pairs = scorers.compare_scorer_versions(mine.unionByName(stored)).collect()
    assert len(pairs) == 1 and pairs[0].version_a == "rules-test" and pairs[0].posts > 0
