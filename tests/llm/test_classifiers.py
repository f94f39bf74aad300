"""Language and quality models: exact statistics, and accuracy on held-out documents."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.llm import languages, quality


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return lambda name: spark.read.parquet(str(data_root / "sf0.01" / f"{name}.parquet"))


def test_language_of_held_out_documents(tables, documents):
    docs = tables("documents")
    model = languages.train(docs.filter("doc_id % 3 != 1"))
    found = languages.identify_language(docs.filter("doc_id % 3 = 1"), model).select("lang", "text", "language.*", F.col("language.lang").alias("found"))
    rows = found.select(docs["lang"], "found", "score").collect()
    assert sum(r["lang"] == r["found"] for r in rows) >= 0.97 * len(rows)
    odd = languages.identify_language(documents, model, into="value").select("text", "value.*").collect()
    for r in odd:
        assert (r["lang"] == "und") == (not any(map(str.isalpha, r["text"] or ""))) and 0 <= r["score"] <= 1


def test_rare_languages_are_learned(spark):
    """One text in 400 is in the second language (made up for the test)."""
    rows = [("aa", f"mana tolo kiri number {k}") for k in range(8000)] + [("bb", f"xyzz wqrst ptkx number {k}") for k in range(20)]
    model = languages.train(spark.createDataFrame(rows, "lang string, text string"), rows=100)
    assert model.predict(b"wqrst xyzz")["lang"] == "bb" and model.predict(b"kiri mana")["lang"] == "aa"


def test_nothing_to_learn_a_language_from(no_documents, documents):
    model = languages.train(no_documents)
    assert languages.identify_language(documents, model).filter("language.lang != 'und'").count() == 0


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_text_statistics(documents, texts, tables):
    model = quality.train(tables("documents"), tables("labels"))
    rows = quality.judge_quality(documents, model, into="value").select("doc_id", "value.*").collect()
    assert sorted((r[:7] for r in rows)) == sorted((d, *plain_counts(t)) for d, t in texts)
    assert all(not r["kept"] for r in rows if r["base_failed"]) and all(0 <= r["score"] <= 1 for r in rows)


def test_quality_of_held_out_documents(tables):
    docs, labels = tables("documents"), tables("labels").filter("quality is not null")
    model = quality.train(docs, labels.filter("doc_id % 3 != 0"))
    rows = quality.judge_quality(docs, model).join(labels.filter("doc_id % 3 = 0"), "doc_id").filter("NOT quality_check.base_failed").select("quality", "quality_check.kept").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    bad = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.95 * len(good) and sum(bad) <= 0.35 * len(bad)


def test_nothing_to_learn_quality_from(spark, documents, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train(no_documents, labels)
    rows = quality.judge_quality(documents, model).select("quality_check.*").collect()
    assert all(r["kept"] != r["base_failed"] for r in rows)
