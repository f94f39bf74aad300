"""Collocations against counting every phrase of every text."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.llm import phrases

UPPER = {c: c + 32 for c in range(65, 91)}


def plain(rows, least, longest=5, top=2000):
    """The same rows from plain counters."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    found = {p: c for p, c in counts.items() if c >= least and len(p) > 2}
    inner = {(p[0], *p[a:b]) for p, c in found.items() for a in range(1, len(p)) for b in range(a + 2, len(p) + 1)
             if b - a < len(p) - 1 and counts[p[0], *p[a:b]] == c}
    out = []
    for lang in total:
        scored = []
        for p, a in found.items():
            if p[0] != lang or p in inner:
                continue
            score, _, left, right = min(
                (1000 * a * total[lang] // (counts[p[:k]] * counts[lang, *p[k:]]), k, counts[p[:k]], counts[lang, *p[k:]]) for k in range(2, len(p))
            )
            scored.append((-score, -a, " ".join(p[1:]).encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows(texts):
    pick = random.Random(3)
    made = [" ".join(pick.choice(["a", "B", "cé", "d.", "e,f", "g\x00", "h\x01", "日本", "of the", "New York City"]) for _ in range(60)) for _ in range(150)]
    hot = ["a passage that very many texts repeat word for word, and nothing else"] * 400
    return [(pick.choice(["en", "de", None, "en"]), t) for t in [*made, *hot, *(t for _, t in texts)]]


@pytest.mark.parametrize("bounds", [{}, {"route_bytes": 20_000, "block_words": 700}])
def test_equals_plain_counts(spark, rows, bounds):
    table = spark.createDataFrame(rows, "lang string, text string").withColumns({"phrase": F.lit("own"), "a": F.lit(1)}).repartition(3)
    assert sorted(map(tuple, phrases.mine_phrases(table, least=20, **bounds).collect())) == plain(rows, 20)
    assert sorted(map(tuple, phrases.mine_phrases(table, least=20, top=3).collect())) == plain(rows, 20, top=3)


def test_no_texts_or_no_words(spark, no_documents):
    assert phrases.mine_phrases(no_documents).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([("en", None), (None, " ., \n")], "lang string, text string"), least=1).count() == 0
