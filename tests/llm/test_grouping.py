"""Near-duplicates, shards and URL aliases against plain versions."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from postpulse.llm import sharding, simhash, urls


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits=4):
    """The least key connected to each row, by comparing all rows."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= max_bits:
                a, b = label[i], label[j]
                label = [b if x == a else x for x in label]
    least = {x: min(prints[k][0] for k in range(len(prints)) if label[k] == x) for x in set(label)}
    return [least[x] for x in label]


def test_fingerprints(texts):
    assert all(simhash.fingerprint(t.encode() if t is not None else None) == plain_fingerprint(t) for _, t in texts)


@pytest.mark.parametrize("part_rows", [2048, 8])
def test_components_equal_comparing_all_pairs(spark, part_rows, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    monkeypatch.setattr(simhash, "_LEAF_PAIRS", 4)
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    prints = [0, 0, 2**64 - 1, *(int(x) for x in rng.integers(0, 2**63, 60, dtype=np.uint64))]
    for centre in centres:
        value = int(centre)
        for _ in range(25):  # walks away from the centre, some steps too far to link
            for bit in rng.choice(64, rng.integers(0, 7), replace=False):
                value ^= 1 << int(bit)
            prints.append(value)
    rows = list(enumerate(prints, 100))
    signed = [(k, p - 2**64 if p >> 63 else p, "own") for k, p in rows]
    docs = spark.createDataFrame(signed, "doc_id long, fingerprint long, component string")
    found = simhash.add_component(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == list(zip((k for k, _ in rows), components(rows), strict=True))
    assert {r["doc_id"] for r in found if r["representative"]} == {r["component_id"] for r in found}


def test_one_representative_of_each_group(documents, texts):
    found = simhash.add_component(simhash.add_fingerprint(documents)).select("doc_id", "component_id", "representative").collect()
    expected = components([(d, plain_fingerprint(t)) for d, t in texts])
    assert sorted((r[0], r[1]) for r in found) == sorted(zip((d for d, _ in texts), expected, strict=True))
    prints = simhash.add_component(simhash.add_fingerprint(documents)).filter("representative")
    assert prints.count() == prints.select("fingerprint").distinct().count()


def test_no_documents(no_documents):
    assert simhash.add_component(simhash.add_fingerprint(no_documents)).count() == 0
    assert sharding.shard_by_size(no_documents, 4).count() == 0


def test_shards_are_gapless_and_near_equal(spark, documents, texts):
    rng = np.random.default_rng(6)
    rows = [(k, "x" * int(n)) for k, n in enumerate(rng.integers(0, 300, 3000))] + [(k, "hot text " * 9) for k in range(1500)] + [(None, None)] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6).checkpoint()
    out = sharding.shard_by_size(docs, 7).collect()
    size = lambda t: len((t or "").encode()) + 16
    assert sorted(((r["doc_id"], r["text"], r["size"]) for r in out), key=repr) == sorted(((d, t, size(t)) for d, t in rows), key=repr)
    total = np.bincount([r["shard"] for r in out], [r["size"] for r in out], 7)
    assert np.ptp(total) <= 2 * 316 + 0.002 * total.mean()
    for shard in range(7):
        assert sorted(r["slot"] for r in out if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in out)))
    named = docs.limit(50).withColumns({c: F.lit(1) for c in ("key", "start", "lane", "row", "rows", "before", "slot")})
    kept = sharding.shard_by_size(named, 2)
    assert kept.columns == ["doc_id", "text", "key", "start", "lane", "row", "rows", "before", "size", "shard", "slot"]
    assert {r["key"] + r["lane"] + r["row"] for r in kept.collect()} == {3}
    small = sharding.shard_by_size(documents, 3).collect()
    assert sorted((r["doc_id"], r["size"]) for r in small) == sorted((d, size(t)) for d, t in texts)


PAGES = [  # made up for the test
    (1, "http://A.Example.COM/de/1?x#y", None), (2, "https://example.net/en/", ""), (3, "http://example.net/fr", "<link rel=canonical href='https://mirror.test/a'>"),
    (4, "https://mirror.test/a#top", None), (5, "https://other.test/b", '<LINK href="//mirror.test/a" rel="canonical">'), (6, None, None), (7, "no-scheme.net/x", None),
    (8, "http://net", None), (9, "http://c.test/", '<meta http-equiv="refresh" content="0; url=/moved">'), (10, "http://c.test/moved", None),
    (11, "http://d.test/x", '<link rel="canonical" href="http://bad.net/">'), (12, "http://d.test/x?again", '<link rel="canonical" href="http://y.org/fr/1">'),
    (13, "x://y.org/fr/1", None), (14, "http://notexample.com/de/", None),
]


def test_url_verdicts_follow_aliases(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("host", F.lit("own"))
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages).collect()}
    assert found == {
        1: ("a.example.com", "/de/1", "example.com/de/", "block"), 2: ("example.net", "/en/", "example.net/en/", "allow"), 3: ("example.net", "/fr", "net/", "block"),
        4: ("mirror.test", "/a", None, "block"), 5: ("other.test", "/b", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("net", "", None, "allow"), 9: ("c.test", "/", None, "allow"), 10: ("c.test", "/moved", None, "allow"), 11: ("d.test", "/x", None, "block"),
        12: ("d.test", "/x", None, "allow"), 13: ("y.org", "/fr/1", "org/fr/", "allow"), 14: ("notexample.com", "/de/", None, "allow"),
    }
    assert urls.judge_urls(pages.limit(0)).count() == 0


def verdicts(spark, pages):
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, page struct<url:string,html:string>").select("page_id", "page.*")
    return [r["verdict"] for r in urls.judge_urls(rows).orderBy("page_id").collect()]


def test_pages_behind_one_script_have_their_own_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    pages = [  # made up for the test
        ("http://s.test/index.php?id=1", canonical("http://bad.net/")), ("http://s.test/index.php?id=2", canonical("http://y.org/fr/")),
        ("http://s.test/index.php?id=3#?id=1", None), ("http://s.test/index.php", None), ("https://s.test/index.php?id=1#top", None),
        ("http://t.test/", canonical("http://s.test/index.php?id=4&amp;l=de")), ("http://s.test/index.php?id=4&l=de", canonical("http://bad.net/4")),
    ]
    assert verdicts(spark, pages) == ["block", "allow", "allow", "allow", "block", "block", "block"]


def test_targets_start_from_their_page(spark):
    links = {  # made up for the test
        "de/start.html": "/a/de/start.html", "../x": "/x", "../../../x/./y/..": "/x/", "?page=2": "/a/b?page=2", "/c/../d?e=../f#g": "/d?e=../f",
        "./": "/a/", "/login?next=http://foo.net/": "/login?next=http://foo.net/", "c?u=//foo.net": "/a/c?u=//foo.net", "HTTP://H.test:8/%2e": "/%2e",
        "//h.test:8/z": "/z", "&#x2F;m&#47;n?o&#x3d;1&amp;p": "/m/n?o=1&p", "mailto:me@foo.net": None, "#top": None,
    }
    pages = [(f"https://h.test:8/a/b?own={k}", f'<meta http-equiv="refresh" content="0; url={t}">') for k, t in enumerate(links)]
    pages += [("http://h.test:8", "<link rel=canonical href=e>"), ("http://i.test/", '<base href="//h.test:8/f/g"><link rel=canonical href=h>'), ("no/scheme", "<link rel=canonical href=e>")]
    found = urls.declared_links(spark.createDataFrame(pages, "url string, html string")).select("src.*", "dst.*").collect()
    expected = [("h.test:8", "/a/b", f"?own={k}", t) for k, t in enumerate(links.values()) if t] + [("h.test:8", "", "", "/e"), ("i.test", "/", "", "/f/h")]
    assert sorted((*r[:3], r[4] + r[5]) for r in found) == sorted(expected) and {r[3] for r in found} == {"h.test:8"}


def test_relative_aliases_of_blocked_pages_are_blocked(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    pages = [("http://example.com/x", refresh("de/start.html")), ("http://clean.test/", refresh("/login?next=http://foo.net/"))]  # made up for the test
    assert verdicts(spark, pages) == ["block", "allow"]
