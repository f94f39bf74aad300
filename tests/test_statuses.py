"""What raw statuses tell: their fields, and posts that nobody answers."""

import datetime as dt
import json

from postpulse.operators import fields
from postpulse.sources.tables import read_table
from postpulse.streaming import runs


def plain_fields(value, path=None):
    """Path and type of every value inside ``value``, by recursion."""
    name = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
    inner = value.items() if isinstance(value, dict) else [("", v) for v in value] if isinstance(value, list) else []
    for key, v in inner:
        at = f"{path}[]" if isinstance(value, list) else key if path is None else f"{path}.{key}"
        yield at, name[type(v)]
        yield from plain_fields(v, at)


def test_field_types_of_odd_texts():
    assert fields.field_types('{"a": [1, "x", [null]], "b": {"": {"C.d": 1.5e9, "c": true}}, "e": {}}') == {
        ("a", "array"), ("a[]", "number"), ("a[]", "string"), ("a[]", "array"), ("a[][]", "null"), ("b", "object"),
        ("b.", "object"), ("b..C.d", "number"), ("b..c", "boolean"), ("e", "object"),
    }
    assert fields.field_types('{"": {"x": 1}, "n": ' + "9" * 9000 + "}") == {("", "object"), (".x", "number"), ("n", "number")}
    assert fields.field_types('{"a": {"x": 1}, "a": "y"}') == {("a", "object"), ("a.x", "number"), ("a", "string")}
    assert fields.field_types('{"\\ud800": 1}') == {("?", "number")}
    assert fields.field_types("{}") == set()
    assert all(fields.field_types(t) is None for t in (None, "", "[1]", "3", '"x"', "{", "{} x", "[" * 100_000))


def plain_unanswered(raw, matches, owners, wait):
    """From lists of (post, account, language, parent, time) and the terms of each English text."""
    newest, found = max(r[4] for r in raw), set()
    posts, replies = {}, {}
    for r, terms in zip(raw, matches, strict=True):
        post = posts.setdefault(r[0], {"at": [], "by": set(), "terms": set()})
        post["at"].append(r[4])
        post["by"].add(r[1])
        post["terms"] |= terms
        replies.setdefault(r[3], []).append((r[1], r[4]))
    for post, p in posts.items():
        due = min(p["at"]) + wait
        answered = any(at <= due and (who is None or who not in p["by"]) for who, at in replies.get(post, []))
        if post is not None and due < newest and not answered:
            found |= {(t, post, min(p["at"]), due, tuple(owners[t])) for t in p["terms"]}
    return found


def test_unanswered_posts_after_a_restart(spark, data_root, scratch):
    wait = dt.timedelta(hours=6)
    # Made up for the test: posts, replies before and after their post, by others and by the author.
    start = dt.datetime(2024, 3, 1)
    made = [
        ("1", "a", "en", None, 0, "about Trains, mostly"), ("2", "b", "en", "1", 5, "a reply"), ("3", "a", "en", None, 1, "#trains"),
        ("4", "a", "en", "3", 2, "own reply"), ("5", "c", "en", None, 3, "trains bus"), ("6", "d", "de", "5", 10, "zu spät"),
        ("7", "e", "en", None, 9, "bus"), ("8", "f", "fr", "7", 8.5, "before a redelivery, too late"), ("7", "g", "en", None, 2, "redelivered bus"),
        ("9", "a", "en", None, 18, "bus, not due yet"), (None, "a", "en", None, 1, "bus"), ("10", None, "en", None, 1, "bus"),
        ("11", None, "en", "10", 2, "by nobody known"), ("12", "a", "de", None, 1, "bus"), ("13", "z", "de", None, 20, "clock"),
        ("14", "g", "en", "7", 3, "by one who delivered it"), ("15", "h", "en", "5", 9, "just in time"),
    ]
    values = [
        json.dumps({"id": p, "language": lang, "content": text, "account": {"id": who}, "raw": {"in_reply_to_id": parent}}) for p, who, lang, parent, _, text in made
    ]
    schema = read_table(spark, str(data_root / "odd"), "post_messages").schema
    cells = {"topic": "posts", "partition": 0, "key": None}
    rows = [
        tuple({**cells, "offset": k, "timestamp": start + dt.timedelta(hours=made[k][4]), "value": values[k].encode()}.get(c) for c in schema.names)
        for k in range(len(made))
    ]
    words = [{w.strip("#,").lower() for w in r[5].split()} if r[2] == "en" else set() for r in made]
    terms = [(" Trains", "ops"), ("trains", "pr"), ("bus", None)]
    spark.createDataFrame([(t, o) for t, o in terms], "term string, owner string").write.parquet(f"{scratch}/tables/watch_terms.parquet")
    owners = {"trains": ["ops", "pr"], "bus": []}
    raw = [(*r[:4], start + dt.timedelta(hours=r[4])) for r in made]
    for begin, end in ((0, 9), (9, len(made)), (len(made), len(made))):  # two batches, then nothing new
        if begin < end:
            spark.createDataFrame(rows[begin:end], schema).write.mode("append").parquet(f"{scratch}/tables/post_messages.parquet")
        got = runs.stream_unanswered_posts(spark, f"{scratch}/tables", out=f"{scratch}/out").collect()
        want = plain_unanswered(raw[:end], [w & owners.keys() for w in words[:end]], owners, wait)
        assert {(*r[:4], tuple(r[4])) for r in got} == want and len(got) == len(want)
    assert {(r[0], r[1]) for r in got} == {("trains", "3"), ("bus", "7")}
