"""Statuses published as keyed envelopes parse back to the same fields."""

import json
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postpulse import schemas
from postpulse.operators import bronze, feed, silver

text = st.one_of(st.none(), st.text(alphabet=string.ascii_letters + string.digits + " <>&#;!é🌿\n\"'", max_size=30))
ids = st.one_of(st.none(), st.from_regex(r"[1-9][0-9]{0,18}", fullmatch=True))
counter = st.one_of(st.none(), st.integers(min_value=0, max_value=2**31 - 1))
status = st.fixed_dictionaries({
    "id": ids, "created_at": st.one_of(st.none(), st.just("2024-03-05T10:00:00.123Z"), st.just("nope")),
    "content": text, "visibility": st.sampled_from(["public", "unlisted", None]),
    "language": st.sampled_from(["en", "de", "EN", None, ""]),
    "account": st.one_of(st.none(), st.fixed_dictionaries({
        "id": ids, "acct": text, "display_name": text, "followers_count": counter, "bot": st.one_of(st.none(), st.booleans()),
    })),
    "reblogs_count": counter, "favourites_count": counter,
    "tags": st.lists(st.fixed_dictionaries({"name": text, "url": st.none()}), max_size=3),
})


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(status, min_size=1, max_size=8))
def test_envelope_round_trip(spark, statuses):
    rows = [(i, "made-up.example", i, json.dumps(s)) for i, s in enumerate(statuses)]
    df = spark.createDataFrame(rows, "page_id long, instance string, position int, status string")
    messages = feed.status_envelopes(df).selectExpr(
        "'posts' as topic", "0 as partition", "cast(position as long) as offset",
        "timestamp'2024-03-05 12:00:00' as timestamp", "cast(key as binary) as key", "cast(value as binary) as value",
    )
    raw = bronze.bronze_rows(messages)
    got = {r.offset: r for r in silver.flatten_posts(raw, extra=["offset"]).collect()}
    keys = {r.offset: r.key for r in raw.select("offset", "key").collect()}
    for i, s in enumerate(statuses):
        r = got[i]
        acct = s["account"] or {}
        assert keys[i] == (s["id"] or "")
        assert (r.post_id, r.language, r.visibility) == (s["id"], s["language"], s["visibility"])
        assert (r.author_id, r.author_acct, r.author_name) == (acct.get("id"), acct.get("acct"), acct.get("display_name"))
        assert r.author_followers_count == acct.get("followers_count")
        assert r.is_bot == bool(acct.get("bot"))
        assert (r.reblogs_count, r.favourites_count) == (s["reblogs_count"] or 0, s["favourites_count"] or 0)
        assert list(r.tags) == [t["name"] for t in s["tags"]]
    assert set(schemas.SILVER_COLUMNS) <= set(silver.flatten_posts(raw).columns)
