"""Jobs that keep stored tables current: incremental loads and a change of scorer."""

import datetime as dt
from collections import Counter

import pytest

from postpulse.operators import sentiment, silver
from postpulse.operators.analytics import kept_rows
from postpulse.plans import scores
from postpulse.schemas import ENRICHED_COLUMNS
from postpulse.sources.tables import read_table

SINCE = dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc)


def rows_of(df):
    return Counter(map(repr, df.collect()))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_switch_of_scorer(spark, data_root, scratch, size):
    root = str(data_root / size)
    kept = kept_rows(read_table(spark, root, "enriched_posts"), "clean_content")
    new = {r["post_id"]: r["lexicon_score"] for r in sentiment.token_valence_scores(kept, read_table(spark, root, "sentiment_lexicon")).collect()}
    days = {}
    for r in scores.serve_post_scores(spark, root).collect():
        days.setdefault(r["event_date"], []).append((r["score"], r["label"], new[r["post_id"]]))
    label = lambda s: "positive" if s >= 0.05 else "negative" if s <= -0.05 else "neutral"
    for _ in range(2):  # a second run changes nothing
        found = scores.switch_scorer_version(spark, root, out=scratch).collect()
        assert len(found) == len(days)
        for r in found:
            rows = days[r["event_date"]]
            old = [s for s, _, _ in rows if s is not None]
            assert (r["posts"], r["old_scored"], r["label_changes"]) == (len(rows), len(old), sum(was != label(s) for _, was, s in rows))
            assert r["old_mean"] == (pytest.approx(sum(old) / len(old)) if old else None)
            assert r["new_mean"] == pytest.approx(sum(s for _, _, s in rows) / len(rows))
        assert spark.read.parquet(f"{scratch}/scores").count() == len(new)
        assert scores.preferred_versions(spark, scratch) == ("words-1.0", *scores.VERSIONS)
        assert spark.read.parquet(f"{scratch}/preferred").count() == 1
