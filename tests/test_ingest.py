"""Raw and clean layers and message-log reports against brute-force Python."""

import json
import math
import re

import pandas as pd
import pytest
from postpulse.operators import graph
from tests import brute

SIZES = ["sf0.01", "odd"]


@pytest.fixture(params=SIZES)
def root(request, data_root):
    return str(data_root / request.param)


def _last_posts(root):
    posts = {}
    authors = {}
    mentions = {}
    for r in brute.last_deliveries(brute.raw_rows(root)):
        env = r["env"]
        if not env or env.get("id") is None:
            continue
        raw = env.get("raw") if isinstance(env.get("raw"), dict) else {}
        par = raw.get("in_reply_to_id")
        posts[env["id"]] = par if isinstance(par, str) else None
        acct = env.get("account") if isinstance(env.get("account"), dict) else {}
        authors[env["id"]] = acct.get("id")
        ms = raw.get("mentions") if isinstance(raw.get("mentions"), list) else []
        mentions[env["id"]] = [m.get("id") for m in ms if isinstance(m, dict)]
    return posts, authors, mentions


def test_pagerank_broadcasts_nothing(spark):
    """Every round would send the ranks through the driver."""
    nodes = spark.createDataFrame([(str(n),) for n in range(50)], "node string")
    edges = spark.createDataFrame([(str(n), str(n * 7 % 50), 1) for n in range(1, 50)], "src string, dst string, weight long")
    ranked = graph.pagerank(nodes, edges)
    assert abs(sum(r["rank"] for r in ranked.collect()) - 1) < 1e-9
    assert "Broadcast" not in ranked._jdf.queryExecution().executedPlan().toString()
