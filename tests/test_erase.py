"""Deletion requests: counts per layer and date, and what is left of the accounts."""

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest

from postpulse import schemas
from postpulse.operators import silver
from postpulse.plans import erase
from tests import brute
from tests.frames import assert_same

NAMES = {"cityalerts", "dailyharbor"}


def test_erase_accounts(spark, data_root, scratch):
    root = str(data_root / "odd")
    scored = brute.read(root, "enriched_posts")
    messages = brute.raw_rows(root)

    def accounts(row):
        env = row["env"] or {}
        found = [env.get("account"), (env.get("raw") or {}).get("account")]
        return [(None if a.get("id") is None else str(a["id"]), (a.get("acct") or "").lower()) for a in found if isinstance(a, dict)]

    ids = {i for r in messages for i, name in accounts(r) if name in NAMES}
    ids |= {i for i, name in zip(scored.author_id, scored.author_acct) if (name or "").lower() in NAMES}
    ids -= {None}
    gone = [any(i in ids or name in NAMES for i, name in accounts(r)) for r in messages]
    english = [(r["env"] or {}).get("language") == "en" for r in messages]
    layers = {
        "raw": [(r["event_date"], g) for r, g in zip(messages, gone)],
        "clean": [(r["event_date"], g) for r, g, e in zip(messages, gone, english) if e],
        "scored": [(d, i in ids or (n or "").lower() in NAMES) for d, i, n in zip(scored.event_date, scored.author_id, scored.author_acct)],
    }
    want = pd.concat(
        pd.DataFrame(rows, columns=["event_date", "gone"]).groupby("event_date").gone.agg(rows_before="count", erased="sum")
        .reset_index().assign(layer=name) for name, rows in layers.items()
    )
    want["rows_after"] = want.rows_before - want.erased
    assert want.erased.sum() > 0
    got = erase.erase_accounts(spark, root, out=scratch)
    assert_same(got, want[["layer", "event_date", "rows_before", "erased", "rows_after"]])

    files = lambda: {(str(p), p.stat().st_mtime_ns) for p in Path(scratch).rglob("*.parquet")}
    before = files()
    again = erase.erase_from_layers(spark, scratch, tuple(NAMES)).toPandas()
    assert again.erased.sum() == 0 and again.rows_before.sum() == want.rows_after.sum() and files() == before
    assert not {r.author_id for r in spark.read.parquet(f"{scratch}/gold/dim_authors").collect()} & ids


@pytest.mark.parametrize("write", ["scored", "gold", "clean"])
def test_an_interrupted_run_can_be_repeated(spark, scratch, monkeypatch, write):
    """The run stops after ``write``; the second one finds the accounts by their stored ids."""
    day, account = dt.date(2024, 3, 1), lambda i, name: {"id": i, "acct": name}
    raw = [({"id": str(k), "language": "en", "content": "x", "account": a}, day) for k, a in enumerate([account("1", "other"), account("2", "Gone"), account("2", None)])]
    spark.createDataFrame([{"value": v, "event_date": d} for v, d in raw], schemas.BRONZE).write.partitionBy("event_date").parquet(f"{scratch}/raw")
    rows = spark.read.schema(schemas.BRONZE).parquet(f"{scratch}/raw")
    silver.silver_rows(rows).write.partitionBy("event_date").parquet(f"{scratch}/clean")
    # Account 3 has the name in a scored row only, and the name's own row is in another table than the id's.
    scored = [("0", "1", "other"), ("1", "2", "gone"), ("5", "3", "gone"), ("6", "3", "renamed")]
    spark.createDataFrame(
        [{"post_id": p, "author_id": i, "author_acct": a, "tags": ["t"], "event_date": day} for p, i, a in scored], schemas.ENRICHED
    ).write.partitionBy("event_date").parquet(f"{scratch}/scored")
    build = erase.build_gold
    build(spark, spark.read.schema(schemas.ENRICHED).parquet(f"{scratch}/scored"), f"{scratch}/gold")

    class Stopped(Exception):
        pass

    def stop_after(step, name):
        def run(*args):
            step(*args)
            if any(str(a).endswith(f"/{write}") for a in args) or name == write:
                raise Stopped
        return run

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(erase, "replace_dates", stop_after(erase.replace_dates, None))
        patched.setattr(erase, "build_gold", stop_after(build, "gold"))
        erase.erase_from_layers(spark, scratch, ("gone",))
    erase.erase_from_layers(spark, scratch, ("gone",))
    column = {"raw": "value.account.id", "clean": "author_id", "scored": "author_id", "gold/dim_authors": "author_id", "gold/fact_posts": "author_id"}
    for table, author in column.items():
        assert {r[0] for r in spark.read.parquet(f"{scratch}/{table}").select(author).collect()} == {"1"}, table
    assert {r["post_id"] for r in spark.read.parquet(f"{scratch}/gold/fact_post_tags").collect()} == {"0"}
    assert spark.read.parquet(f"{scratch}/erasing").count() == 0
