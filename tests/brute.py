"""Brute-force Python statements of what the message-log and page jobs return,
written straight from their definitions, row by row, for comparison."""

from __future__ import annotations

import datetime as dt
import html
import json
import re

import pandas as pd

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
INT32 = (-(2**31), 2**31 - 1)


def read(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def utc(ts) -> dt.datetime:
    t = pd.Timestamp(ts)
    if t.tzinfo is not None:
        t = t.tz_convert("UTC").tz_localize(None)
    return t.to_pydatetime()


def parse_created(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def envelope(value: bytes | None):
    """The parsed envelope dict, or None when the value is not a JSON object."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def raw_rows(root: str) -> list[dict]:
    out = []
    for r in read(root, "post_messages").itertuples(index=False):
        env = envelope(r.value)
        created = env.get("created_at") if env else None
        broker = utc(r.timestamp)
        ev = parse_created(created) or broker
        out.append({
            "topic": r.topic, "partition": r.partition, "offset": r.offset, "timestamp": broker,
            "key": None if r.key is None else r.key.decode("utf-8", errors="replace"),
            "env": env, "event_timestamp": ev, "event_date": ev.date(), "value_bytes": r.value,
        })
    return out


def _text(env, k):
    v = env.get(k) if env else None
    return v if isinstance(v, str) else (None if v is None else json.dumps(v))


def _int32(v, default):
    if isinstance(v, bool) or not isinstance(v, int) or not (INT32[0] <= v <= INT32[1]):
        return default
    return v


def silver_row(row: dict) -> dict:
    env = row["env"]
    acct = env.get("account") if isinstance(env.get("account"), dict) else {}
    raw = env.get("raw")
    raw = raw if isinstance(raw, dict) else {}
    account = raw.get("account") if isinstance(raw.get("account"), dict) else {}
    app = raw.get("application") if isinstance(raw.get("application"), dict) else {}
    tags = raw.get("tags")
    names = [t.get("name") if isinstance(t, dict) else None for t in tags] if isinstance(tags, list) else []
    bot = account.get("bot")
    return {
        "post_id": _text(env, "id"),
        "created_at": parse_created(env.get("created_at")),
        "clean_content": re.sub(r"<[^>]+>", "", env.get("content") or ""),
        "language": env.get("language"), "visibility": _text(env, "visibility"),
        "author_id": _text(acct, "id"), "author_acct": _text(acct, "acct"), "author_name": _text(acct, "display_name"),
        "reblogs_count": _int32(raw.get("reblogs_count"), 0), "favourites_count": _int32(raw.get("favourites_count"), 0),
        "replies_count": _int32(raw.get("replies_count"), 0), "quotes_count": _int32(raw.get("quotes_count"), 0),
        "application_name": _text(app, "name"),
        "author_followers_count": _int32(account.get("followers_count"), None),
        "author_following_count": _int32(account.get("following_count"), None),
        "author_statuses_count": _int32(account.get("statuses_count"), None),
        "is_bot": bot if isinstance(bot, bool) else False,
        "tags": tuple(names), "event_date": row["event_date"],
    }


def silver(root: str) -> list[dict]:
    return [silver_row(r) for r in raw_rows(root) if r["env"] and r["env"].get("language") == "en"]


def last_deliveries(rows: list[dict]) -> list[dict]:
    best, nulls = {}, []
    for r in rows:
        pid = r["env"].get("id") if r["env"] else None
        if pid is None:
            nulls.append(r)
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if pid not in best or best[pid][0] < k:
            best[pid] = (k, r)
    return [v[1] for v in best.values()] + nulls


def dedupe(root: str) -> list[dict]:
    return [silver_row(r) for r in last_deliveries(raw_rows(root)) if r["env"] and r["env"].get("language") == "en"]


BLOCK = re.compile(r"(?i)</?(?:p|br|div|li|blockquote)(?=[\s/>])[^>]*>")
ENT = re.compile(r"&(amp|lt|gt|quot|apos|nbsp|#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6});")
NAMED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": " "}


def normalize(content) -> str:
    t = content or ""
    t = BLOCK.sub(" ", t)
    t = re.sub(r"<[^>]+>", "", t)

    def dec(m):
        n = m.group(1)
        if n.startswith("#"):
            cp = int(n[2:], 16) if n[1] in "xX" else int(n[1:])
            try:
                return chr(cp)
            except (ValueError, OverflowError):
                return "�"
        return NAMED[n]

    t = ENT.sub(dec, t)
    return re.sub(r"\s+", " ", t).strip()


def statuses(root: str) -> list[dict]:
    out = []
    for p in read(root, "status_pages").itertuples(index=False):
        try:
            body = json.loads(p.body) if p.body is not None else None
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for i, s in enumerate(body):
            sid = s.get("id") if isinstance(s, dict) else None
            ca = s.get("created_at") if isinstance(s, dict) else None
            out.append({
                "page_id": p.page_id, "instance": p.instance, "fetched_at": utc(p.fetched_at), "position": i,
                "status_id": sid if isinstance(sid, str) else None,
                "created_at": ca if isinstance(ca, str) or ca is None else json.dumps(ca),
                "status": s,
            })
    return out


def id_key(s):
    return (len(s), s)


def thread_roots(posts: dict[str, str | None]) -> dict[str, tuple]:
    """post_id -> (root_id, depth, orphan) by walking parent links."""
    out = {}
    for pid in posts:
        path = [pid]
        cur = pid
        while True:
            par = posts.get(cur)
            if par is None or par not in posts:
                root, depth = cur, len(path) - 1
                break
            if par in path:
                loop = path[path.index(par):]
                root = min(loop, key=id_key)
                depth = path.index(root)
                break
            path.append(par)
            cur = par
        out[pid] = (root, depth, posts.get(root) is not None)
    return out


def pagerank(nodes: list[str], edges: dict[tuple, int], d: float = 0.85, tol: float = 1e-15) -> dict[str, float]:
    n = len(nodes)
    out_w = {v: 0 for v in nodes}
    for (u, _), w in edges.items():
        out_w[u] += w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(10_000):
        dangling = sum(rank[v] for v in nodes if out_w[v] == 0)
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for (u, v), w in edges.items():
            nxt[v] += d * rank[u] * w / out_w[u]
        delta = sum(abs(nxt[v] - rank[v]) for v in nodes)
        rank = nxt
        if delta < tol:
            break
    return rank


def unescape(s: str) -> str:
    return html.unescape(s)
