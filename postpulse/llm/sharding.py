"""Shards of near-equal size by histogram sort.

Documents are ordered by a key, and the keys that part the shards are found by
counting: the exact bytes below many candidate boundaries are summed over all
partitions, and only the stretches that still hold a wanted boundary are probed
again, more finely, until every boundary is close enough. The rows are then
exchanged once, straight into their shards.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that a shard's format needs for a document besides its text.
ROW_BYTES = 16
TOLERANCE = 0.001
_STEP = 3  # hexadecimal digits: 4,096 probes in a stretch
_KEY_DIGITS = 27
_LANE_DIGITS = 2  # a shard's documents are numbered in 256 groups at once


def document_bytes(text: str = "text") -> Column:
    """Size of a document in its shard: UTF-8 bytes of the text, none if null, and a fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _sort_key(docs: DataFrame, text: str) -> Column:
    """27 hexadecimal digits: a hash of the text, which keeps equal texts together,
    then one of the whole row, by which even copies of one text can be parted. A row has
    the same key whenever it is computed."""
    hashed = [f.name for f in docs.schema.fields if "map<" not in f.dataType.simpleString() and "variant" not in f.dataType.simpleString()]
    row = F.substring(F.lpad(F.hex(F.xxhash64(F.lit(11), *[docs[f"`{c}`"] for c in hashed])), 16, "0"), 5, 12)
    return F.lower(F.concat(F.substring(F.lpad(F.hex(F.xxhash64(docs[f"`{text}`"])), 16, "0"), 1, 15), row))


def _after(probe: str) -> str:
    """The boundary that follows ``probe`` among those of equal length."""
    return "g" if set(probe) == {"f"} else f"{int(probe, 16) + 1:0{len(probe)}x}"


def find_splitters(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """The ``shards`` - 1 keys that part ``keyed`` (``key``, ``size``) into shards
    of equal size, within ``tolerance`` of a shard's share where documents allow."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    wanted = {n: total * n / shards for n in range(1, shards)}
    found: dict[int, str] = {}
    stretches = {"": 0}  # those that hold a wanted boundary, with the bytes below each
    for digits in range(_STEP, _KEY_DIGITS + 1, _STEP):
        inside = keyed.filter(F.substring("key", 1, digits - _STEP).isin(list(stretches))) if digits > _STEP else keyed
        counts = inside.groupBy(F.substring("key", 1, digits).alias("probe")).agg(F.sum("size").alias("size")).collect()
        again = {}
        for stretch, below in stretches.items():
            cells = sorted((r["probe"], r["size"]) for r in counts if r["probe"].startswith(stretch))
            sums = list(accumulate((size for _, size in cells), initial=below))
            for n, goal in list(wanted.items()):
                at = next((k for k in range(len(cells)) if sums[k] <= goal < sums[k + 1]), None)
                if at is None:
                    continue
                low, high = goal - sums[at], sums[at + 1] - goal
                if min(low, high) <= tolerance * total / shards or digits == _KEY_DIGITS:
                    found[n] = cells[at][0] if low <= high else _after(cells[at][0])
                    del wanted[n]
                else:
                    again[cells[at][0]] = sums[at]
        stretches = again
        if not stretches:
            break
    return [found.get(n, "g") for n in range(1, shards)]


def _splitters_by_start(splitters: list[str]) -> list[tuple[str, int, list[str]]]:
    """For each possible start of a key: how many splitters lie below it, and the few within it."""
    inner: dict[str, list[str]] = {}
    for s in splitters:
        inner.setdefault(s[:_STEP] if len(s) > _STEP else "", []).append(s)
    below, table, whole = 0, [], sorted(inner.pop("", []))
    for start in (f"{k:0{_STEP}x}" for k in range(16 ** _STEP)):
        while whole and whole[0] <= start:
            whole.pop(0)
            below += 1
        table.append((start, below, sorted(inner.get(start, []))))
        below += len(inner.get(start, []))
    return table


def shard_by_size(docs: DataFrame, shards: int, text: str = "text", tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``size`` (see ``document_bytes``), ``shard`` from 0 and ``slot``, the
    gapless place of a document in its shard from 0; columns of these names are replaced.

    The sizes of the shards are equal to within ``tolerance`` of their mean or, if
    that is more, a document. Copies of a text stay in one shard unless they are
    too many for that; rows that are equal in all columns always do. A shard may be
    empty if there are too few documents.

    The documents of a shard are numbered in many groups at once, each after those before
    it, so a few large shards need no large tasks.
    """
    keyed = docs.select(_sort_key(docs, text).alias("key"), document_bytes(text).alias("size"))
    splitters = find_splitters(keyed.checkpoint(), shards, tolerance)
    lookup = F.broadcast(docs.sparkSession.createDataFrame(_splitters_by_start(splitters), "start string, below int, inner array<string>"))

    def placed(*columns: Column) -> DataFrame:
        found = docs.select(_sort_key(docs, text).alias("key"), *columns).withColumn("start", F.substring("key", 1, _STEP)).join(lookup, "start")
        shard = F.col("below") + F.size(F.filter("inner", lambda s: s <= F.col("key")))
        return found.withColumns({"shard": shard, "lane": F.substring("key", _KEY_DIGITS - _LANE_DIGITS + 1, _LANE_DIGITS)}).drop("start", "below", "inner")

    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("lane")) - F.col("rows")
    lanes = placed().groupBy("shard", "lane").agg(F.count(F.lit(1)).alias("rows")).select("shard", "lane", before.alias("before"))
    kept = [docs[f"`{c}`"] for c in docs.columns if c not in ("size", "shard", "slot")]
    within = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("key")) - 1
    rows = placed(F.struct(*kept).alias("row"), document_bytes(text).alias("size")).withColumn("within", within)
    return rows.join(lanes, ["shard", "lane"]).select("row.*", "size", "shard", (F.col("before") + F.col("within")).cast("long").alias("slot"))
