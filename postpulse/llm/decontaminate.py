"""Benchmark decontamination: passages of test items found in documents.

A test item is cut into windows of consecutive words. Documents are searched for
all windows at once with the method of Wu and Manber (1994), taking words as the
symbols: a shift table over word pairs tells how far a window can be moved on
without missing an occurrence, so most words of a document are never looked at;
where the shift is zero, a bucket for the last words holds the few windows that
can end there, and comparing all words confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.shared import Shared
from postpulse.llm.words import plain_words

WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20
_SUFFIX_WORDS = 4

RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.int32())),
])
RESULT_DDL = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<int>>"


class WindowTable:
    """Search tables for windows of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.suffix = min(_SUFFIX_WORDS, length)
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = {}  # by the last words, then by the whole window

    def add(self, words: list[bytes], item: str | None) -> None:
        """Add one window of item ``item``; equal windows share an entry."""
        for end in range(self.block, self.length + 1):
            block = tuple(words[end - self.block:end])
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.buckets.setdefault(tuple(words[-self.suffix:]), {}).setdefault(tuple(words), set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start and item ids of each occurrence in ``words``."""
        shift, block, length = self.shift.get, self.block, self.length
        furthest, end, n = length - block + 1, length, len(words)
        while end <= n:
            step = shift(tuple(words[end - block:end]), furthest)
            if step == 0:
                bucket = self.buckets.get(tuple(words[end - self.suffix:end]))
                if bucket and (items := bucket.get(tuple(words[end - length:end]))):
                    yield end - length, items
                step = 1
            end += step


def build_tables(items: list[tuple[str | None, bytes | None]], window: int) -> list[WindowTable]:
    """One table per window length: ``window``, and the length of each shorter item."""
    tables: dict[int, WindowTable] = {}
    for item, text in items:
        words = plain_words(text)
        if not words:
            continue
        length = min(window, len(words))
        table = tables.setdefault(length, WindowTable(length))
        for start in range(len(words) - length + 1):
            table.add(words[start:start + length], item)
    return list(tables.values())


def search(tables: list[WindowTable], text: bytes | None, before: dict | None = None) -> dict:
    """Occurrences of all tables' windows in one text, joined with those in ``before``."""
    words = plain_words(text)
    found: set = set()
    hit: bytearray | None = None
    if before and before["spans"]:
        found.update(before["items"])
        hit = bytearray(len(words))
        for start, end in zip(before["spans"][::2], before["spans"][1::2], strict=True):
            hit[start:end] = b"\1" * (end - start)
    for table in tables:
        for start, items in table.find(words):
            hit = hit or bytearray(len(words))
            hit[start:start + table.length] = b"\1" * table.length
            found |= items
    return {
        "n_words": len(words), "n_hit": hit.count(1) if hit else 0,
        "items": sorted(x for x in found if x is not None), "spans": _runs(hit) if hit else [],
    }


def _runs(hit: bytearray) -> list[int]:
    """Start and end of each run of ones, flattened."""
    out, end = [], 0
    while (start := hit.find(1, end)) >= 0:
        end = hit.find(0, start)
        end = len(hit) if end < 0 else end
        out += [start, end]
    return out


def _scanner(tables: Shared):
    @F.arrow_udf(RESULT_DDL)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        known = tables.get()
        return pa.array([search(known, t.as_py(), b.as_py()) for t, b in zip(texts, before, strict=True)], RESULT)

    return scan


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "contamination",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a struct column ``into`` to ``docs``: ``n_words``; ``n_hit``, the words
    inside any occurrence of a window; ``items``, the distinct ids of items with
    occurring windows, sorted as strings; ``spans``, start and end word of each
    hit passage, flattened.

    An item of fewer than ``window`` words is one window; one without words has
    none. The windows of an item without an id count as hits but name no item.
    A null or empty text has no words. A column that is already called ``into``
    is replaced. The test items are read in blocks of about ``block_bytes`` of
    text, so what a worker holds is bounded however large the benchmark is;
    documents go through one pass per block and are not shuffled.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    out = docs.withColumn(into, F.lit(None).cast(RESULT_DDL))
    for k in range(blocks):
        if k:
            out = out.checkpoint()
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        rows = [(r["id"], bytes(r["text"])) for r in block.filter("text is not null").toLocalIterator()]
        tables = Shared(docs.sparkSession, rows, lambda items: build_tables(items, window))
        out = out.withColumn(into, _scanner(tables)(F.col(text).cast("binary"), F.col(into)))
    return out


def is_contaminated(found: str = "contamination"):
    """Whether at least a twentieth of a document's words, and not none, are hit."""
    hit = F.col(f"{found}.n_hit")
    return (hit > 0) & (20 * hit >= F.col(f"{found}.n_words"))
