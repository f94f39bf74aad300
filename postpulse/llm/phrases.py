"""Phrase collocations: words that stand together more often than chance explains.

Every word of the corpus starts a suffix, of which the first words matter. Suffixes
are routed by their leading words, so that those of one phrase meet in one task, or
in neighbours. There a multikey quicksort (Bentley and Sedgewick, 1997) parts pointers
to them three ways at one word after the other: the size of each part of equal words
is the count of a phrase, and parts too small to hold a frequent phrase are abandoned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.config import job_dir
from postpulse.llm.shared import Shared

LEAST = 100
LONGEST = 5
TOP = 2000
#: Text whose suffixes one task sorts at a time.
ROUTE_BYTES = 8 << 20
#: Suffixes that the routes are chosen from: for each route, and in all at most.
ROUTE_SAMPLES, ALL_SAMPLES = 64, 1_000_000
#: Words that a task gathers before it sends them on; 21 bits number them.
BLOCK_WORDS = 500_000

_END = b"\xff"  # ends a piece of text; never part of UTF-8
_LETTERS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else 0xFF if c in b".,;:!?\n\v\f\r" else c for c in range(256)
)
BLOCK_DDL = "route int, lang string, suffixes int, width int, words binary, ids binary"
BLOCK_NAMES = ["route", "lang", "suffixes", "width", "words", "ids"]


def piece_words(text: bytes | None) -> list[bytes]:
    """Lower-case words between spaces and tabs, and ``_END`` where a mark or line end parts them."""
    return text.translate(_LETTERS).replace(_END, b" \xff ").split() if text else []


class SuffixBlock:
    """Suffixes of some texts, counted, sorted and cut into routes.

    ``splitters`` are the least suffixes of all routes but the first: tuples of the
    language and ``longest`` words, filled up with empty ones.
    """

    def __init__(self, splitters: list[tuple[bytes, ...]], longest: int, most: int):
        self.splitters, self.longest, self.most = splitters, longest, most
        self._clear()

    def _clear(self) -> None:
        self.words: defaultdict[bytes, int] = defaultdict()
        self.words.default_factory = self.words.__len__
        self.words[_END]  # its number is 0
        self.langs: dict[str, int] = {}
        self.parts: list[tuple[np.ndarray, int, int]] = []
        self.size = 0

    def add(self, lang: str, text: bytes | None) -> Iterator[dict]:
        """Take in a text; gives the block's rows whenever it is full."""
        words = piece_words(text)
        for at in range(0, len(words), self.most):
            part = words[at:at + self.most + self.longest - 1]  # those at the end only complete suffixes
            ids = np.fromiter(map(self.words.__getitem__, part), np.int32, len(part))
            self.parts.append((ids, min(len(part), self.most), self.langs.setdefault(lang, len(self.langs))))
            self.size += len(part)
            if self.size >= self.most:
                yield from self.flush()

    def flush(self) -> Iterator[dict]:
        """The suffixes so far, one row for each route and language."""
        if self.parts:
            yield from self._rows(*self._sorted())
        self._clear()

    def _sorted(self) -> tuple[list[np.ndarray], np.ndarray, list[str], list[bytes]]:
        """Distinct suffixes in order, as columns of word numbers after the language's, and their counts."""
        langs, names = sorted(self.langs, key=str.encode), sorted(w for w in self.words if w != _END)
        rank = np.zeros(len(self.words), np.int32)
        rank[[self.words[w] for w in names]] = np.arange(1, len(names) + 1)
        lang_rank = np.zeros(len(langs), np.int32)
        lang_rank[[self.langs[x] for x in langs]] = np.arange(len(langs))
        gap = np.zeros(self.longest, np.int32)
        ids = rank[np.concatenate([x for part, _, _ in self.parts for x in (part, gap)])]
        begins = np.cumsum([0, *(len(part) + len(gap) for part, _, _ in self.parts)])
        starts = np.concatenate([np.arange(b, b + n) for b, (_, n, _) in zip(begins, self.parts, strict=False)])
        lang = np.repeat(lang_rank[[x for _, _, x in self.parts]], [n for _, n, _ in self.parts])
        real = ids[starts] > 0
        starts, columns = starts[real], [lang[real], ids[starts[real]]]
        for k in range(1, self.longest):
            columns.append(np.where(columns[-1] > 0, ids[starts + k], 0))
        bits = max(len(names), len(langs)).bit_length()
        keys = []  # as many columns in one number as fit
        for k in range(0, len(columns), 63 // bits):
            keys.append(np.zeros(len(starts), np.int64))
            for column in columns[k:k + 63 // bits]:
                keys[-1] = keys[-1] << bits | column
        order = np.lexsort(keys[::-1])
        keys = [key[order] for key in keys]
        new = np.ones(len(order), bool)
        new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
        first = np.flatnonzero(new)
        return [c[order[first]] for c in columns], np.diff(first, append=len(order)), langs, names

    def _rows(self, columns: list[np.ndarray], counts: np.ndarray, langs: list[str], names: list[bytes]) -> Iterator[dict]:
        codes = [x.encode() for x in langs]
        cuts = [_position(columns, s, codes, names) for s in self.splitters]
        number = np.zeros(len(names) + 1, np.int32)
        for route, (begin, end) in enumerate(zip([0, *cuts], [*cuts, len(counts)], strict=True)):
            changes = np.flatnonzero(np.diff(columns[0][begin:end])) + begin + 1
            for a, b in zip([begin, *changes], [*changes, end], strict=True):
                if a == b:
                    continue
                ids = np.stack([c[a:b] for c in columns[1:]])
                used = np.unique(np.append(ids, 0))
                number[used] = np.arange(len(used))
                width = 2 if len(used) < 1 << 16 else 4
                data = number[ids].astype(f"<u{width}").tobytes() + counts[a:b].astype("<u4").tobytes()
                yield {
                    "route": route, "lang": langs[columns[0][a]], "suffixes": int(b - a), "width": width,
                    "words": b" ".join([names[k - 1] for k in used[1:]]), "ids": pa.compress(data, codec="zstd", asbytes=True),
                }


def _position(columns: list[np.ndarray], splitter: tuple[bytes, ...], langs: list[bytes], names: list[bytes]) -> int:
    """How many of the sorted suffixes lie before ``splitter``."""
    begin, end = 0, len(columns[0])
    for k, (column, word) in enumerate(zip(columns, splitter, strict=True)):
        known = names if k else langs
        at = bisect_left(known, word) if word or not k else -1
        found = at < len(known) and (at < 0 or known[at] == word)
        value = at + bool(k)  # words count from 1, 0 being none
        low = begin + int(np.searchsorted(column[begin:end], value))
        if not found:
            return low
        begin, end = low, begin + int(np.searchsorted(column[begin:end], value, "right"))
    return begin


def frequent_prefixes(columns: list[np.ndarray], counts: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Every sequence of numbers other than 0 that begins suffixes of ``least`` or more in all, and how many.

    A multikey three-way quicksort of pointers to the suffixes, which goes no deeper
    than their length and leaves out parts that can't reach ``least``.
    """
    enough = lambda rows: len(rows) >= least or counts[rows].sum() >= least
    todo = [(np.arange(len(counts), dtype=np.int32), 0, ())]
    while todo:
        rows, depth, prefix = todo.pop()
        keys = columns[depth][rows]
        pivot = np.sort(keys[[0, len(keys) // 2, -1]])[1] if len(keys) else 0
        for part in (rows[keys < pivot], rows[keys > pivot]):
            if enough(part):
                todo.append((part, depth, prefix))
        equal = rows[keys == pivot]
        if pivot and enough(equal):
            longer = (*prefix, int(pivot))
            yield longer, int(counts[equal].sum())
            if depth + 1 < len(columns):
                todo.append((equal, depth + 1, longer))


def _choose_splitters(docs: DataFrame, total: int, longest: int, route_bytes: int) -> list[tuple[bytes, ...]]:
    """Suffixes that part all others into routes of similar size, from a sample. They
    only balance the work; results don't depend on them."""
    routes = min(total // route_bytes + 1, ALL_SAMPLES // 8)
    if routes == 1:
        return []
    wanted = min(ROUTE_SAMPLES * routes, ALL_SAMPLES)
    share = min(1.0, max(wanted * 1000 / total, 0.01))  # of the texts; then of their words

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(4)
        for batch in batches:
            out = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                words = piece_words(text.as_py())
                for at in rng.integers(0, len(words), rng.poisson(6 * len(words) * wanted / (total * share))) if words else ():
                    suffix = words[at:at + longest]
                    suffix = suffix[:suffix.index(_END)] if _END in suffix else suffix
                    if suffix:
                        out.append([lang.encode(), *suffix, *[b""] * (longest - len(suffix))])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.binary()))], ["suffix"])

    rows = docs.sample(share, seed=4).mapInArrow(pick, "suffix array<binary>").toArrow()["suffix"].to_pylist()
    rows = sorted(map(tuple, rows))
    return sorted({rows[len(rows) * k // routes] for k in range(1, routes)}) if rows else []


def count_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST,
    route_bytes: int = ROUTE_BYTES, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more in a
    language: ``lang``, ``phrase``, ``count``. The empty phrase counts all words.

    ``route_bytes`` and ``block_words`` bound the memory of a task; results are the same
    for all values.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    splitters = Shared(docs.sparkSession, _choose_splitters(docs, total, longest, route_bytes), lambda s: s)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = SuffixBlock(splitters.get(), longest, block_words)
        schema = pa.schema(list(zip(BLOCK_NAMES, [pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary()], strict=True)))
        for batch in batches:
            for name, value in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                for row in block.add(name, value.as_py()):
                    yield pa.RecordBatch.from_pylist([row], schema)
        for row in block.flush():
            yield pa.RecordBatch.from_pylist([row], schema)

    def count(blocks: pa.Table) -> pa.Table:
        return _count_route(blocks, splitters.get(), least, longest)

    routed = docs.mapInArrow(route, BLOCK_DDL).groupBy("route").applyInArrow(count, "lang string, phrase binary, count long")
    counts = routed.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("count").alias("count"))
    return counts.filter((F.col("count") >= least) | (F.col("phrase") == ""))


def _count_route(blocks: pa.Table, splitters: list[tuple[bytes, ...]], least: int, longest: int) -> pa.Table:
    """Counts within one route. Phrases that begin one of its two limits can go on in
    the neighbouring routes, so these are given however small their count."""
    route = blocks["route"][0].as_py()
    limits = splitters[max(0, route - 1):route + 1]
    out: list[tuple[str, bytes, int]] = []
    for lang in blocks["lang"].unique().to_pylist():
        words: defaultdict[bytes, int] = defaultdict()
        words.default_factory = words.__len__
        words[b""]  # its number is 0
        parts, counts = [], []
        for row in blocks.filter(pa.compute.equal(blocks["lang"], lang)).to_batches():
            for n, width, names, data in zip(*(row[c] for c in ("suffixes", "width", "words", "ids")), strict=True):
                n, width = n.as_py(), width.as_py()
                data = pa.decompress(data.as_py(), n * (longest * width + 4), codec="zstd", asbytes=True)
                number = np.array([0, *map(words.__getitem__, names.as_py().split(b" "))], np.int32)
                parts.append(number[np.frombuffer(data, f"<u{width}", longest * n).reshape(longest, n)])
                counts.append(np.frombuffer(data, "<u4", n, longest * width * n))
        columns, sizes = list(np.concatenate(parts, axis=1)), np.concatenate(counts).astype(np.int64)
        del parts, counts
        names = list(words)
        out.append((lang, b"", int(sizes.sum())))
        shared = {s[1:k] for s in limits if s[0] == lang.encode() for k in range(2, longest + 2) if s[k - 1]}
        for phrase in shared:
            if all(w in words for w in phrase):
                here = np.logical_and.reduce([c == words[w] for c, w in zip(columns, phrase, strict=False)])
                out.append((lang, b" ".join(phrase), int(sizes[here].sum())))
        for ids, count in frequent_prefixes(columns, sizes, least):
            phrase = tuple(names[k] for k in ids)
            if phrase not in shared:
                out.append((lang, b" ".join(phrase), count))
    kinds = [pa.string(), pa.binary(), pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], ["lang", "phrase", "count"])


def mine_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST, top: int = TOP,
    **bounds: int,
) -> DataFrame:
    """The ``top`` collocations of each language: phrases of 2 to ``longest`` words.

    Words stand between spaces and tabs, A-Z lower-cased; phrases don't reach across
    ``.,;:!?`` or line ends. A phrase that occurs ``least`` times or more is cut in two
    where the score, 1000 * its count * all words / (count of the first part * of the
    rest), rounded down, is lowest, first at the earliest such place. Phrases that only
    occur inside one longer phrase are left out. Null languages count as ``und``; null and
    empty texts have no words. ``bounds`` go to ``count_phrases``.

    Returns ``lang``, ``rank`` (by score, then count, both falling, then phrase),
    ``phrase``, its count ``a``, the parts' ``l`` and ``r``, all words ``n``, and ``score``.
    """
    path = job_dir(docs.sparkSession, "phrase-counts")
    count_phrases(docs, text, lang, least, longest, **bounds).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    words = F.split("phrase", " ")
    phrases = counts.filter("phrase like '% %'").select("lang", "phrase", F.col("count").alias("a"), words.alias("words"), F.size(words).alias("size"))

    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")
    )
    named = lambda key, value: counts.select("lang", F.col("phrase").alias(key), F.col("count").alias(value))
    parts = cuts.join(named("first", "l"), ["lang", "first"]).join(named("rest", "r"), ["lang", "rest"])
    exact = parts.join(named("none", "n").filter("none = ''").drop("none"), "lang").withColumn(
        "score", F.expr("(cast(1000 as decimal(38, 0)) * a * n) div (cast(l as decimal(38, 0)) * r)")
    )
    scored = exact.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.filter("size > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter("longer is null or longer < a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return kept.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
