"""Near-duplicates by SimHash fingerprints and a binary trie self-join.

A fingerprint has a bit set where over half the hashes of a text's shingles have
it, so similar texts differ in few bits. All pairs within a number of bits are
found by walking the trie of fingerprints against itself: node pairs are followed
together, the bits in which their paths differ are added up, and a pair is dropped
as soon as there are too many.

To spread the work, the bits are cut into blocks, more than the bits that may
differ, so that two linked fingerprints agree on some of the blocks. Each choice
of agreeing blocks makes groups of fingerprints, and each group is a subtree of
its own. Large groups are split into parts of which every two meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.config import job_dir
from postpulse.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PART_ROWS = 2048
_BUFFER_ROWS = 100_000
_FRONTIER = 1 << 20
_LEAF_PAIRS = 64


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit integer.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text of
    fewer words than a shingle is one shingle; one without words gives 0."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(min(shingle, len(words)))), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), "<u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[k:k + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS, into: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each whole text as a signed long (the same 64 bits).
    A null text counts as empty. A column already called ``into`` is replaced."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(x.as_py(), shingle) for x in texts], np.uint64)
        return pa.array(prints.view(np.int64))

    return docs.withColumn(into, hashed(F.col(text).cast("binary")))


def trie_pairs(values: np.ndarray, pairs: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all values within ``max_bits`` bits of each other.

    ``values`` holds sorted runs of distinct unsigned 64-bit integers; each row of
    ``pairs`` (first and last + 1 of one run, then of another) names two runs to
    compare, or twice the same. A run is a trie node: at each bit it splits in two.
    """
    zeros: dict[int, np.ndarray] = {}
    stack = [(0, np.column_stack([pairs, np.zeros(len(pairs), np.int64)]))]
    while stack:
        depth, nodes = stack.pop()
        if len(nodes) > _FRONTIER:
            half = len(nodes) // 2
            stack += [(depth, nodes[:half]), (depth, nodes[half:])]
            continue
        a0, a1, b0, b1, errors = nodes.T
        few = (a1 - a0) * (b1 - b0) <= _LEAF_PAIRS
        if few.any():
            yield _leaf_pairs(values, nodes[few], max_bits)
            a0, a1, b0, b1, errors = nodes[~few].T
        if not len(a0):
            continue
        if depth not in zeros:
            bit = values >> np.uint64(63 - depth) & np.uint64(1)
            zeros[depth] = np.concatenate([[0], np.cumsum(bit == 0)])
        below = zeros[depth]
        am, bm, same = a0 + below[a1] - below[a0], b0 + below[b1] - below[b0], a0 == b0
        children = np.concatenate([
            np.column_stack([a0, am, b0, bm, errors]),
            np.column_stack([am, a1, bm, b1, errors]),
            np.column_stack([a0, am, bm, b1, errors + 1]),
            np.column_stack([am, a1, b0, bm, errors + 1])[~same],
        ])
        alive = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= max_bits)
        stack.append((depth + 1, children[alive]))


def _leaf_pairs(values: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compares all values of small node pairs directly."""
    a0, a1, b0, b1, _ = nodes.T
    counts = (a1 - a0) * (b1 - b0)
    k = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    width = np.repeat(b1 - b0, counts)
    i, j = np.repeat(a0, counts) + k // width, np.repeat(b0, counts) + k % width
    near = (np.bitwise_count(values[i] ^ values[j]) <= max_bits) & ((i < j) | np.repeat(a0 != b0, counts))
    return i[near], j[near]


def unite(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of positions ``i`` and ``j``; a group's label is its least position."""
    while len(i):
        low, high = np.minimum(labels[i], labels[j]), np.maximum(labels[i], labels[j])
        apart = low != high
        i, j = i[apart], j[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels != (further := labels[labels])).any():
            labels[:] = further


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of the groups in a partition sorted by group: each fingerprint with
    the first one of those it is connected to there."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _BUFFER_ROWS:
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            group = _group_numbers(table)
            cut = int(np.searchsorted(group, group[-1]))
            yield _group_links(table.slice(0, cut), max_bits)
            held = [table.slice(cut)]
    if sum(map(len, held)):
        yield _group_links(pa.Table.from_batches(held).combine_chunks().to_batches()[0], max_bits)


def _group_numbers(table: pa.RecordBatch) -> np.ndarray:
    changed = np.zeros(len(table), bool)
    for name in ("choice", "bits", "low", "high"):
        column = table[name].to_numpy()
        changed[1:] |= column[1:] != column[:-1]
    return np.cumsum(changed)


def _group_links(table: pa.RecordBatch, max_bits: int) -> pa.RecordBatch:
    values = table["fingerprint"].to_numpy().view(np.uint64)
    group, later = _group_numbers(table), table["part"].to_numpy() != table["low"].to_numpy()
    run = 2 * group + later
    order = np.lexsort([values, run])
    values, run = values[order], run[order]
    starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))[: len(run)]
    ends = np.append(starts[1:], len(run))
    split = (table["low"].to_numpy() != table["high"].to_numpy())[order][starts] if len(run) else np.zeros(0, bool)
    whole = np.flatnonzero(~split)
    first = np.flatnonzero(split[:-1] & (run[starts][:-1] % 2 == 0) & (run[starts][1:] == run[starts][:-1] + 1)) if len(run) else whole
    pairs = np.concatenate([
        np.column_stack([starts[whole], ends[whole], starts[whole], ends[whole]]),
        np.column_stack([starts[first], ends[first], starts[first + 1], ends[first + 1]]),
    ])
    labels = np.arange(len(values))
    for i, j in trie_pairs(values, pairs, max_bits):
        unite(labels, i, j)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    prints = values.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[labels[linked]])], ["src", "dst"])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, fingerprint: str = "fingerprint") -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints which differ
    in at most ``max_bits`` bits, directly or through others.

    More distinct fingerprints are cut into more blocks, which keeps groups small;
    the links connect the same fingerprints either way.
    """
    count = prints.count()
    blocks = max_bits + 1
    while blocks < max_bits + 4 and count >> (64 * (blocks - max_bits) // blocks) > PART_ROWS:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [
        sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen) for chosen in combinations(range(blocks), blocks - max_bits)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col(fingerprint)
    grouped = prints.select(value.alias("fingerprint"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("choice"), value.bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)
    ])).alias("g")).select("fingerprint", "g.*")
    sizes = grouped.groupBy("choice", "bits").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"), F.count("*").alias("n"))
    other = F.col("other")
    tasks = (
        grouped.join(sizes.filter("n > 1").drop("n"), ["choice", "bits"])
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("fingerprint", "choice", "bits", "part", F.least("part", other).alias("low"), F.greatest("part", other).alias("high"))
    )
    keys = ["choice", "bits", "low", "high"]
    return tasks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda b: _links(b, max_bits), "src long, dst long")


def add_component(docs: DataFrame, key: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose ``fingerprint`` (see ``add_fingerprint``) is connected.

    Adds ``component_id``, the least key of the group, and ``representative``, true
    for exactly one row of each group, the first by key. Keys may repeat or be
    null; a null key counts last. The rows are first stored in the shared folder,
    so fingerprints are computed once; links are sought among distinct
    fingerprints, so copies cost nothing however many there are. Columns already called
    ``component_id`` or ``representative`` are replaced.
    """
    spark, path = docs.sparkSession, job_dir(docs.sparkSession, "fingerprints")
    kept = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c not in ("component_id", "representative")])
    docs.select("fingerprint", F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), kept.alias("kept")).write.parquet(path)
    rows = spark.read.parquet(path)
    first = F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "row"))
    prints = rows.groupBy("fingerprint").agg(first.alias("first")).checkpoint()
    parts = connected_components(link_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    by_print = grouped.select("fingerprint", "component").join(firsts, "component").drop("component")
    return rows.join(by_print, "fingerprint").select(
        "kept.*", F.col("first.key").alias("component_id"), (F.col("first.row") == F.col("row")).alias("representative")
    )
