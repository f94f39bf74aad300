"""Token ids in raw binary files with constant-time access by document key.

A folder holds three files per shard and a ``manifest`` table. The ``.ids``
file is the shard's token ids as little-endian unsigned integers, of 16 bits if the
vocabulary allows and else of 32, document after document in ascending key order,
each ending with an end id. The ``.idx``
file is a minimal perfect hash index: it maps the n distinct keys of the shard to
0..n-1 without storing or comparing keys, and keeps for each a fingerprint, which
turns away keys that aren't there, and the place of its documents. The ``.keys`` file
lists the keys for readers of whole shards.
"""

from __future__ import annotations

import io
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm.fragments import FragmentEncoder
from postpulse.llm.shared import Shared

_READ_BYTES = 8 << 20
#: Shards that a reader by key keeps open.
OPEN_SHARDS = 32


def _mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread 64-bit hashes (the finalizer of splitmix64)."""
    x = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class MinimalHash:
    """Minimal perfect hash of distinct integer keys, by levels of bits (Limasset
    et al., 2017): a key takes the slot that it alone falls into; the others try
    again on the next, smaller level. A key's number is the count of slots taken
    before its own."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x) - 1 for x in levels]

    @classmethod
    def of(cls, keys: np.ndarray) -> MinimalHash:
        levels = []
        while len(keys):
            slots = _mixed(keys, len(levels)) % np.uint64(2 * len(keys))
            taken = np.bincount(slots.astype(np.int64), minlength=2 * len(keys)) == 1
            levels.append(taken)
            keys = keys[~taken[slots.astype(np.int64)]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for an unknown key any number, or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for k, taken in enumerate(self.levels):
            slots = (_mixed(keys[left], k) % np.uint64(len(taken))).astype(np.int64)
            here = taken[slots]
            out[left[here]] = self.before[k] + self.ranks[k][slots[here]]
            left = left[~here]
        return out


class TokenShard:
    """One shard, opened for reading by key."""

    def __init__(self, folder: str, name: str):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.path = f"{root}/{name}"
        with self.files.open_input_file(f"{self.path}.idx") as f:
            data = dict(np.load(io.BytesIO(f.read())))
        self.offsets = data["offsets"]
        self.kind = np.dtype(f"<u{data['width']}")
        self.first, self.count, self.prints = data["first"], data["count"], data["prints"]
        self.hash = MinimalHash([
            np.unpackbits(data[f"level{k}"], count=n).astype(bool) for k, n in enumerate(data["sizes"])
        ])

    def keys(self) -> np.ndarray:
        """The keys of all documents that have one, in order."""
        with self.files.open_input_file(f"{self.path}.keys") as f:
            return np.frombuffer(f.read(), "<i8")

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; 0 documents if unknown."""
        at = self.hash.find(keys)
        known = (at >= 0) & (len(self.prints) > 0)
        known[known] = self.prints[at[known]] == _mixed(keys[known], 255).astype(np.uint32)
        return np.where(known, self.first[at] if len(self.first) else 0, 0), np.where(known, self.count[at] if len(self.count) else 0, 0)

    def get(self, key: int) -> list[np.ndarray]:
        """Token ids of each document with this key, end id included."""
        first, count = self.places(np.array([key], np.int64))
        with self.files.open_input_file(f"{self.path}.ids") as f:
            return [self.read(f, self.offsets[d], self.offsets[d + 1]) for d in range(first[0], first[0] + count[0])]

    def read(self, file: pa.NativeFile, begin: int, end: int) -> np.ndarray:
        """The ids from position ``begin`` to ``end``, as 32-bit integers."""
        width = self.kind.itemsize
        return np.frombuffer(file.read_at(width * int(end - begin), width * int(begin)), self.kind).astype("<u4")


def write_tokens(
    docs: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id", text: str = "text",
    shards: int | None = None,
) -> int:
    """Encode every whole ``text`` and write the files under ``path``, a new
    folder that all executors share; returns the number of documents.

    ``definition`` is the JSON of a tokenizer that drops white space between
    words. ``key`` holds integers. Documents are sorted by key, those of equal
    keys by a hash of the text; a null text has the end id only, and documents
    without a key come first and are not indexed. Equal keys, however many, can
    spread over shards. Each attempt of a task writes files of its own name, and
    only those that the manifest lists count, so lost executors and repeated
    tasks do no harm.
    """
    spark = docs.sparkSession
    encoder = Shared(spark, definition, lambda d: FragmentEncoder(d, bytes.split))
    most = max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1)
    kind = "<u2" if most < 1 << 16 else "<u4"
    rows = docs.select(
        F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"),
        F.xxhash64(text).alias("tie"), F.rand(7).alias("spread"),
    )
    by = ["key", "tie", "spread"]
    rows = rows.repartitionByRange(shards, *by) if shards else rows.repartitionByRange(*by)
    written = rows.sortWithinPartitions("key", "tie").select("key", "text").mapInArrow(
        lambda batches: _write_shard(batches, path, encoder.get(), end_id, kind),
        "part int, name string, first long, last long, docs long, ids long",
    ).collect()
    start, manifest = 0, []
    for row in sorted(written):
        manifest.append((*row, start))
        start += row["ids"]
    spark.createDataFrame(
        manifest, "part int, name string, first long, last long, docs long, ids long, start long"
    ).coalesce(1).write.parquet(f"{path}/manifest")
    return sum(row["docs"] for row in written)


def _write_shard(
    batches: Iterator[pa.RecordBatch], path: str, encoder: FragmentEncoder, end_id: int, kind: str
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    name = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}"
    files, root = fs.FileSystem.from_uri(path)
    files.create_dir(root, recursive=True)
    end = np.array([end_id], kind).tobytes()
    keys, missing, lengths = [], 0, []
    with files.open_output_stream(f"{root}/{name}.ids") as out:
        for batch in batches:
            missing += batch["key"].null_count
            keys.append(batch["key"].drop_null().to_numpy())
            for ids in encoder.encode(x.as_py() for x in batch["text"]):
                out.write(np.frombuffer(ids, "<u4").astype(kind).tobytes() + end)
                lengths.append(len(ids) // 4 + 1)
    if not lengths:
        return
    keys = np.concatenate(keys)
    distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
    index = MinimalHash.of(distinct)
    order = np.argsort(index.find(distinct))
    data = io.BytesIO()
    np.savez(
        data, width=np.dtype(kind).itemsize, offsets=np.cumsum([0, *lengths]), first=first[order] + missing, count=count[order],
        prints=_mixed(distinct[order], 255).astype(np.uint32), sizes=np.array([len(x) for x in index.levels], np.int64),
        **{f"level{k}": np.packbits(x) for k, x in enumerate(index.levels)},
    )
    with files.open_output_stream(f"{root}/{name}.idx") as out:
        out.write(data.getvalue())
    with files.open_output_stream(f"{root}/{name}.keys") as out:
        out.write(keys.astype("<i8").tobytes())
    ends = (int(keys[0]), int(keys[-1])) if len(keys) else (None, None)
    yield pa.RecordBatch.from_pylist([{
        "part": task.partitionId(), "name": name, "first": ends[0], "last": ends[1],
        "docs": len(lengths), "ids": sum(lengths),
    }], pa.schema([("part", pa.int32()), ("name", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("docs", pa.int64()), ("ids", pa.int64())]))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files under ``path``: ``doc_id``; ``start``, the
    number of ids before it in all shards; ``ids``, its ids with the end id as
    little-endian unsigned 32-bit integers.
    The documents of each key are found through the shard's index."""
    shards = [(r["name"], r["start"]) for r in spark.read.parquet(f"{path}/manifest").orderBy("part").collect()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch["id"].to_pylist():
                yield from _read_shard(path, *shards[k])

    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(read, "doc_id long, start long, ids binary")


def _read_shard(path: str, name: str, start: int) -> Iterator[pa.RecordBatch]:
    shard = TokenShard(path, name)
    own = shard.keys()
    distinct = np.unique(own)
    first, count = shard.places(distinct)
    if int(count.sum()) != len(own):
        raise ValueError(f"the index of {name} doesn't cover its keys")
    unkeyed = len(shard.offsets) - 1 - len(own)
    keys = [*[None] * unkeyed, *np.repeat(distinct, count).tolist()]
    within = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    docs = np.concatenate([np.arange(unkeyed), np.repeat(first, count) + within]).astype(np.int64)
    begin, end = shard.offsets[docs], shard.offsets[docs + 1]
    groups = np.cumsum(end - begin) * 4 // _READ_BYTES
    with shard.files.open_input_file(f"{shard.path}.ids") as f:
        for group in np.split(np.arange(len(docs)), np.flatnonzero(np.diff(groups)) + 1):
            low = int(begin[group[0]])
            data = shard.read(f, low, end[group[-1]])
            yield pa.RecordBatch.from_arrays([
                pa.array([keys[k] for k in group], pa.int64()),
                pa.array(start + begin[group]),
                pa.array([data[begin[k] - low:end[k] - low].tobytes() for k in group], pa.binary()),
            ], ["doc_id", "start", "ids"])


class TokenFiles:
    """Keyed access to a whole folder from one process. The indexes of the shards used
    last stay open, so a lookup there reads nothing but the document."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        shards = [s for s in spark.read.parquet(f"{path}/manifest").orderBy("part").collect() if s["first"] is not None]
        self.names, self.first, self.last = ([s[c] for s in shards] for c in ("name", "first", "last"))
        self.open: dict[str, TokenShard] = {}

    def get(self, key: int) -> list[np.ndarray]:
        """Token ids of each document with this key."""
        near = self.names[bisect_left(self.last, key):bisect_right(self.first, key)]
        return [ids for name in near for ids in self._shard(name).get(key)]

    def _shard(self, name: str) -> TokenShard:
        shard = self.open.pop(name, None) or TokenShard(self.path, name)
        if len(self.open) >= OPEN_SHARDS:
            self.open.pop(next(iter(self.open)))
        self.open[name] = shard
        return shard
