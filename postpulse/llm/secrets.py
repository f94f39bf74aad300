"""Secret scans: fixed patterns, and a character network for what they miss.

The patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Every other run of key-like characters is a candidate, which a small
convolutional network judges with the characters around it. The network is trained
on labelled findings; its threshold keeps a wanted share of the known secrets.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.grams import bounded_sample, in_order
from postpulse.llm.shared import Shared

TRAINING_ROWS = 12_000
STEPS = 2_000
#: Secrets of one text that the network learns from, at most.
TRAINING_SECRETS = 8
#: Ordinary words of one text that it learns from, and places that each secret is put in, at most.
TRAINING_WORDS, TRAINING_PLACES = 12, 6
#: Share of known secrets that the threshold must keep.
RECALL = 0.95
CANDIDATE_CHARS = 8
KINDS = ("assign", "access", "hex", "learned")

_ASSIGN = re.compile(rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_KEY_CHARS = bytes(b"01"[chr(c).isascii() and (chr(c).isalnum() or chr(c) in "+/_=-")] for c in range(256))
_HEX_CHARS = bytes(b"01"[c in b"0123456789abcdef"] for c in range(256))

_LOWER, _UPPER, _DIGITS = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_ALPHABETS = (_LOWER + _UPPER + _DIGITS, _LOWER + _UPPER + _DIGITS + b"+/_-", _UPPER + _DIGITS, _LOWER + _DIGITS)

# The network sees this many bytes before a candidate, of it and after it.
_BEFORE, _INSIDE, _AFTER = 20, 44, 12
_LENGTH = _BEFORE + _INSIDE + _AFTER
_EMBEDDED, _WIDE, _FILTERS = 8, 5, 24

RESULT_DDL = "array<struct<kind:string,start:int,end:int>>"
RESULT = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
SAMPLES_DDL = "array<struct<view:binary,secret:boolean>>"
SAMPLES = pa.list_(pa.struct([("view", pa.binary()), ("secret", pa.bool_())]))


def _runs(text: bytes, members: bytes, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of each longest run of at least ``least`` bytes whose entry in ``members`` is 1."""
    marks, wanted, end = text.translate(members), b"1" * least, 0
    while (start := marks.find(wanted, end)) >= 0:
        end = marks.find(b"0", start)
        end = len(text) if end < 0 else end
        yield start, end


def pattern_findings(text: bytes) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of what the patterns find, as byte offsets.

    An assigned value has 8 characters or more, an access key 16, a hexadecimal
    string 32. Shorter matches are dropped, but still use up their text."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(start, 2, end) for start, end in _runs(text, _HEX_CHARS, 32)]
    return sorted(found)


def _untouched(text: bytes, spans: list[tuple[int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The spans that no finding in ``known`` touches."""
    if not known:
        return spans
    used = bytearray(len(text))
    for start, _, end in known:
        used[start:end] = b"\1" * (end - start)
    return [(a, b) for a, b in spans if used.find(1, a, b) < 0]


def candidates(text: bytes, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Runs of key-like characters, less what findings in ``known`` cover of them."""
    if known:
        rest = bytearray(text)
        for start, _, end in known:
            rest[start:end] = b" " * (end - start)
        text = bytes(rest)
    return list(_runs(text, _KEY_CHARS, CANDIDATE_CHARS))


def stretches(start: int, end: int) -> list[tuple[int, int]]:
    """Spans that a view holds whole, half over each other, which cover ``start`` to ``end``."""
    last = max(start, end - _INSIDE)
    return [(k, k + _INSIDE) for k in range(start, last, _INSIDE // 2)] + [(last, end)]


def view(text: bytes, start: int, end: int, inside: bytes | None = None) -> bytes:
    """What the network sees of a span: its bytes and those around it; with
    ``inside``, as if that stood there instead. It holds the first bytes of a long
    span; ``stretches`` divides one to be seen whole."""
    inside = (text[start:end] if inside is None else inside)[:_INSIDE]
    before, after = text[max(0, start - _BEFORE):start], text[end:end + _AFTER]
    return before.rjust(_BEFORE, b"\0") + inside.ljust(_INSIDE, b"\0") + after.ljust(_AFTER, b"\0")


@dataclass
class SecretModel:
    """Embedding of bytes, one convolution, the maximum of each filter, a logistic layer."""

    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    layer: np.ndarray
    bias: float = 0.0
    threshold: float = 2.0

    def _forward(self, views: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.embedding[views]
        windows = np.lib.stride_tricks.sliding_window_view(embedded, _WIDE, axis=1)
        windows = windows.reshape(len(views), _LENGTH - _WIDE + 1, -1)
        active = windows @ self.filters + self.offsets
        at = active.argmax(axis=1)
        best = np.maximum(0, np.take_along_axis(active, at[:, None, :], axis=1)[:, 0])
        return windows, at, best, best @ self.layer + self.bias

    def score(self, views: list[bytes]) -> np.ndarray:
        """Probability that each view shows a secret. What a filter makes of a byte at each
        of its places is looked up, which gives the same as ``_forward``."""
        if not views:
            return np.zeros(0)
        codes = np.frombuffer(b"".join(views), np.uint8).reshape(-1, _LENGTH)
        filters = self.filters.reshape(_EMBEDDED, _WIDE, _FILTERS)
        places = [(self.embedding @ filters[:, k]).astype(np.float32) for k in range(_WIDE)]
        places[0] += self.offsets.astype(np.float32)
        margins = []
        for at in range(0, len(codes), 256):
            part = codes[at:at + 256].T  # the largest response is taken over the first axis
            active = places[0].take(part[:_LENGTH - _WIDE + 1], axis=0)
            for k in range(1, _WIDE):
                active += places[k].take(part[k:_LENGTH - _WIDE + 1 + k], axis=0)
            margins.append(np.maximum(active.max(axis=0), 0) @ self.layer + self.bias)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(margins), -30, 30)))

    def learn(self, views: np.ndarray, secret: np.ndarray, rate: float) -> None:
        """One step of gradient descent."""
        windows, at, best, margin = self._forward(views)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - secret) / len(views)
        back = np.outer(error, self.layer) * (best > 0)
        rows = np.arange(len(views))[:, None]
        picked = windows[rows, at]  # views, filters, inputs of a filter
        inputs = back[:, :, None] * self.filters.T
        self.layer -= rate * best.T @ error
        self.bias -= rate * error.sum()
        self.filters -= rate * np.einsum("nf,nfi->if", back, picked)
        self.offsets -= rate * back.sum(axis=0)
        inputs = inputs.reshape(*back.shape, _EMBEDDED, _WIDE)
        for k in range(_WIDE):
            np.subtract.at(self.embedding, views[rows, at + k], rate * inputs[..., k])


def fit(views: list[bytes], secret: np.ndarray, recall: float = RECALL) -> SecretModel:
    """Train on labelled views. A fourth is kept aside; the threshold is the
    highest that keeps ``recall`` of the secrets there. If no secret
    is there, it is above all other views kept aside. With one class only, or none,
    nothing is ever found."""
    rng = np.random.default_rng(3)
    model = SecretModel(
        rng.normal(0, 0.5, (256, _EMBEDDED)), rng.normal(0, 0.2, (_EMBEDDED * _WIDE, _FILTERS)),
        np.zeros(_FILTERS), rng.normal(0, 0.2, _FILTERS),
    )
    if len(set(secret.tolist())) < 2:
        return model
    codes = np.frombuffer(b"".join(views), np.uint8).reshape(-1, _LENGTH)
    aside = np.arange(len(views)) // 16 % 4 == 3  # in stretches, as the views of a secret follow each other
    yes, no = np.flatnonzero(secret & ~aside), np.flatnonzero(~secret & ~aside)
    if not len(yes) or not len(no):
        return model
    for step in range(STEPS):
        batch = np.concatenate([rng.choice(yes, 32), rng.choice(no, 32)])
        model.learn(codes[batch], secret[batch].astype(float), 0.5 * (1 - step / STEPS))
    scores = model.score([v for v, a in zip(views, aside, strict=True) if a])
    known, others = np.sort(scores[secret[aside]]), scores[~secret[aside]]
    least = known[int((1 - recall) * len(known))] if len(known) else np.nextafter(others.max(initial=0), 2)
    model.threshold = float(least)
    return model


def _rewritten(secret: bytes, rng: np.random.Generator) -> bytes:
    """A secret of the same kind in letters of another alphabet, and as long or shorter."""
    alphabet = _ALPHABETS[rng.integers(len(_ALPHABETS))]
    length = rng.integers(CANDIDATE_CHARS, max(len(secret), CANDIDATE_CHARS) + 1)
    return bytes(rng.choice(np.frombuffer(alphabet, np.uint8), length))


def labelled_views(text: bytes) -> list[dict]:
    """Training samples of one text: what the patterns find are secrets, seen where
    they stand and, as they are and rewritten, in the place of ordinary words; words are
    not. A text with many findings gives ``TRAINING_SECRETS`` of them, from all its parts."""
    found, rng = pattern_findings(text), np.random.default_rng(zlib.crc32(text))
    words = _untouched(text, [m.span() for m in re.finditer(rb"[^\s]{8,}", text)], found)
    words = words[:: max(1, len(words) // TRAINING_WORDS)][:TRAINING_WORDS]
    out = [{"view": view(text, a, b), "secret": False} for a, b in words]
    for start, kind, end in found[:: -(-len(found) // TRAINING_SECRETS) or 1]:
        start = _ASSIGN.match(text, start).start(2) if kind == 0 else start
        out.append({"view": view(text, start, end), "secret": True})
        for k, (a, b) in enumerate(words[:TRAINING_PLACES]):
            out.append({"view": view(text, a, b, _rewritten(text[start:end], rng) if k % 2 else text[start:end]), "secret": True})
    return out


def train(docs: DataFrame, text: str = "text", rows: int = TRAINING_ROWS) -> SecretModel:
    """Learn from about ``rows`` whole texts, at most twice as many: half of them are
    drawn from the texts with findings, however rare, and half from all texts."""

    @F.arrow_udf("boolean")
    def has_findings(texts: pa.Array) -> pa.Array:
        return pa.array([bool(pattern_findings(x.as_py())) for x in texts], pa.bool_())

    @F.arrow_udf(SAMPLES_DDL)
    def samples(texts: pa.Array) -> pa.Array:
        return pa.array([labelled_views(x.as_py()) for x in texts], SAMPLES)

    known = docs.select(F.col(text).cast("binary").alias("text")).filter("text is not null")
    found = bounded_sample(known.filter(has_findings("text")), rows // 2, F.col("text"))
    others = bounded_sample(known, rows // 2, F.col("text")).filter(~has_findings("text"))
    seen = [part.select(F.xxhash64("text").alias("order"), samples("text").alias("s")).limit(rows) for part in (found, others)]
    table = in_order(seen[0].unionByName(seen[1]).select("order", F.inline("s")).toArrow())
    return fit(table["view"].to_pylist(), np.array(table["secret"].to_pylist(), bool))


def find_secrets(model: SecretModel, text: bytes | None) -> list[dict]:
    """All findings in one text by start, then kind, with offsets in characters."""
    if not text:
        return []
    found = pattern_findings(text)
    if more := candidates(text, found):
        seen = [stretches(a, b) for a, b in more]
        scores = model.score([view(text, a, b) for spans in seen for a, b in spans])
        scores = np.maximum.reduceat(scores, np.cumsum([0, *map(len, seen[:-1])]))  # a candidate's highest
        found = sorted(found + [(a, 3, b) for (a, b), s in zip(more, scores, strict=True) if s >= model.threshold])
    out, at, chars = [], 0, 0
    for start, kind, end in found:
        chars += len(text[at:start].decode("utf-8", "replace"))
        at = start
        out.append({"kind": KINDS[kind], "start": chars, "end": chars + end - start})  # secrets are ASCII
    return out


def scan_secrets(docs: DataFrame, model: SecretModel, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the column ``into``: an array of ``kind`` (see ``KINDS``), ``start`` and
    ``end`` (exclusive) in characters, by start, then kind. Findings of the patterns
    are always kept; those of different kinds can overlap. A null or empty text has
    none. A column already called ``into`` is replaced."""
    shared = Shared(docs.sparkSession, model, lambda m: m)

    @F.arrow_udf(RESULT_DDL)
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([find_secrets(shared.get(), x.as_py()) for x in texts], RESULT)

    return docs.withColumn(into, scanned(F.col(text).cast("binary")))


def redact(docs: DataFrame, model: SecretModel, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every found span in ``text`` by ``mark``; overlapping ones by one mark."""
    shared = Shared(docs.sparkSession, model, lambda m: m)

    def clean(value: str | None) -> str | None:
        spans = find_secrets(shared.get(), value.encode() if value else None)
        parts, at = [], 0
        for s in spans:
            if s["start"] >= at:
                parts += [value[at:s["start"]], mark]
            at = max(at, s["end"])
        return "".join([*parts, value[at:]]) if spans else value

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([clean(x.as_py()) for x in texts], pa.string())

    return docs.withColumn(text, cleaned(F.col(text)))
