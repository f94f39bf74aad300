"""Quality rules: text statistics and a classifier of hashed n-grams.

Fixed rules reject texts that are short or repeat themselves. The others are
judged by a logistic regression over hashed word and character n-grams, trained on
labelled documents, with probabilities calibrated on documents kept aside.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.grams import bounded_sample, characters, hashed_grams, in_order
from postpulse.llm.shared import Shared
from postpulse.llm.words import spaced_words

TRAINING_ROWS = 2000
#: With fewer labelled texts there is nothing to learn from.
LEAST_TRAINING_ROWS = 10
BITS = 15
SIZES = range(3, 5)
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Texts are kept from this calibrated probability of good quality on.
THRESHOLD = 0.5
SYMBOLS = b"#*$%&|<>"
_SPACE_AND_TAILS = b"\t\n\x0b\x0c\r " + bytes(range(0x80, 0xC0))  # all but the first byte of each character
_EPOCHS, _BATCH = 15, 50

FEATURES_DDL = "struct<grams:array<int>,values:array<float>>"
FEATURES = pa.struct([("grams", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))])
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_DDL = f"struct<{','.join(f'{c}:long' for c in COUNTS)},base_failed:boolean,score:double,kept:boolean>"
RESULT = pa.struct([*((c, pa.int64()) for c in COUNTS), ("base_failed", pa.bool_()), ("score", pa.float64()), ("kept", pa.bool_())])


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total, covered = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(covered, start)
            covered = start + 3
    return total


def text_counts(text: bytes | None, words: list[bytes]) -> dict[str, int]:
    """The statistics of ``judge_quality`` for one text."""
    text = text or b""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _SPACE_AND_TAILS)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
    }


def features(text: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's words, word pairs and character n-grams, with damped counts of length one."""
    single = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = single[:-1] * np.uint32(31) + single[1:]
    hashed = np.concatenate([single, pairs]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    counts = np.bincount(np.concatenate([hashed, hashed_grams(characters(text), SIZES, BITS)]), minlength=1 << BITS)
    grams = np.flatnonzero(counts)
    values = np.log1p(counts[grams]).astype(np.float32)
    return grams.astype(np.int32), values / max(1e-9, float(np.sqrt(values @ values)))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0

    def score(self, grams: np.ndarray, values: np.ndarray) -> float:
        """Calibrated probability of good quality."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * (values @ self.weights[grams]) + self.bias, -30, 30))))


def fit(inputs: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray) -> QualityModel:
    """Logistic regression by stochastic gradient descent with momentum; every fifth text is
    kept aside to calibrate. With one class only, or fewer than ``LEAST_TRAINING_ROWS``
    texts, all texts score 1."""
    if len(set(good.tolist())) < 2 or len(good) < LEAST_TRAINING_ROWS:
        return QualityModel(np.zeros(1 << BITS, np.float32), 30.0)
    rng = np.random.default_rng(8)
    aside = np.arange(len(inputs)) % 5 == 4
    used = np.flatnonzero(~aside)
    share = good[used].mean()
    weights, speed, bias = np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32), 0.0
    for epoch in range(_EPOCHS):
        rate = 2 * (1 - epoch / _EPOCHS)
        order = rng.permutation(used)
        for batch in np.array_split(order, max(1, len(order) // _BATCH)):
            # Few rows at a time keep the memory small; both classes weigh the same.
            grams = np.concatenate([inputs[k][0] for k in batch])
            values = np.concatenate([inputs[k][1] for k in batch])
            row = np.repeat(np.arange(len(batch)), [len(inputs[k][0]) for k in batch])
            target = good[batch]
            margin = np.bincount(row, values * weights[grams], len(batch)) + bias
            error = (1 / (1 + np.exp(-margin)) - target) * np.where(target, 0.5 / max(share, 0.01), 0.5 / max(1 - share, 0.01)) / len(batch)
            speed = 0.9 * speed - rate * (np.bincount(grams, values * error[row], 1 << BITS).astype(np.float32) + np.float32(1e-5) * weights)
            weights += speed
            bias -= 0.1 * rate * error.sum()
    margin = np.array([inputs[k][1] @ weights[inputs[k][0]] for k in np.flatnonzero(aside)])
    slope, shift = _calibrate(margin, good[aside].astype(float), bias)
    return QualityModel(weights, shift, slope)


def _calibrate(margin: np.ndarray, target: np.ndarray, bias: float) -> tuple[float, float]:
    """Slope and shift that make the margins' probabilities fit (Platt, 1999)."""
    if len(set(target.tolist())) < 2:
        return 1.0, bias
    target = np.where(target == 1, (target.sum() + 1) / (target.sum() + 2), 1 / (len(target) - target.sum() + 2))
    x = np.column_stack([margin, np.ones(len(margin))])
    w = np.array([1.0, bias])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (p - target))
        w = w - np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from the whole texts of about ``rows`` labelled documents, at most
    twice as many. ``quality`` is 1 for good and 0 for bad; null labels and texts
    are left out. If fewer than ``LEAST_TRAINING_ROWS`` remain, or all of one kind, the
    model accepts every text, and only the fixed rules reject any."""

    @F.arrow_udf(FEATURES_DDL)
    def hashed(texts: pa.Array) -> pa.Array:
        pairs = (features(x.as_py(), spaced_words(x.as_py())) for x in texts)
        return pa.array([{"grams": g, "values": v} for g, v in pairs], FEATURES)

    known = labels.select(F.col(key).alias("key"), F.col(quality).alias("quality")).dropna()
    chosen = F.broadcast(bounded_sample(known, rows, F.col("key")).limit(2 * rows))
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).filter("text is not null")
    found = texts.join(chosen, "key").select("quality", F.xxhash64("key", "text").alias("order"), hashed("text").alias("f")).limit(2 * rows)
    table = in_order(found.select("quality", "order", "f.*").toArrow())
    inputs = [(np.asarray(g.values), np.asarray(v.values)) for g, v in zip(table["grams"], table["values"], strict=True)]
    return fit(inputs, np.array(table["quality"].to_pylist()) == 1)


def judge(model: QualityModel, text: bytes | None, threshold: float) -> dict:
    words = spaced_words(text)
    out = text_counts(text, words)
    out["base_failed"] = len(words) < LEAST_WORDS or out["n_repeat_words"] > MOST_REPEATED * len(words)
    out["score"] = model.score(*features(text, words)) if words else 0.0
    out["kept"] = not out["base_failed"] and out["score"] >= threshold
    return out


def judge_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality_check", threshold: float = THRESHOLD) -> DataFrame:
    """Add a struct column ``into``: ``n_words``; ``word_chars``, the characters in
    words; ``n_symbols``, the characters of ``SYMBOLS``; ``n_dup_lines``, lines with a
    word that equal an earlier one; ``n_repeat_words``, words in repeated windows of
    three; ``base_failed``, for texts of fewer than 50 words or with over half of
    them repeated; ``score``, the probability of good quality; ``kept``.

    A null or empty text has no words and is not kept. A column already called
    ``into`` is replaced.
    """
    shared = Shared(docs.sparkSession, model, lambda m: m)

    @F.arrow_udf(RESULT_DDL)
    def judged(texts: pa.Array) -> pa.Array:
        return pa.array([judge(shared.get(), x.as_py(), threshold) for x in texts], RESULT)

    return docs.withColumn(into, judged(F.col(text).cast("binary")))
