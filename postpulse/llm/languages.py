"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams, and a linear
softmax names its language (after Joulin et al., 2017). Both are trained by
stochastic gradient descent on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.grams import hashed_grams, in_order, sample_by_group
from postpulse.llm.shared import Shared

TRAINING_ROWS = 3000
#: Texts to learn each language from, if it has so many.
LANGUAGE_ROWS = 100
UNDETERMINED = "und"
BITS = 14
SIZES = range(2, 5)
_WIDTH = 8
_EPOCHS = 8
#: Share of the accepted texts that must be right, on texts kept aside.
PRECISION = 0.99

FEATURES_DDL = "struct<grams:array<int>,counts:array<int>>"
FEATURES = pa.struct([("grams", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
RESULT_DDL = "struct<lang:string,score:double,accepted:boolean>"
RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])


@dataclass
class LanguageModel:
    """``weights``: for each n-gram bucket its embedding times the softmax layer."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return counts @ self.weights / max(1, counts.sum()) + self.bias

    def predict(self, text: bytes | None) -> dict:
        """Language, its probability, and whether that is enough to accept it."""
        if not self.languages or not text or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
            return {"lang": UNDETERMINED, "score": 0.0, "accepted": False}
        counts = np.bincount(_grams(text), minlength=1 << BITS)
        chances = _softmax(self.logits(counts) / self.temperature)
        best = int(chances.argmax())
        return {"lang": self.languages[best], "score": float(chances[best]), "accepted": bool(chances[best] >= self.least_score)}


def _grams(text: bytes) -> np.ndarray:
    return hashed_grams(np.frombuffer(b" " + text.lower() + b" ", np.uint8), SIZES, BITS)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``rows`` whole texts with a known language, at most three times
    as many, with ``LANGUAGE_ROWS`` or more of every language, however rare. Null texts and languages are left out. Every fifth text is kept aside
    to set the temperature of the probabilities and the score from which a
    language is accepted. Without labelled texts the model names no language."""

    @F.arrow_udf(FEATURES_DDL)
    def features(texts: pa.Array) -> pa.Array:
        pairs = (np.unique(_grams(x.as_py()), return_counts=True) for x in texts)
        return pa.array([{"grams": g, "counts": n} for g, n in pairs], FEATURES)

    known = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    known = known.select(F.col(text).cast("binary").alias("text"), F.col(lang).alias("lang"))
    sample = sample_by_group(known, rows, "lang", LANGUAGE_ROWS, F.col("text"))
    found = sample.select("lang", F.xxhash64("text", "lang").alias("order"), features("text").alias("f")).limit(3 * rows)
    table = in_order(found.select("lang", "order", "f.*").toArrow())
    languages = sorted(set(table["lang"].to_pylist()))
    target = [languages.index(x) for x in table["lang"].to_pylist()]
    inputs = [(np.asarray(g.values), np.asarray(n.values, np.float32) / sum(n.values.to_numpy())) for g, n in zip(table["grams"], table["counts"], strict=True)]
    return fit(inputs, np.array(target, int), languages)


def fit(inputs: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, languages: list[str]) -> LanguageModel:
    """``inputs``: the n-gram buckets of each text and their shares."""
    rng = np.random.default_rng(5)
    embeddings = rng.normal(0, 0.5, (1 << BITS, _WIDTH)).astype(np.float32)
    layer = np.zeros((_WIDTH, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    aside = np.arange(len(inputs)) % 5 == 4
    for epoch in range(_EPOCHS):
        rate = 1 - epoch / _EPOCHS
        for k in rng.permutation(np.flatnonzero(~aside)):
            grams, share = inputs[k]
            hidden = share @ embeddings[grams]
            error = _softmax(hidden @ layer + bias)
            error[target[k]] -= 1
            back = layer @ error
            layer -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            # Shares are small, so embeddings take longer steps than the layer.
            embeddings[grams] -= 50 * rate * share[:, None] * back
    model = LanguageModel(languages, embeddings @ layer, bias)
    held = np.flatnonzero(aside)
    if len(held):
        logits = np.array([s @ model.weights[g] + bias for g, s in (inputs[k] for k in held)])
        right = target[held]
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), right] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
        chances = _softmax(logits / model.temperature)
        order = np.argsort(-chances.max(axis=1))
        precise = np.cumsum((chances.argmax(axis=1) == right)[order]) / np.arange(1, len(held) + 1) >= PRECISION
        enough = np.flatnonzero(precise)
        model.least_score = float(chances.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return model


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct column ``into``: ``lang``, the likeliest learned language;
    ``score``, its calibrated probability; ``accepted``, false where the score is
    too low to rely on. A text that is null or has no letter is ``und`` with score
    0. A column already called ``into`` is replaced."""
    shared = Shared(docs.sparkSession, model, lambda m: m)

    @F.arrow_udf(RESULT_DDL)
    def predicted(texts: pa.Array) -> pa.Array:
        return pa.array([shared.get().predict(x.as_py()) for x in texts], RESULT)

    return docs.withColumn(into, predicted(F.col(text).cast("binary")))
