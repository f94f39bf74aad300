"""Whitening of embeddings by shifted Cholesky QR (Fukaya et al., 2020).

Spark sums the Gram matrix of the centred vectors, and its Cholesky factor turns
them into nearly orthonormal ones by a triangular solve. Rounding limits one such
pass, so the first factor is taken of a slightly shifted matrix and the pass is
repeated on the vectors it gave. The product of the factors is the R of a QR
decomposition, as exact as if all vectors had been decomposed at once; its singular
values and vectors are those of the data. Only square matrices of the vectors' length
reach the driver, one a pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.config import job_dir

PASSES = 3
#: Steps of the fixed-point numbers that entries are rounded down to, per unit.
STEPS = 256


@dataclass
class Whitening:
    """What turns a vector of fixed-point numbers into uncorrelated ones of variance 1."""

    n: int = 0
    sums: list[int] = field(default_factory=list)
    components: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    """One column for each component, by falling variance."""
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    identity_error: float = 0.0
    """Largest difference between the covariance of the whitened vectors and the identity."""

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean: whole and remaining part of the mean are taken off
        one after the other, so that large numbers lose no digits."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (vectors - whole).astype(float) - rest

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact sum of (n * entry - its sum)^2 over each vector; None beyond 64 bits."""
        sums = np.array(self.sums, object)
        largest = max((abs(int(s)) for s in self.sums), default=0) + self.n * int(np.abs(vectors).max(initial=0))
        if largest**2 * max(1, len(sums)) < 2**63:
            return ((vectors * self.n - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((vectors.astype(object) * self.n - sums) ** 2).sum(axis=1)
        return [int(x) if x < 2**63 else None for x in exact]


def fixed_point(vector: Column | str) -> Column:
    """Entries as whole ``STEPS``-ths, rounded down; null if the vector or an entry is
    null, infinite or not a number."""
    v = F.col(vector) if isinstance(vector, str) else vector
    v = v.cast("array<double>")
    odd = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~odd, F.transform(v, lambda c: F.floor(c * STEPS).cast("long")))


def _matrix(lists: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _gram(vectors: DataFrame, length: int, change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of the outer products of ``change(vector)``, which has ``width`` entries.
    Tasks send one matrix each, entry by entry, and Spark adds them up."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for part in range(0, batch.num_rows, 4096):
                rows = change(_matrix(batch["x"].slice(part, 4096), length))
                total += rows.T @ rows
        at = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total[at])], ["i", "j", "value"])

    entries = vectors.mapInArrow(partial, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    out = np.zeros((width, width))
    for i, j, value in entries.collect():
        out[i, j] = out[j, i] = value
    return out


def solve_right(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, column by column."""
    out = np.array(rows, float)
    for j in range(len(upper)):
        out[:, j] = (out[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular factor; the matrix is shifted as little as it takes."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit(vectors: DataFrame, most: int = 4, passes: int = PASSES) -> Whitening:
    """Components of the vectors in the column ``x`` (arrays of long), every row
    counting once. At most ``most`` components are kept, and none without variance.
    Vectors of different lengths raise an error."""
    lengths = vectors.agg(F.count("x"), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, length = lengths[0], lengths[2] or 0
    if lengths[1] != lengths[2]:
        raise ValueError(f"vectors have between {lengths[1]} and {lengths[2]} entries")
    if not n or not length:
        return Whitening(n)
    entry = F.posexplode("x").alias("i", "entry")
    sums = vectors.select(entry).groupBy("i").agg(F.sum(F.col("entry").cast("decimal(38,0)")).alias("sum")).collect()
    model = Whitening(n, [int(s) for _, s in sorted((r["i"], r["sum"]) for r in sums)])
    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        rows = model.centred(rows)
        for upper in factors:
            rows = solve_right(rows, upper)
        return rows

    product = np.eye(length)
    for step in range(passes):
        gram = _gram(vectors, length, orthogonalised, length)
        if not np.trace(gram):
            return model  # all vectors are the same
        eps = np.finfo(float).eps
        shift = 11 * eps * (n * length + length * (length + 1)) * np.linalg.norm(gram, 2) if step == 0 else 0.0
        upper = _cholesky(gram, min(shift, 1e-3 * np.trace(gram) / length))
        factors.append(upper)
        product = upper @ product
    _, spread, directions = np.linalg.svd(product)
    variances = spread**2 / n
    kept = int((variances[:most] > variances[0] * length * 1e-12).sum())
    model.components, model.variances = directions[:kept].T, variances[:kept]
    model.explained = variances[:kept] / variances.sum()
    ones = lambda rows: np.column_stack([model.apply(rows), np.ones(len(rows))])
    seen = _gram(vectors, length, ones, kept + 1)
    means = seen[-1, :-1] / n
    model.identity_error = float(np.abs(seen[:-1, :-1] / n - np.outer(means, means) - np.eye(kept)).max(initial=0))
    return model


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 4) -> DataFrame:
    """Whitened coordinates of all usable vectors: one row for each vector and component.

    Entries count as fixed-point numbers (see ``fixed_point``), and each distinct vector
    counts once in the statistics, however many copies there are. Vectors that are null
    or hold an entry that is null or not finite are left out; components without
    variance are too, so that equal vectors, or none, give no rows. Rows with equal or null
    keys all stay. Returns ``key``; ``component`` from 1; ``n``, the distinct vectors;
    ``deviation``, the exact squared distance from the mean, times n^2 (null beyond 64
    bits); ``whitened``; ``explained``, the component's share of the variance; and
    ``identity_error`` (see ``Whitening``).
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(key).alias("key"), fixed_point(vector).alias("x")).filter("x is not null")
    path = job_dir(spark, "distinct-vectors")
    rows.select("x").distinct().write.parquet(path)
    model = fit(spark.read.parquet(path), most)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = len(model.variances)
        for batch in batches if kept else ():
            x = _matrix(batch["x"], len(model.sums))
            each = np.repeat(np.arange(len(x)), kept)
            tile = lambda values, rows=len(x): np.tile(values, rows)
            yield pa.RecordBatch.from_arrays([
                batch["key"].take(pa.array(each)), pa.array(tile(np.arange(1, kept + 1, dtype=np.int32))),
                pa.array(np.full(len(each), model.n)), pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                pa.array(model.apply(x).ravel()), pa.array(tile(model.explained)), pa.array(np.full(len(each), model.identity_error)),
            ], names)

    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        apply, f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
