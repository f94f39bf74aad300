"""Whitened embeddings against a plain decomposition of all vectors at once."""

import math

import numpy as np
import pytest

from postpulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def plain(rows, most=4):
    """{(key, component): (n, deviation, whitened up to sign, explained)}"""
    usable = [(k, [math.floor(256 * c) for c in v]) for k, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({tuple(v) for _, v in usable})
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    mean = np.array([s / n for s in sums])
    values, vectors = np.linalg.eigh(np.cov(np.array(fit, float).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    out = {}
    for key, v in usable:
        deviation = sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True))
        for k in range(min(most, len(values))):
            if values[k] > 1e-9 * values[0]:
                out[key, k + 1] = (n, deviation, abs((np.array(v) - mean) @ vectors[:, k] / values[k] ** 0.5), values[k] / values.sum())
    return out


@pytest.mark.parametrize("offset", [0, 3000])
def test_equals_plain_decomposition(spark, offset):
    rng = np.random.default_rng(5)
    base = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + offset).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(base)] + [(1000 + k, base[7].tolist()) for k in range(400)]  # a hot copy
    odd = [(2000, None), (2001, [None] + [0.0] * 5), (2002, [math.nan] + [0.0] * 5), (2003, [math.inf] + [0.0] * 5), (2004, [-0.0] * 6)]
    table = spark.createDataFrame([(k, v, "own") for k, v in rows + odd], SCHEMA).repartition(5)
    found = {(r["vec_id"], r["component"]): r for r in whitening.whiten(table).collect()}
    expected = plain(rows + odd)
    assert found.keys() == expected.keys() and len(found) == 4 * 701
    for at, (n, deviation, value, explained) in expected.items():
        r = found[at]
        assert (r["n"], r["deviation"]) == (n, deviation)
        assert abs(r["whitened"]) == pytest.approx(value, abs=1e-7)
        assert r["explained"] == pytest.approx(explained, rel=1e-9) and r["identity_error"] < 1e-9


def test_few_directions_copies_and_no_vectors(spark):
    flat = [(k, [k / 4, k / 2, 1.0], "own") for k in range(9)]  # all on one line
    rows = whitening.whiten(spark.createDataFrame(flat, SCHEMA)).collect()
    assert len(rows) == 9 and {r["component"] for r in rows} == {1} and rows[0]["explained"] == pytest.approx(1)
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "own")] * 5, SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="entries"):
        whitening.whiten(spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 2.0], "")], SCHEMA))


def test_nearly_dependent_directions_stay_exact():
    rng = np.random.default_rng(1)
    upper = np.triu(rng.normal(size=(5, 5))) + 3 * np.eye(5)
    rows = rng.normal(size=(40, 5))
    assert np.allclose(whitening.solve_right(rows, upper) @ upper, rows)


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(10, [0, 0])
    assert model.deviations(np.array([[2**40, 0], [3, 4]])) == [None, 2500]
