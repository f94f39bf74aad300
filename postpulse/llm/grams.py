"""Hashed n-grams of texts, and bounded samples to learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.joins import join_side_table

_FACTOR = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def characters(text: bytes) -> np.ndarray:
    """The code points of UTF-8 text."""
    if text.isascii():
        return np.frombuffer(text, np.uint8)
    return np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), "<u4")


def hashed_grams(codes: np.ndarray, sizes: range, bits: int) -> np.ndarray:
    """Bucket numbers below 2**``bits`` of all n-grams of the given sizes, repeats included.
    ``codes`` are the bytes or characters of a text."""
    codes = codes.astype(np.uint32)
    rolling, out = codes, []
    for size in range(1, sizes.stop):
        if size > 1:
            rolling = rolling[:-1] * _FACTOR + codes[size - 1:]
        if size in sizes and len(rolling):
            out.append((rolling + np.uint32(size)) * _SPREAD >> np.uint32(32 - bits))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def bounded_sample(rows: DataFrame, size: int, by: Column) -> DataFrame:
    """About ``size`` rows, chosen evenly by a hash of ``by``: the same rows for the
    same table. For training only. Rows of equal ``by`` go together, so callers
    limit what they collect, after making features where the rows lie."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64(by), F.lit(1 << 30)) < int(share * (1 << 30)))


def sample_by_group(rows: DataFrame, size: int, group: str, least: int, by: Column) -> DataFrame:
    """As ``bounded_sample``, with ``least`` rows or more of every value of ``group``
    that has so many. With too many groups for that, they share ``size`` rows more
    evenly; about twice ``size`` are chosen at most."""
    counts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    groups, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    least = min(least, size / max(1, groups))
    share = F.least(F.lit(1.0), F.greatest(F.lit(size / max(1, total)), F.lit(least) / F.col("rows")))
    shares = counts.select(group, share.alias("share"))
    return join_side_table(rows, shares, group).filter(F.pmod(F.xxhash64(by), F.lit(1 << 30)) < F.col("share") * (1 << 30)).drop("share")


def in_order(table: pa.Table, by: str = "order") -> pa.Table:
    """Collected rows sorted by a hash of their content, without it: a model learns the
    same from the same rows, however they were stored."""
    return table.take(np.argsort(table[by].to_numpy(), kind="stable")).drop_columns(by)
