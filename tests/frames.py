"""Helpers to compare query results independent of row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "post_messages", "status_pages", "enriched_posts", "post_scores",
    "sentiment_lexicon", "watch_terms", "instance_cursors",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _as_date(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date()
    return v


def rows(pdf: pd.DataFrame, columns: list[str], date_columns: set[str] = frozenset()) -> list[tuple]:
    out = [
        tuple(_as_date(r[c]) if c in date_columns else _norm(r[c]) for c in columns)
        for _, r in pdf.iterrows()
    ]
    return sorted(out, key=_sort_key)


def assert_same(spark_df, ref_pdf: pd.DataFrame):
    """Same columns and the same multiset of rows (floats to 9 places)."""
    from pyspark.sql.types import DateType

    spark_pdf = spark_df.toPandas()
    dates = {f.name for f in spark_df.schema.fields if isinstance(f.dataType, DateType)}
    columns = list(spark_pdf.columns)
    assert list(ref_pdf.columns) == columns, (list(ref_pdf.columns), columns)
    a, b = rows(spark_pdf, columns, dates), rows(ref_pdf, columns, dates)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not diffs, diffs[:3]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(v, 6) if isinstance(v, float) else v for v in row))
