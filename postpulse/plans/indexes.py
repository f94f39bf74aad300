"""Jobs that store a summary of the posts once and answer many questions from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postpulse import config
from postpulse.operators import approx, search
from postpulse.operators.analytics import kept_rows
from postpulse.sources.tables import read_table

QUERIES = ("slow train app", "Great coffee", "harbor bridge photo")
RANGES = (("2024-03-01", "2024-04-01"), ("2024-03-11", "2024-03-18"), ("2024-03-18", "2024-03-25"))


def search_posts(
    spark: SparkSession, root: str, queries: tuple[str, ...] = QUERIES, k: int = 20, out: str | None = None
) -> DataFrame:
    """Index the posts under ``out`` and list the ``k`` best for each query."""
    out = out or config.job_dir(spark, "search-index")
    search.write_index(kept_rows(read_table(spark, root, "enriched_posts"), "clean_content"), out)
    return search.search(spark, out, list(queries), k)


def tag_reach_by_range(
    spark: SparkSession, root: str, ranges: tuple[tuple[str, str], ...] = RANGES, out: str | None = None
) -> DataFrame:
    """Store each day's reach of tags under ``out`` and sum it up over each range of dates."""
    out = out or config.job_dir(spark, "tag-reach")
    approx.write_daily_reach(kept_rows(read_table(spark, root, "enriched_posts"), "tags"), out)
    return approx.tag_reach(spark, out, [tuple(map(dt.date.fromisoformat, r)) for r in ranges])
