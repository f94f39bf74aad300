"""Scheduled batch run: every layer from the message log to the star schema,
tested before it is published."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import config
from postpulse.operators import bronze, gold, sentiment, silver
from postpulse.sources.tables import read_table

#: Each table and the column of its post ids that the report looks at.
TABLES = {
    "raw": "value.id", "quarantine": None, "clean": "post_id", "scored": "post_id", "dim_authors": None,
    "dim_date": None, "dim_tags": None, "fact_posts": "post_id", "fact_post_tags": None,
}


class FailedBuild(RuntimeError):
    """The new tables failed a test and were not published."""


def build_layers(spark: SparkSession, messages: DataFrame, lexicon: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write all ``TABLES`` under ``path``, each from the written one before it."""
    built: dict[str, DataFrame] = {}

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        built[name] = spark.read.schema(rows.schema).parquet(f"{path}/{name}")
        return built[name]

    raw = write("raw", bronze.bronze_rows(messages))
    write("quarantine", bronze.quarantine_rows(messages))
    scored = write("scored", sentiment.score_sentiment(write("clean", silver.dedupe_deliveries(raw)), lexicon))
    for name in ("dim_authors", "dim_date", "dim_tags", "fact_posts", "fact_post_tags"):
        write(name, getattr(gold, name)(scored))
    return built


def describe_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, repeats of post ids and the newest event date."""
    rows = []
    for name, table in tables.items():
        key = TABLES[name]
        repeated = F.count(key) - F.count_distinct(F.col(key)) if key else F.lit(None).cast("long")
        newest = F.max("event_date") if "event_date" in table.columns else F.lit(None).cast("date")
        rows.append(table.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), repeated.alias("repeated_ids"), newest.alias("newest_date")
        ))
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def check_tables(report: DataFrame) -> None:
    """Raise if a post id repeats where it must not, or if the facts lag behind the clean posts."""
    found = {r["table_name"]: r for r in report.collect()}
    repeated = [name for name in ("clean", "scored", "fact_posts") if found[name]["repeated_ids"]]
    if repeated:
        raise FailedBuild(f"post ids repeat in {', '.join(repeated)}")
    if found["fact_posts"]["newest_date"] != found["clean"]["newest_date"]:
        raise FailedBuild("fact_posts is not as new as clean")


def published_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The tables of the newest build that was published under ``out``."""
    newest = spark.read.parquet(f"{out}/published").agg(F.max_by("build", "published_at")).first()[0]
    return {name: spark.read.parquet(f"{out}/builds/{newest}/{name}") for name in TABLES}


def rebuild_all_layers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build all tables anew, test them, publish them and describe them as published.

    Every run writes to a folder of its own; publishing adds its name to a small
    table as the last step, so a failed test or a lost job leaves readers with the
    tables published before.
    """
    out, build = out or config.job_dir(spark, "layers"), uuid.uuid4().hex
    built = build_layers(spark, read_table(spark, root, "post_messages"), read_table(spark, root, "sentiment_lexicon"), f"{out}/builds/{build}")
    check_tables(describe_tables(built))
    release = spark.range(1).select(F.lit(build).alias("build"), F.current_timestamp().alias("published_at"))
    release.write.mode("append").parquet(f"{out}/published")
    return describe_tables(published_tables(spark, out))
