"""Deletion requests: remove all posts of given accounts from every layer."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import config, schemas
from postpulse.operators import silver
from postpulse.operators.joins import join_side_table
from postpulse.plans.ingest import raw_rows
from postpulse.plans.serve import build_gold
from postpulse.sources.sinks import replace_dates, replace_table, write_dates
from postpulse.sources.tables import read_layer, read_table


def raw_accounts() -> list[Column]:
    """The accounts that a raw row names: in its envelope and in the whole status."""
    return [F.col("value.account"), silver.parse_raw_status(F.col("value.raw"))["account"]]


def scored_accounts() -> list[Column]:
    """The account of a scored row."""
    return [F.struct(F.col("author_id").alias("id"), F.col("author_acct").alias("acct"))]


def _has_name(account: Column, accts: tuple[str, ...]) -> Column:
    return F.coalesce(F.lower(account["acct"]).isin([a.lower() for a in accts]), F.lit(False))


def account_ids(rows: DataFrame, accounts: list[Column], accts: tuple[str, ...]) -> DataFrame:
    """Ids under which ``rows`` show an account of one of the names ``accts``."""
    found = [F.when(_has_name(a, accts), a["id"]) for a in accounts]
    return rows.select(F.explode(F.array(*found)).alias("id")).filter("id IS NOT NULL").distinct()


def mark_erased(rows: DataFrame, accounts: list[Column], accts: tuple[str, ...], ids: DataFrame) -> DataFrame:
    """Add ``erased``: whether any of a row's accounts has one of the names or ids."""
    named = [_has_name(a, accts) for a in accounts]
    keys = {f"_id{k}": a["id"] for k, a in enumerate(accounts)}
    marked = rows.withColumns({**keys, **{f"_named{k}": n for k, n in enumerate(named)}})
    erased = F.lit(False)
    for k in range(len(accounts)):
        marked = join_side_table(marked, ids.select(F.col("id").alias(f"_id{k}"), F.lit(True).alias(f"_known{k}")), f"_id{k}", "left")
        erased = erased | F.col(f"_named{k}") | F.col(f"_known{k}").isNotNull()
    return marked.select(*rows.columns, erased.alias("erased"))


def erase_from_layers(spark: SparkSession, path: str, accts: tuple[str, ...]) -> DataFrame:
    """Erase accounts from the layers ``raw``, ``clean`` and ``scored`` and the star
    schema ``gold`` under ``path``, whatever name they used at the time.

    Only dates with erased rows are written again. Clean rows are made anew from the
    raw rows that stay, so a post goes even where its clean row names no author.
    The accounts' ids are stored in ``erasing`` before anything goes and forgotten at
    the end. A run that was interrupted can be repeated: it erases the stored ids too and
    builds the star schema anew. Returns per layer and date the rows
    before, erased and left.
    """
    raw = read_layer(spark, f"{path}/raw", schemas.BRONZE)
    scored = read_layer(spark, f"{path}/scored", schemas.ENRICHED)
    pending = f"{path}/erasing"
    stored = _stored_ids(spark, pending).checkpoint()
    interrupted = not stored.isEmpty()
    known = [account_ids(raw, raw_accounts(), accts), account_ids(scored, scored_accounts(), accts), stored.filter("id IS NOT NULL")]
    ids = reduce(DataFrame.union, known).distinct().checkpoint()
    raw = mark_erased(raw, raw_accounts(), accts, ids)
    layers = {
        "scored": mark_erased(scored, scored_accounts(), accts, ids),
        "clean": silver.flatten_posts(silver.filter_language(raw), ["erased"]),
        "raw": raw,
    }
    counted = [
        rows.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("erased").alias("erased"))
        .select(F.lit(name).alias("layer"), "*") for name, rows in layers.items()
    ]
    report = counted[0].union(counted[1]).union(counted[2]).withColumn("rows_after", F.col("rows_before") - F.col("erased")).checkpoint()
    dates = {name: [] for name in layers}
    for row in report.filter("erased > 0").collect():
        dates[row["layer"]].append(row["event_date"])
    stale_gold = interrupted or bool(dates["scored"]) or _names_any(spark, f"{path}/gold/dim_authors", accts, ids)
    if not stale_gold and not any(dates.values()):
        return report
    replace_table(ids.union(spark.createDataFrame([(None,)], "id string")), pending)  # a null shows that a run is under way
    for name, rows in layers.items():
        if dates[name]:
            kept = rows.filter(F.col("event_date").isin(dates[name]) & ~F.col("erased")).drop("erased")
            replace_dates(kept.checkpoint(), f"{path}/{name}", dates[name])
        if stale_gold and name == "scored":
            build_gold(spark, read_layer(spark, f"{path}/scored", schemas.ENRICHED), f"{path}/gold")
    replace_table(ids.limit(0), pending)
    return report


def _stored_ids(spark: SparkSession, path: str) -> DataFrame:
    """The ids that an interrupted run was erasing."""
    try:
        return spark.read.schema("id string").parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "id string")


def _names_any(spark: SparkSession, authors: str, accts: tuple[str, ...], ids: DataFrame) -> bool:
    """Whether the author dimension names one of the accounts."""
    try:
        snapshots = spark.read.parquet(authors)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return not mark_erased(snapshots, scored_accounts(), accts, ids).filter("erased").isEmpty()


def erase_accounts(
    spark: SparkSession, root: str, accts: tuple[str, ...] = ("cityalerts", "dailyharbor"), out: str | None = None
) -> DataFrame:
    """Write all layers of the tables in ``root``, without the posts of ``accts``."""
    out = out or config.job_dir(spark, "erase")
    raw, scored = raw_rows(spark, root), read_table(spark, root, "enriched_posts")
    write_dates(raw, f"{out}/raw")
    write_dates(silver.silver_rows(raw), f"{out}/clean")
    write_dates(scored, f"{out}/scored")
    build_gold(spark, scored, f"{out}/gold")
    return erase_from_layers(spark, out, accts)
