"""Preparation of a training corpus: reject, deduplicate, decontaminate, redact, encode.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before kept and the folder of the tables, and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` applies them one after the other
and stores every step's result in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.config import job_dir
from postpulse.llm import bpe, decontaminate, quality, secrets, simhash
from postpulse.llm.queries import tokenizer_definition
from postpulse.llm.shared import unused_name
from postpulse.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules or the classifier reject, and those without text."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    into = unused_name(docs, "quality_check")
    return quality.judge_quality(docs, model, into=into).filter(F.col(into)["kept"]).drop(into)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one of least id."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    marked = simhash.add_component(simhash.add_fingerprint(rows).drop("text"))
    return marked.filter("representative").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is text of benchmark items."""
    into = unused_name(docs, "contamination")
    found = decontaminate.find_contamination(docs, read_table(spark, sf_dir, "benchmark"), into=into)
    return found.filter(~decontaminate.is_contaminated(into)).drop(into)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mark; no document goes."""
    clean = secrets.redact(docs, secrets.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, beside its id, language and source."""
    encoded = bpe.encode(docs, tokenizer_definition("byte_bpe_50k"))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = job_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
