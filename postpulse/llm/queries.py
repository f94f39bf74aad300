"""The operators of this package over a folder of tables.

Each function takes a session and the folder that holds ``documents``,
``benchmark``, ``labels``, ``pages`` and ``embeddings``. Most return one row per
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.config import job_dir
from postpulse.llm import (
    bpe, decontaminate, languages, licenses, phrases, pieces, quality, secrets, sharding, simhash, token_files, urls, whitening,
)
from postpulse.sources.tables import read_table

SHARDS = 40
END_OF_DOCUMENT = 2


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON of tokenizer ``name`` in ``folder``, by default that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.json"), encoding="utf-8") as f:
        return f.read()


def piece_model(name: str, folder: str | None = None) -> bytes:
    """The file of SentencePiece model ``name``, found like a tokenizer's definition."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.model"), "rb") as f:
        return f.read()


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _joined(column: str) -> Column:
    return F.array_join(column, ",")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of which test items, and how much of them."""
    found = decontaminate.find_contamination(_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark"), into="found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(_joined("found.items"), 256).alias("items_sha256"), decontaminate.is_contaminated("found").alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    prints = simhash.add_fingerprint(_texts(spark, sf_dir)).drop("text")
    return simhash.add_component(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "representative"
    )


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes token ids to binary files and describes each document as read back."""
    path = job_dir(spark, "token-ids")
    token_files.write_tokens(_texts(spark, sf_dir), path, tokenizer_definition("word_bpe_49k"), END_OF_DOCUMENT)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def equal_size_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents dealt to 40 shards of near-equal bytes."""
    docs = _texts(spark, sf_dir).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.shard_by_size(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of each text and the text decoded from them, as digests."""
    definition = tokenizer_definition("byte_bpe_50k")
    done = bpe.decode(bpe.encode(_texts(spark, sf_dir), definition), definition)
    return done.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(_joined("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the URL rules and their redirects allow."""
    return urls.judge_urls(read_table(spark, sf_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = languages.train(docs.filter(~held_out))
    return languages.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts by pattern and all spans."""
    docs = _texts(spark, sf_dir)
    found = secrets.scan_secrets(docs, secrets.train(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(spans(F.filter("secrets", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document and whether its quality suffices."""
    docs = _texts(spark, sf_dir)
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.judge_quality(docs, model).select("doc_id", "quality_check.*")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices and identifier tags in each document."""
    found = licenses.scan_licenses(_texts(spark, sf_dir)).select("doc_id", "license.*")
    return found.withColumns({"base_labels": _joined("base_labels"), "labels": _joined("labels")})


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, sf_dir, "documents"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four leading whitened coordinates of each embedding."""
    return whitening.whiten(read_table(spark, sf_dir, "embeddings"))


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of each text and the text decoded from them, as digests."""
    model = piece_model("piece_bpe_32k")
    done = pieces.decode(pieces.encode(_texts(spark, sf_dir), model), model)
    return done.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("piece_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
