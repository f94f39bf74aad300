from pathlib import Path

import pytest
from pyspark.sql import functions as F

# Texts made up for the tests: empty, blank, repeated, long, and in odd scripts.
ODD_TEXTS = [
    None, "", " \t\n", "one", "two words", "The quick brown fox jumps over the lazy dog",
    "the quick brown fox jumps over the lazy dog", "the quick brown fox jumps over the lazy dog",
    "a  b   c\n\n\n d \t", "don't x'sa #'s ''s we'll WE'LL", "é à ü ñ — “quotes” 日本語 テスト　です", "e\u0301a\u0327 \u0301x",
    "<|endoftext|>a<|endoftext|> b  <|endoftext|>", "tab\x1cseparated\x85and\u2028lines \x00 null", "x" * 5000 + " " * 60 + "y",
    "same line\nsame line\n\n \nother\nsame line", "٣ 123abc ½ ²", "word " * 3000, "🙂🙂 emoji 👩‍👩‍👧", "ǅ İstanbul ſ K",
]


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """Odd rows, repeated ids and rows, and the documents of the smallest tables;
    with columns named like those that operators add."""
    rows = [(k, t) for k, t in enumerate(ODD_TEXTS, 900_000)] + [(900_005, ODD_TEXTS[5]), (900_005, "another text of the same id")]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    real = spark.read.parquet(str(Path(data_root) / "sf0.001" / "documents.parquet")).select("doc_id", "text")
    clashing = {c: F.lit("own") for c in ("n_words", "shard", "size", "key", "fingerprint", "token_ids", "labels", "host", "value")}
    return odd.unionByName(real).withColumns(clashing).repartition(5).checkpoint()


@pytest.fixture(scope="session")
def texts(documents):
    return [(r["doc_id"], r["text"]) for r in documents.select("doc_id", "text").collect()]


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


@pytest.fixture(scope="session")
def tokenizers():
    import os

    return Path(os.environ["TOKENIZER_DIR"])
