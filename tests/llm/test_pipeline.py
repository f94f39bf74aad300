"""Each stage of the corpus pipeline with odd rows, clashing columns and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import test_classifiers, test_grouping

STAGES = dict(corpus_pipeline.STAGES)
CLASHING = (
    "quality_check", "contamination", "fingerprint", "component_id", "representative", "document", "kept", "key", "row", "first", "order", "secrets",
)
ITEM = " ".join(f"item{k}" for k in range(30))


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """Real documents and labels, and one test item made up here."""
    root = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels"):
        spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet")).write.parquet(str(root / f"{name}.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(str(root / "benchmark.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def docs(documents):
    """Repeated ids and rows, odd texts, one with the test item and one with a credential made up here."""
    spark = documents.sparkSession
    made = [(1_000_001, f"before {ITEM} after"), (1_000_002, "password = Zq8mVt2LkP0x and more words"), (None, "no id")]
    rows = documents.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id long, text string"))
    own = {c: F.lit("own") for c in ("lang", "source", *CLASHING)}
    return rows.withColumns(own).withColumn("n_chars", F.length("text").cast("long")).checkpoint()


def rows_of(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()), key=repr)


def test_poor_texts_go(spark, docs, folder):
    out = STAGES["quality rules"](spark, docs, folder)
    kept = rows_of(out)
    assert out.columns == docs.columns and out.filter("quality_check != 'own'").count() == 0
    assert kept and set(kept) <= set(rows_of(docs)) and not any(test_classifiers.plain_counts(t)[5] for _, t in kept)


def test_one_of_each_group_stays(spark, docs, folder):
    out = STAGES["near duplicates"](spark, docs, folder)
    assert out.columns == docs.columns and out.filter("fingerprint != 'own' OR component_id != 'own'").count() == 0
    prints = [(k, test_grouping.plain_fingerprint(t)) for k, (_, t) in enumerate(rows_of(docs))]
    assert out.count() == len(set(test_grouping.components(prints)))


def test_contaminated_texts_go(spark, docs, folder):
    out = STAGES["benchmark decontamination"](spark, docs, folder)
    assert out.columns == docs.columns
    assert rows_of(out) == [r for r in rows_of(docs) if r[0] != 1_000_001]


def test_every_text_is_encoded(spark, docs, folder):
    out = STAGES["byte-pair encoding"](spark, docs, folder)
    assert out.count() == docs.count() and out.filter("n_tokens != size(token_ids)").count() == 0
    assert out.filter("doc_id = 900000").select("n_tokens").first()[0] == 0  # its text is null


def test_empty_tables(spark, docs, folder):
    for stage in STAGES.values():
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    known = spark.read.parquet(f"{folder}/documents.parquet")
    assert out.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    assert 0 < out.count() < known.count() and out.join(known, "doc_id", "left_anti").count() == 0


def test_training_does_not_depend_on_the_order_of_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [rows_of(STAGES["quality rules"](spark, part, folder)) for part in (docs, docs.orderBy(F.xxhash64("text")).repartition(7))]
    assert kept[0] == kept[1]
