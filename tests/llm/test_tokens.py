"""Encoding, decoding and token files against the tokenizers library."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postpulse.llm import bpe, token_files
from postpulse.llm.fragments import FragmentEncoder

SPACE_TEXT = st.text(st.sampled_from("ab1'sréñ.,<|>#\t\n   \u2028\u3000\x1c\u0301日İ") | st.characters(codec="utf-8"), max_size=60)


@pytest.fixture(scope="module")
def byte_level(tokenizers):
    return (tokenizers / "byte_bpe_50k.json").read_text()


@pytest.fixture(scope="module")
def word_level(tokenizers):
    return (tokenizers / "word_bpe_49k.json").read_text()


def test_any_text_has_the_library_ids(byte_level, word_level):
    pairs = [
        (Tokenizer.from_str(byte_level), FragmentEncoder(byte_level, bpe.CertainCuts(bpe.token_bytes(byte_level)))),
        (Tokenizer.from_str(word_level), FragmentEncoder(word_level, bytes.split)),
    ]

    @settings(max_examples=400, deadline=None)
    @given(SPACE_TEXT)
    def check(text):
        for library, own in pairs:
            assert np.frombuffer(next(own.encode([text.encode()])), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    check()


def test_ids_do_not_depend_on_earlier_texts(byte_level, word_level):
    encoders = [
        (Tokenizer.from_str(byte_level), FragmentEncoder(byte_level, bpe.CertainCuts(bpe.token_bytes(byte_level)))),
        (Tokenizer.from_str(word_level), FragmentEncoder(word_level, bytes.split)),
    ]

    def check(text):
        for library, own in encoders:
            assert np.frombuffer(next(own.encode([text.encode()])), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    for text in ("(x) y", "(x). y", "-", "-,", "a - b", "a -, b", "İ", "İ.", "12 ", "12. ", ") ) ).", "e\u0301", "e\u0301."):
        check(text)
    settings(max_examples=600, deadline=None)(given(SPACE_TEXT | st.text(st.sampled_from("ab().,;:!?-\"' 1İ"), max_size=12))(check))()


def test_round_trip(documents, texts, byte_level):
    library = Tokenizer.from_str(byte_level)
    done = bpe.decode(bpe.encode(documents, byte_level), byte_level).select("doc_id", "token_ids", "decoded").collect()
    expected = []
    for doc, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, done)) == sorted(expected)


def test_decoding_odd_ids(spark, byte_level):
    rows = [(1, None), (2, []), (3, [50256, 64]), (4, [10**6, 64, -1]), (5, [None, 64]), (6, [162])]
    done = bpe.decode(spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), byte_level)
    assert {r["doc_id"]: r["decoded"] for r in done.collect()} == {1: "", 2: "", 3: "<|endoftext|>a", 4: "a", 5: "a", 6: "\ufffd"}


def test_files_hold_all_documents_in_order(spark, documents, texts, word_level, scratch, monkeypatch):
    path, library = f"{scratch}/tokens", Tokenizer.from_str(word_level)
    assert token_files.write_tokens(documents, path, word_level, 2, shards=4) == len(texts)
    rows = token_files.read_tokens(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted(d for d, _ in texts)
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(r["ids"]) // 4 for r in rows)]).tolist()[:-1]
    ids = lambda text: np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
    check = lambda packed: zlib.crc32(bytes(packed))
    assert sorted((r["doc_id"], check(r["ids"])) for r in rows) == sorted((d, check(ids(t).tobytes())) for d, t in texts)
    files = token_files.TokenFiles(spark, path)
    for doc in (0, 900_001, 900_005):
        assert sorted(x.tolist() for x in files.get(doc)) == sorted(ids(t).tolist() for d, t in texts if d == doc)
    assert files.get(800_000) == [] and files.get(-1) == []
    assert len(files.open) > 1
    with monkeypatch.context() as patched:
        patched.setattr(token_files, "TokenShard", None)  # no index is opened again
        assert len(files.get(0)) == 1


def test_files_of_few_hot_or_missing_keys(spark, no_documents, word_level, scratch):
    token_files.write_tokens(no_documents, f"{scratch}/none", word_level, 2)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0
    hot = spark.createDataFrame([(7, "same text")] * 500 + [(None, "no key")] * 3 + [(9, "last")], "doc_id long, text string").repartition(4)
    token_files.write_tokens(hot, f"{scratch}/hot", word_level, 2, shards=4)
    assert spark.read.parquet(f"{scratch}/hot/manifest").count() > 2
    assert {r[0]: r[1] for r in token_files.read_tokens(spark, f"{scratch}/hot").groupBy("doc_id").count().collect()} == {None: 3, 7: 500, 9: 1}
    assert len(token_files.TokenFiles(spark, f"{scratch}/hot").get(7)) == 500


def test_minimal_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(2).integers(-(2**62), 2**62, 20_000))
    assert sorted(token_files.MinimalHash.of(keys).find(keys)) == list(range(len(keys)))


def test_an_encoder_forgets_fragments_beyond_its_limit(byte_level):
    library = Tokenizer.from_str(byte_level)
    encoder = FragmentEncoder(byte_level, bytes.split, kept=50)
    for start in range(0, 400, 20):
        text = b" ".join(b"word%d" % n for n in range(start, start + 20))
        ids = [i for word in text.split() for i in library.encode(word.decode(), add_special_tokens=False).ids]
        assert np.frombuffer(b"".join(encoder.encode([text])), "<u4").tolist() == ids
        assert len(encoder.known) <= 50 + 20
